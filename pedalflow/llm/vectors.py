"""Nearest vectors by inner product: inverted lists, scanned a few dimensions at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.batches import written

#: Vectors that the centres are fitted on at most (chosen by a hash of their id).
TRAINING_VECTORS = 20_000
#: Rows of a list, and queries, that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000
#: Pairs of a query and a vector that are held in memory at once.
PAIRS = 500_000
#: Dimensions that each step of the scan adds.
STEP = 16


class Index(NamedTuple):
    """A random rotation, the centres of the lists, and the rotated sample they were fitted on."""

    rotation: np.ndarray
    centres: np.ndarray
    sample: np.ndarray


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``v`` of the vectors that take part: not null, not zero, all components finite."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def fit_index(rows: DataFrame, lists: int = 64, max_rows: int = TRAINING_VECTORS, rounds: int = 12, seed: int = 42) -> Index:
    """Fits ``lists`` centres (fewer, if there are fewer distinct vectors) on a bounded sample of ``usable`` rows."""
    total = rows.count()
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(total)) < max_rows) if total > max_rows else rows
    sample = np.array([r.v for r in some.select("v").distinct().collect()])
    if not len(sample):
        return Index(*[np.zeros((0, 0))] * 3)
    sample = sample[np.lexsort(sample.T[::-1])]
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    sample = sample @ rotation
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = nearest_lists(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        counts = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return Index(rotation, centres, sample)


def nearest_lists(rotated: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` centres nearest to each row, by distance."""
    return _smallest((centres ** 2).sum(axis=1) - 2 * rotated @ centres.T, n)


def promising_lists(rotated: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` centres with the largest inner product with each row.

    Long vectors have far centres, but large products.
    """
    return _smallest(-rotated @ centres.T, n)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The columns of the ``n`` smallest values of each row."""
    return np.argpartition(values, n - 1, axis=1)[:, :n] if n < values.shape[1] else np.argsort(values, axis=1)


def lower_bounds(rotated: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """For each query a product that its ``k``-th nearest reaches at least: what the sample alone offers."""
    if len(sample) <= k:
        return np.full(len(rotated), -np.inf)
    step = max(1, 16 * PAIRS // len(sample))
    return np.concatenate([-np.partition(-(rotated[i:i + step] @ sample.T), k, axis=1)[:, k]  # one may be the query itself
                           for i in range(0, len(rotated), step)])


def scan(queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray, certainty: float = 2.5) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) whose product may reach the query's bound; both sides are rotated.

    In a random rotation the first d of D dimensions hold the share d/D of a product, give
    or take |q||x| sqrt(d/D (1 - d/D) / D).  The first half of the dimensions is multiplied
    for all pairs, each further block only for those left.  After each block a pair is
    dropped if its part lies ``certainty`` deviations below the bound's share.  The two rows
    with the largest first part always stay, so that a query far from everything finds some.
    """
    width, d = queries.shape[1], (queries.shape[1] + 1) // 2
    size, length = np.sqrt((queries ** 2).sum(axis=1)), np.sqrt((rows ** 2).sum(axis=1))

    def least(d: int) -> tuple[np.ndarray, np.ndarray]:
        share = d / width
        return bounds * share - 1e-9, certainty * np.sqrt(share * (1 - share) / width) * size

    part = queries[:, :d] @ rows[:, :d].T
    top = np.argpartition(-part, 1, axis=1)[:, :2] if len(rows) > 2 else np.tile(np.arange(len(rows)), (len(part), 1))
    always = (np.arange(len(part))[:, None] * len(rows) + top).ravel()
    base, slack = least(d)
    q, x = np.nonzero(part + slack[:, None] * length >= base[:, None])
    part = part[q, x]
    while d < width:
        more = min(d + STEP, width)
        part = part + np.einsum("ij,ij->i", queries[q, d:more], rows[x, d:more])
        d = more
        base, slack = least(d)
        keep = part + slack[q] * length[x] >= base[q]
        q, x, part = q[keep], x[keep], part[keep]
    return np.divmod(np.union1d(always, q * len(rows) + x), len(rows))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = 48, lists: int = 64,
            id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 42) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, found approximately.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score`` (the product of the
    original vectors in double precision); ties go to the smaller id, and a query never
    finds its own id.  ``queries`` has the same columns as ``vectors``.  Vectors that are
    null, zero or hold null or non-finite components take no part; all others must have
    one length.  Ids are long.  Other columns are ignored; no rows give no rows.

    Every vector is in the list of its nearest centre, and a query looks into the
    ``probes`` lists whose centres have the largest inner product with it.  The bound for dropping pairs is what ``3 * k`` vectors of
    the sample reach, so that ``k`` are found although some lists aren't read.  Of equal vectors only the ``k + 1`` smallest ids can
    ever be found, so no more are listed.  Lists and the queries that look into them are
    cut into blocks of bounded size, so a list of any size spreads over the cluster.
    """
    rows = usable(vectors, id_column, vector_column)
    index = fit_index(rows, lists, seed=seed)
    spark = vectors.sparkSession
    if not len(index.centres):
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    shared = spark.sparkContext.broadcast(index)

    def listed(n: int, asks: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
                    rotated = v @ shared.value.rotation
                    found = (promising_lists if asks else nearest_lists)(rotated, shared.value.centres, n)
                    bounds = lower_bounds(rotated, shared.value.sample, 3 * k) if asks else np.zeros(len(v))
                    at = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(at), batch.column("v").take(at), pa.array(found.ravel().astype(np.int32)),
                         pa.array(bounds).take(at)], ["id", "v", "list", "bound"])
        return run

    schema = "id long, v array<double>, list int, bound double"
    same = Window.partitionBy("v").orderBy("id")
    once = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("id", "v")
    members = written(once.mapInArrow(listed(1, False), schema), "vectors")
    asked = written(usable(queries, id_column, vector_column).mapInArrow(listed(min(probes, len(index.centres)), True), schema), "queries")
    blocks = lambda df, size: {r.list: -(-r["count"] // size) for r in df.groupBy("list").count().collect()}
    row_blocks, query_blocks = blocks(members, BLOCK_ROWS), blocks(asked, BLOCK_QUERIES)

    def dealt(df: DataFrame, own: dict[int, int], other: dict[int, int], own_name: str, other_name: str) -> DataFrame:
        """Puts each row into one block of its own side and copies it to every block of the other."""
        count = lambda of: F.array(*[F.lit(of.get(i, 1)).cast("long") for i in range(len(index.centres))])[F.col("list")]
        return (df.withColumn(own_name, F.pmod(F.xxhash64("id"), count(own)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), count(other) - 1))))

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            ids, wanted, v, w = np.asarray(left.column("id")), np.asarray(right.column("id")), matrix(left), matrix(right)
            bounds = np.asarray(right.column("bound"))
            rotated, turned = v @ shared.value.rotation, w @ shared.value.rotation
            step = max(1, PAIRS // len(ids))
            for i in range(0, len(wanted), step):
                q, x = scan(turned[i:i + step], rotated, bounds[i:i + step])
                other = wanted[i:i + step][q] != ids[x]
                q, x = q[other], x[other]
                score = np.einsum("ij,ij->i", w[i:i + step][q], v[x])
                order = np.lexsort((ids[x], -score, q))
                q, x, score = q[order], x[order], score[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < k
                for name, values in zip(out, (wanted[i:i + step][q[top]], ids[x[top]], score[top])):
                    out[name].append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({n: np.concatenate([np.zeros(0, t), *c]) for (n, c), t in zip(out.items(), kinds)})

    by = ["list", "row_block", "query_block"]
    found = (dealt(members, row_blocks, query_blocks, "row_block", "query_block").groupBy(*by)
             .cogroup(dealt(asked, query_blocks, row_blocks, "query_block", "row_block").groupBy(*by))
             .applyInArrow(compare, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
