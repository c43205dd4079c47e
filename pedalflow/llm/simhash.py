"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, written
from pedalflow.llm.components import connected_components

BITS = 64
#: Shingles hashed at once; bounds the memory that one very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half the shingles' XXH64.

    ASCII letters are lower-cased and words end at ASCII white space.  Repeated
    shingles count each time; a text of fewer words is one shingle, and a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    spans = zip(*(islice(words, i, None) for i in range(min(shingle, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(seed))
    total, ones = 0, np.zeros(BITS, np.int64)
    while (block := np.fromiter(islice(hashes, BLOCK), np.uint64)).size:
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += block.size
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``fp``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [fingerprint(x or b"", shingle, seed) for x in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long").withColumnRenamed(
        "id", id_column)


def _masks(radius: int) -> list[int]:
    """All patterns of at most ``radius`` set bits, as signed longs."""
    found = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [x - (1 << BITS) if x >> (BITS - 1) else x for x in found]


def near_links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``max_distance`` bits.

    Two fingerprints within d bits meet at a variant that is at most half of d away
    from both (for odd d, one bit more from one of them).  Every fingerprint sends its
    variants; those that meet are linked to the smallest that lies within the lower
    half, and every such link is checked.  That star connects exactly what the pairs of
    a meeting point would, so no pairs are listed.  A variant is met by no more
    fingerprints than have that distance from it, which bounds each group.
    """
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(outer)])
    met = (fps.select("fp").distinct()
           .select("fp", F.explode(masks).alias("mask"))
           .select(F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "fp"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("variant"))) <= inner
    hub = F.min(F.when(near, F.col("fp")) if inner < outer else F.col("fp")).over(Window.partitionBy("variant"))
    return (met.select("fp", hub.alias("hub")).where("fp <> hub")
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_distance)
            .select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, seed: int = 42,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of ``docs``: ``id_column``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over fingerprints that differ
    in at most ``max_distance`` bits.  Null, empty and blank texts share fingerprint zero
    and are linked like any others; exact copies share a fingerprint and are grouped
    before any variant is made.  Rows with a null id take part, but never name a group
    unless all its ids are null.  Other columns are ignored; no rows give no rows.
    """
    found = written(fingerprints(docs, shingle, seed, id_column, text_column), "fingerprints")
    first = found.groupBy("fp").agg(F.min(id_column).alias("first"))
    reached = connected_components(near_links(first, max_distance)).select(F.col("node").alias("fp"), "component")
    classes = first.join(reached, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = classes.join(smallest, "component").select("fp", "component_id")
    return found.join(labels, "fp").select(
        id_column, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
