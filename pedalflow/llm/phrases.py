"""Phrases whose words occur together more often than apart, for each language.

Dynamic itemset counting: the texts are dealt into shards, which are scanned in turn,
over and over.  Words count from the first scan on; a phrase starts to count with the
scan after both phrases it is made of, without its last and without its first word, have
reached the least count, and stops when it has seen every shard once.  Lengths are thus
counted side by side, and phrases with a rare part are never counted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, utf8, written
from pedalflow.llm.words import joined, split_words
from pedalflow.session import remove_scratch, scratch_path

BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK

#: Places for frequent words and pairs (a power of two).  Two that share a place only make
#: more phrases count than need to; the table has one byte for each, whatever the input.
PLACE_BITS = 25
NEVER = 255

UNKNOWN = "und"
KEYS = ["since", "a", "b", "c"]
COUNTS = "since int, a long, b long, c long, lang string, word string, n long"


def place(a, b):
    """The place of a word (hash ``a``, and 0) or of a pair, from its top bits; the same for arrays and columns."""
    if isinstance(a, Column):
        turned = F.shiftleft(b, 1).bitwiseOR(F.shiftrightunsigned(b, 63))
        return F.shiftrightunsigned(a.bitwiseXOR(turned), 64 - PLACE_BITS)
    return (a ^ (b << np.uint64(1) | b >> np.uint64(63))) >> np.uint64(64 - PLACE_BITS)


def counted(columns: dict[str, np.ndarray]) -> pa.Table:
    """Distinct rows of ``columns`` and ``n``, how often each occurs."""
    rows = pa.table({k: v.astype(np.int64) if v.dtype != np.uint64 else v.view(np.int64) for k, v in columns.items()})
    return rows.group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).rename_columns([*columns, "n"])


def count_phrases(texts: list[bytes], lang: str, seed: int, scan: int, shards: int, since: np.ndarray) -> Iterator[pa.Table]:
    """Occurrences in texts of one language of everything that counts in this ``scan``.

    ``since`` holds the first scan after each place became frequent.
    """
    data = joined([t.lower() for t in texts])  # bytes: changes A-Z only
    kinds = KINDS[data]
    starts, codes, words = split_words(data, kinds == 0)
    key = xxhash.xxh64_intdigest(lang.encode(), seed)
    hashes = np.array([xxhash.xxh64_intdigest(w, key) for w in words.to_pylist()], np.uint64)
    if scan < shards:
        yield pa.table({"since": np.zeros(len(words), np.int64), "a": hashes.view(np.int64), "lang": [lang] * len(words),
                        "word": words.cast(pa.string()), "n": np.bincount(codes, minlength=len(words))})
    piece = np.cumsum(kinds == BREAK, dtype=np.int32)[starts]
    word_since = since[place(hashes, np.uint64(0))].astype(np.int16)[codes]
    hashes = hashes[codes]

    def counting(begun):
        return np.flatnonzero((begun <= scan) & (scan < begun + shards))

    begun = np.where(piece[1:] == piece[:-1], np.maximum(word_since[1:], word_since[:-1]), NEVER)
    at = counting(begun)
    yield counted({"since": begun[at], "a": hashes[at], "b": hashes[at + 1]})
    begun = np.maximum(begun, since[place(hashes[:-1], hashes[1:])])
    begun = np.maximum(begun[1:], begun[:-1])
    at = counting(begun)
    yield counted({"since": begun[at], "a": hashes[at], "b": hashes[at + 1], "c": hashes[at + 2]})


@lru_cache(maxsize=1)
def unpacked(since: bytes) -> np.ndarray:
    """The table of places that a Python worker keeps during a scan."""
    return np.frombuffer(zlib.decompress(since), np.uint8)


def scan_shard(texts: DataFrame, seed: int, scan: int, shards: int, since: np.ndarray) -> DataFrame:
    """What ``count_phrases`` finds in all ``texts``, slice by slice."""
    table = texts.sparkSession.sparkContext.broadcast(zlib.compress(since, 1))  # mostly one value
    columns = [c.split() for c in COUNTS.split(", ")]
    schema = pa.schema([(name, {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())) for name, kind in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for lang in pc.unique(part.column("lang")).to_pylist():
                own = utf8(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                for found in count_phrases(own, lang, seed, scan, shards, unpacked(table.value)):
                    full = [found[f.name].cast(f.type) if f.name in found.column_names else pa.nulls(len(found), f.type) for f in schema]
                    yield from pa.table(full, schema).to_batches()

    return texts.select("lang", "text").mapInArrow(run, COUNTS)


def frequent_places(counts: DataFrame) -> np.ndarray:
    """The places of all words and pairs in ``counts``: one bit each on the way here, however many there are."""
    bit = place(F.col("a"), F.coalesce("b", F.lit(0).cast("long"))) + 1
    maps = counts.where("c is null").groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")) + (r.bucket - 1) * 8 * len(r.bits)
             for r in maps.collect()]
    return np.concatenate([np.zeros(0, int), *found])


def phrase_counts(docs: DataFrame, min_count: int, shards: int, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """All words (``lang``, ``word``, hash ``a``, ``n``), and the phrases of 2 and 3 words (hashes ``a``, ``b``, ``c``) that occur ``min_count`` times."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "phrase-texts")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text"),
                        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    texts.write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(texts.schema).parquet(path)
    since = np.full(1 << PLACE_BITS, NEVER, np.uint8)
    scan, latest, counting, complete = 0, 0, None, []
    while scan < latest + shards:
        found = scan_shard(stored.where(F.col("shard") == scan % shards), seed, scan, shards, since)
        found = found if counting is None else found.unionByName(counting)
        counts = written(found.groupBy(*KEYS, "lang", "word").agg(F.sum("n").alias("n")), "phrase-counts")
        places = frequent_places(counts.where(F.col("n") >= min_count))
        places = places[since[places] == NEVER]
        scan += 1
        since[places] = scan
        latest = scan if len(places) else latest
        complete.append(counts.where(F.col("since") == scan - shards))
        counting = counts.where(F.col("since") > scan - shards)
    remove_scratch(spark, path)
    words = complete[shards - 1].select("lang", "word", "a", "n")
    if not words.groupBy("a").count().where("count > 1").isEmpty():
        return phrase_counts(docs, min_count, shards, seed + 1)  # two words share a hash
    phrases = reduce(DataFrame.unionByName, complete[shards - 1:]).where((F.col("since") > 0) & (F.col("n") >= min_count))
    return words, phrases.select("a", "b", "c", "n")


def score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a² / (left right)), exact up to 38 digits."""
    big = lambda name: F.col(name).cast("decimal(19,0)")
    return F.call_function("div", big(a) * big(a) * F.lit(1_000_000).cast("decimal(7,0)"), big(left) * big(right))


def likely_best(found: DataFrame, order: list, top: int) -> DataFrame:
    """``found`` without most of the phrases behind the first ``top`` of their language, so that one task can rank the rest.

    Scores are counted by size, some hundred steps for each language; whole steps beyond
    ``top`` go.  Of equal scores, however many, each of 64 parts keeps its own first ones.
    """
    step = F.floor(16 * F.log2(F.col("cut.score") + 1))
    higher = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1))
    steps = found.groupBy("lang", step.alias("step")).count().withColumn("higher", higher)
    least = steps.where(F.coalesce("higher", F.lit(0)) < top).groupBy("lang").agg(F.min("step").alias("least"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    near = found.join(least, "lang").where(step >= F.col("least")).drop("least")
    return near.withColumn("place", F.row_number().over(part)).where(F.col("place") <= top).drop("place")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, shards: int = 2) -> DataFrame:
    """The ``top`` phrases of 2 or 3 words of each ``lang`` (null: ``und``) that hold together best.

    Texts are lower-cased (A-Z) and cut at signs and line ends; words are what lies
    between blanks.  A phrase that occurs ``a`` times, and its parts before and after a
    cut ``l`` and ``r`` times, scores floor(1000000 a² / (l r)) at its weakest cut (ties:
    the first).  Phrases below ``min_count`` are left out, and pairs that stand in one
    longer phrase at least half of the time.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties are ranked
    by ``a``, then by phrase.

    Null and empty texts hold no words, repeated rows count each time, other columns are
    ignored.  A common word or phrase reaches the shuffle once for each task that met it.
    """
    words, phrases = phrase_counts(docs, min_count, shards)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= min_count)
    first = words.select("lang", "a", F.col("word").alias("word_a"), F.col("n").alias("n_a"))
    last = words.select(F.col("a").alias("b"), F.col("word").alias("word_b"), F.col("n").alias("n_b"))
    pairs = written(phrases.where("c is null").drop("c").join(first, "a").join(last, "b"), "pairs")
    left = pairs.withColumnRenamed("n", "n_ab")
    right = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"), F.col("word_b").alias("word_c"), F.col("n_b").alias("n_c"))
    triples = phrases.where("c is not null").join(left, ["a", "b"]).join(right, ["b", "c"])
    longer = triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"), "n")
    longest = longer.groupBy("pair.a", "pair.b").agg(F.max("n").alias("longest"))
    alone = pairs.join(longest, ["a", "b"], "left").where("longest is null or 100 * longest < 50 * n")
    cut = lambda k, l, r: F.struct(score("n", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    found = alone.select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", cut(1, "n_a", "n_b").alias("cut")).unionByName(
        triples.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n",
                       F.least(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_c")).alias("cut")))
    order = [F.desc("cut.score"), F.desc("n"), "phrase"]
    best = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = likely_best(written(found, "collocations"), order, top).withColumn("rank", best).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
