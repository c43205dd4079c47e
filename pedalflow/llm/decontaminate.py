"""Benchmark items that leaked into documents, found with spaced seeds.

Everything on this path is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import written

#: Tokens that a seed compares (1) and ignores (0).  Wherever 3 of 15 tokens are substituted,
#: or 2 of 12, one of these masks still fits between them.
MASKS = ("1110111", "11011011001", "111000000111")
#: Aligned tokens that are compared around a hit, and the share of them that must agree.
WINDOW, SIMILARITY = 15, 0.8
#: Seeds that one broadcast holds at most; each takes under 600 bytes.
BLOCK_SEEDS = 100_000


def token_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-case runs of letters and digits in ``text`` (null: none)."""
    tokens = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_remove(tokens, ""), lambda t: F.xxhash64(t))


def _seeded(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """A row for every mask at every position ``at`` of the token hashes ``h`` where it fits, with its ``key``."""
    shortest = min(map(len, masks))
    keys = [F.when(F.col("at") + len(mask) <= F.size("h"), F.xxhash64(
                F.lit(n), *[F.get("h", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]))
            for n, mask in enumerate(masks)]
    return (rows.where(F.size("h") >= shortest)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("h") - shortest)))
            .withColumn("key", F.explode(F.array(*keys))).where("key is not null"))


def benchmark_seeds(benchmark: DataFrame, masks: tuple[str, ...] = MASKS, window: int = WINDOW,
                    id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``key``, ``item``, ``around`` (the item's tokens near the seed) and ``lead`` (those before it).

    Items with the same tokens are searched once, under the smallest id.  A seed that an
    item repeats is kept once for every different surrounding.
    """
    items = (benchmark.select(F.col(id_column).alias("item"), token_hashes(F.col(text_column)).alias("h"))
             .groupBy("h").agg(F.min("item").alias("item")))
    reach = window - 1
    lead = F.least(F.col("at"), F.lit(reach))
    around = F.slice("h", F.col("at") - lead + 1, lead + max(map(len, masks)) + reach)
    return _seeded(items, masks).select("key", "item", around.alias("around"), lead.alias("lead")).distinct()


def searched_items(benchmark: DataFrame, masks: tuple[str, ...] = MASKS, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Each item's ``n_tokens`` and the item it is ``reported_as`` (null: too short to tell a leak from chance)."""
    items = benchmark.select(F.col(id_column).alias("item_id"), token_hashes(F.col(text_column)).alias("h"))
    named = items.groupBy("h").agg(F.min("item_id").alias("reported_as")).where(F.size("h") >= min(map(len, masks)))
    return items.join(named, "h", "left").select("item_id", F.size("h").alias("n_tokens"), "reported_as")


def _best_window(agree: Column, window: int) -> Column:
    """Most agreeing tokens in any ``window`` neighbours of a 0/1 array (all of it, if shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(agree) - window + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(
        F.slice(agree, s, window), F.lit(0), lambda total, x: total + x)))


def _agreement(tokens: Column, hit: Column) -> Column:
    """1 or 0 for each of the item's tokens around a hit that has a counterpart in the document."""
    first = hit["at"] - hit["lead"]
    here = F.greatest(first, F.lit(0))
    return F.zip_with(
        F.slice(tokens, here + 1, F.size(hit["around"]) - here + first),
        F.slice(hit["around"], here - first + 1, F.size(hit["around"])),
        lambda a, b: F.when(a == b, 1).otherwise(0))


def leaked_items(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, window: int = WINDOW,
                 similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text",
                 item_id_column: str = "item_id", item_text_column: str = "text",
                 block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    Returns ``id_column``, ``item_id``, ``n_agreeing`` (the most tokens that agree in
    ``window`` aligned ones around a hit) and ``first_token`` (where in the document the
    first such hit lies), one row for each pair.  Case, punctuation and spacing do not
    matter, and up to a fifth of the tokens may be substituted: masks ignore some
    positions, so that a seed still hits, and the tokens around it are then compared.
    Items with the same tokens are reported under the smallest id, and items with fewer
    tokens than the shortest mask match nothing: "Yes." leaks nowhere.  ``searched_items``
    names both.  Null texts and texts without
    tokens match nothing, in documents and benchmark alike.  Rows with a repeated id count as one document.
    Other columns are ignored.

    Only the benchmark's seeds are broadcast, in blocks of at most ``block_seeds`` rows,
    and each block is held against every document.  The hits, gathered by document, then
    meet their text once more for the comparison.
    """
    seeds = written(benchmark_seeds(benchmark, masks, window, item_id_column, item_text_column), "seeds")
    blocks = max(1, -(-2 * seeds.count() // block_seeds))
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    keys = _seeded(texts.select("doc", token_hashes(F.col("text")).alias("h")), masks).select("doc", "at", "key")

    def against(block: int) -> DataFrame:
        some = seeds.where(F.pmod(F.xxhash64("key", "item", "around"), F.lit(blocks)) == block) if blocks > 1 else seeds
        return keys.join(F.broadcast(some), "key").select("doc", F.struct("item", "at", "lead", "around").alias("hit"))

    hits = reduce(DataFrame.unionByName, map(against, range(blocks)))
    gathered = hits.groupBy("doc").agg(F.collect_list("hit").alias("hits"))
    near = texts.join(gathered, "doc").select("doc", "hits", token_hashes(F.col("text")).alias("h"))
    compared = near.select("doc", F.explode(F.transform("hits", lambda hit: F.struct(
        hit["item"].alias("item"), hit["at"].alias("at"),
        _best_window(_agreement(F.col("h"), hit), window).alias("n"),
        F.least(F.size(hit["around"]), F.lit(window)).alias("of")))).alias("x")).select("doc", "x.*")
    return (compared.where(F.col("n") >= F.ceil(F.col("of") * similarity)).groupBy("doc", "item")
            .agg(F.max("n").alias("n_agreeing"), F.min("at").alias("first_token"))
            .select(F.col("doc").alias(id_column), F.col("item").alias("item_id"), "n_agreeing", "first_token"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark passage."""
    leaks = leaked_items(docs, benchmark, id_column=id_column, **options).select(id_column).distinct()
    return docs.join(leaks, id_column, "left_anti").select(docs.columns)
