"""Language of a text by compression: the dictionary that shortens it most names the language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices

UNKNOWN = "und"
#: Sample texts for each language, and the bytes of its dictionary, at most.
SAMPLE_TEXTS, DICTIONARY_BYTES = 400, 112 << 10
#: Characters of a piece of a long sample text.
PIECE = 140
#: Text bytes that are compressed with one dictionary before the next takes its turn.
SLICE_BYTES = 1 << 20


def language_dictionaries(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          lang_column: str = "lang", sample_texts: int = SAMPLE_TEXTS,
                          size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionary content for each language named in ``docs``.

    It is taken from a bounded sample: about ``sample_texts`` texts of each language, chosen
    by a hash of their id, or all if there are fewer.  They share ``size`` bytes; a text
    that is longer than its share gives pieces from its whole length.  Rows without text or
    language teach nothing.
    """
    rows = docs.where(F.col(lang_column).isNotNull() & (F.length(text_column) > 0)).select(
        F.col(lang_column).alias("lang"), F.xxhash64(id_column).alias("h"), F.col(text_column).alias("text"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row for each dictionary
    if not counts:
        return {}
    of_lang = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("lang"))
    chosen = rows.where(F.pmod("h", F.lit(1 << 30)) < of_lang({lang: sample_texts * (1 << 30) // n for lang, n in counts.items()}))
    share = of_lang({lang: max(size // min(n, sample_texts), 1) for lang, n in counts.items()})
    found: dict[str, list[bytes]] = {}
    # The sample is small and sorted here: a sort by Spark would first scan all texts once more for its ranges.
    for row in sorted(chosen.select("lang", "h", spread_pieces(F.col("text"), share).alias("text")).collect()):
        found.setdefault(row.lang, []).append(row.text.lower().encode())
    return {lang: b" ".join(texts)[:size] for lang, texts in found.items()}


def spread_pieces(text: Column, share: Column) -> Column:
    """About ``share`` characters of ``text``: all of a short one, else pieces at even distances from its start to its end."""
    n = F.greatest(F.floor(share / PIECE), F.lit(1)).cast("int")
    piece = F.least(share, F.lit(PIECE)).cast("int")
    step = (F.length(text) - piece) / F.greatest(n - 1, F.lit(1))
    pieces = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring(text, (F.floor(i * step) + 1).cast("int"), piece))
    return F.when(F.length(text) <= share, text).otherwise(F.array_join(pieces, " "))


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=level)
        out.append((lang, zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False)))
    return out


def has_letters(text: str | None) -> bool:
    return bool(text) and not (text.isascii() and text.upper() == text.lower()) and any(map(str.isalpha, text))


def compressed_sizes(texts: list[str | None], compressors) -> list[list[int]]:
    """The bytes that each dictionary leaves of each text; none for a text without letters.

    A dictionary goes over all texts before the next one does, so its search tables stay
    in the processor's cache.
    """
    data = [text.lower().encode() if has_letters(text) else None for text in texts]
    sizes = [[] for _ in texts]
    for _, compressor in compressors:
        for text, found in zip(data, sizes):
            if text is not None:
                found.append(len(compressor.compress(text)))
    return sizes


def closest_language(sizes: list[int], compressors, min_margin: float = 0.0) -> tuple[str, float]:
    """The language whose dictionary leaves the fewest bytes, and by what share it beats the next.

    Ties go to the language named first.  No sizes, or a margin below ``min_margin``, give ``UNKNOWN``.
    """
    if not sizes:
        return UNKNOWN, 0.0
    (best, i), *others = sorted((size, i) for i, size in enumerate(sizes))
    margin = 1 - best / others[0][0] if others else 1.0
    return (compressors[i][0] if margin >= min_margin else UNKNOWN), margin


def languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.0, level: int = 12,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (the margin, 0 to 1) of every whole text.

    Null and empty texts and those without a letter are ``UNKNOWN`` with score 0, as are
    texts that no dictionary shortens by ``min_margin`` more than the next; with 0 the best
    is always named.  Repeated texts get the same answer; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value, level)
        for part in slices(batches, "text", SLICE_BYTES):
            found = [closest_language(sizes, compressors, min_margin)
                     for sizes in compressed_sizes(part.column("text").to_pylist(), compressors)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
                           ).withColumnRenamed("id", id_column)
