"""The operators applied to the tables of a data folder, each to all of its rows."""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import (byte_bpe, decontaminate, language, passages, personal_data, phrases, quality, simhash,
                           suffixes, token_files, vectors, warc)
from pedalflow.session import scratch_path
from pedalflow.sources.tables import read_parquet_table


def multilingual_ranks(folder: str | None = None) -> bytes:
    """The rank file of the multilingual byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from all learning: a third of the ids, by their CRC-32."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_parquet_table(spark, data_dir, "documents"))


def digest_tokens(part: pa.RecordBatch, table: list[bytes]) -> pa.RecordBatch:
    """Token count and digests of the ids, of the decoded bytes and of the tokens' places, for a batch of encoded texts."""
    ids, starts, ends = ([x.values.to_numpy() for x in part.column(c)] for c in ("ids", "starts", "ends"))
    sha = lambda values: [hashlib.sha256(v).hexdigest() for v in values]
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array([len(x) for x in ids], pa.int64()), pa.array(sha(x.astype("<u4").tobytes() for x in ids)),
         pa.array(sha(byte_bpe.decode_ids(x.tolist(), table) for x in ids)),
         pa.array(sha(a.tobytes() + b.tobytes() for a, b in zip(starts, ends)))],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "offsets_sha256"])


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests to compare runs by."""
    return byte_bpe.encoded(
        read_parquet_table(spark, data_dir, "documents"), multilingual_ranks(), digest_tokens,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, offsets_sha256 string")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with that item."""
    return decontaminate.leaked_items(
        read_parquet_table(spark, data_dir, "documents"), read_parquet_table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes when passages of 35 words may occur once only."""
    kept = passages.without_repeated_passages(read_parquet_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs, labels = (read_parquet_table(spark, data_dir, name) for name in ("documents", "labels"))
    scores = quality.quality_scores(docs, labels.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes when earlier documents keep all strings of 50 bytes."""
    kept = suffixes.without_earlier_strings(read_parquet_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that aren't held out."""
    docs = read_parquet_table(spark, data_dir, "documents")
    found = language.languages(docs, language.language_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    docs = read_parquet_table(spark, data_dir, "documents")
    found = personal_data.personal_data(docs.select("doc_id", "text"), personal_data.train_spans(docs))
    counts = [personal_data.count_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("base").cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    path = scratch_path(spark, "archive")
    warc.write_archive(read_parquet_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    rows = read_parquet_table(spark, data_dir, "embeddings")
    return vectors.nearest(rows, rows.where(F.col("vec_id") % 20 == 0))


def token_checksums(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ids_crc32``, the CRC-32 of the ids as 32-bit integers, in place of ``ids``."""
    def run(batches):
        for batch in batches:
            ids, places = batch.column("ids"), batch.schema.get_field_index("ids")
            data, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield batch.remove_column(places).append_column("ids_crc32", sums)

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "ids"]
    return rows.mapInArrow(run, ", ".join([*kinds, "ids_crc32 long"]))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's tokens, read from the files they were written to."""
    path = scratch_path(spark, "tokens")
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    token_files.write_tokens(read_parquet_table(spark, data_dir, "documents"), path, tokenizer)
    return token_checksums(token_files.read_tokens(spark, path))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(read_parquet_table(spark, data_dir, "documents"))
