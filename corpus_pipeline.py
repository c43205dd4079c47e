"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import byte_bpe, decontaminate, personal_data, quality, simhash
from pedalflow.llm.batches import written
from pedalflow.llm.jobs import multilingual_ranks
from pedalflow.sources.tables import read_parquet_table


def numbered(docs: DataFrame) -> DataFrame:
    """Every document as ``doc`` with a ``row`` number of its own, written so that the numbers stay.

    Stages that decide by number judge rows with null or repeated ids one by one.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules, learnt from all labels, score below one half."""
    return quality.good_documents(docs, read_parquet_table(spark, data_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group (one row, if that id repeats)."""
    rows = numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.near_duplicates(rows.select(order.alias("id"), "doc.text"), id_column="id")
    copies = groups.where("id <> component_id").select("id.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows = numbered(docs)
    leaks = decontaminate.leaked_items(
        rows.select("row", "doc.text"), read_parquet_table(spark, data_dir, "benchmark"), id_column="row")
    return rows.join(leaks.select("row").distinct(), "row", "left_anti").select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; ``n_chars`` follows the new text."""
    texts = docs.toDF(*[c if c in ("doc_id", "text") else f"kept_{c}" for c in docs.columns])
    found = personal_data.personal_data(texts, personal_data.train_spans(texts))
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*[changed.get(c, F.col(new)).alias(c) for c, new in zip(docs.columns, texts.columns)])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, with the code points that each token spans."""
    return byte_bpe.encoded(docs, multilingual_ranks()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each reads what the one before it wrote."""
    docs = read_parquet_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
