"""Inputs shared by the jobs: the raw tables and what is derived from them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pedalflow.session import warehouse_dir
from pedalflow.sources.messages import history_from_messages
from pedalflow.sources.tables import read_parquet_table, read_trip_rows, trip_columns


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged trip rows with the 13 trip columns."""
    return trip_columns(read_trip_rows(spark, data_dir))


def trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged trip rows with their ``archive_month``."""
    return read_trip_rows(spark, data_dir)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station history replayed from the status messages (ingest time = broker minute)."""
    return history_from_messages(read_parquet_table(spark, data_dir, "status_messages"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, name)


def source_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, to keep per-input state apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def state_dir(spark: SparkSession, kind: str, data_dir: str) -> str:
    """Stable folder under the warehouse for ``kind`` state belonging to one input folder."""
    return f"{warehouse_dir(spark)}/{kind}/{source_tag(data_dir)}"
