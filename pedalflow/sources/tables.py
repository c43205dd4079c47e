"""Scans of stored tables and raw table folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw input table kept as ``<root>/<name>.parquet``."""
    return read_table(spark, table_path(root, name))


def read_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Current snapshot of a table, by path (when ``target`` holds a '/') or by catalog name."""
    if "/" in target:
        return spark.read.format(fmt).load(target)
    return spark.table(target)


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Header CSV from a file, folder or glob; all columns text unless ``infer``."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", infer)
        .option("escape", '"')
        .csv(path)
    )


def read_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged trip lines of the monthly archives (13 trip columns plus ``archive_month``)."""
    return read_parquet_table(spark, root, "trip_rows")


def trip_columns(df: DataFrame) -> DataFrame:
    """Only the 13 trip columns, in archive order."""
    return df.select(*TRIP_COLUMNS)


def years_filter(years: Iterable[int], column: str = "started_at"):
    """Predicate 'started in one of ``years``' written as time ranges.

    Ranges on the raw column reach the Parquet reader as pushed filters, unlike
    ``year(started_at) IN (...)``.
    """
    cond = F.lit(False)
    for y in sorted(set(int(v) for v in years)):
        lo = F.lit(f"{y}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{y + 1}-01-01 00:00:00").cast("timestamp_ntz")
        cond = cond | ((F.col(column) >= lo) & (F.col(column) < hi))
    return cond


def read_trips(spark: SparkSession, root: str, years: Iterable[int], fmt: str = "parquet",
               partitioned: bool = False) -> DataFrame:
    """Trips of the chosen years with the pinned 13-column schema.

    ``partitioned`` tables carry integer ``year`` partitions, which are pruned;
    otherwise the year bound is pushed to the scan as a time range.
    """
    years = list(years)
    reader = spark.read.format(fmt)
    if partitioned:
        df = reader.load(root).where(F.col("year").isin(years))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_SCHEMA.fields])
    df = reader.load(root)
    return df.where(years_filter(years)).select(
        *[F.col(f.name).cast(f.dataType) for f in TRIP_SCHEMA.fields]
    )
