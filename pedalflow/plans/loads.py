"""Loading jobs: archive staging, the trips table and the station status table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.names import clean_column_names
from pedalflow.operators.trips import coerce_trips, with_staging_partition
from pedalflow.plans.common import state_dir, table, trip_rows
from pedalflow.sinks import loads
from pedalflow.sources.archives import archive_records
from pedalflow.sources.tables import read_csv


def ingest_trip_archives(spark: SparkSession, data_dir: str, first_month: str | None = None,
                         last_month: str | None = None, staging: str | None = None) -> DataFrame:
    """Reads every CSV member of the landed archives in the month range, types the
    records and appends them to the staging folder partitioned by year and month.

    Returns the records of this run, read back from the files it staged.
    """
    lines = table(spark, data_dir, "archive_lines")
    records = archive_records(lines, first_month, last_month)
    return loads.write_staged(records, staging or state_dir(spark, "staged_trips", data_dir))


def ingest_trip_csv(spark: SparkSession, path: str, staging: str, run_date: date) -> DataFrame:
    """Stages the trips of plain CSV exports that share one header (a file, folder or glob).

    Header names are cleaned and the fields typed as those of the archives.  Trips without
    a start time are staged under the month of ``run_date``.  Returns the records of this run.
    """
    lines = read_csv(spark, path)
    records = coerce_trips(lines.toDF(*clean_column_names(lines.columns)))
    return loads.write_staged(with_staging_partition(records, run_date), staging)


def load_trips(spark: SparkSession, data_dir: str, name: str = "trips") -> DataFrame:
    """Month-by-month load with plain key equality."""
    return loads.load_trips(trip_rows(spark, data_dir), name, null_safe=False, rebuild=True)


def load_trips_null_safe(spark: SparkSession, data_dir: str, name: str = "trips_rerun_safe") -> DataFrame:
    """Month-by-month load where NULL station ids match NULL."""
    return loads.load_trips(trip_rows(spark, data_dir), name, null_safe=True, rebuild=True)


def merge_new_months(spark: SparkSession, data_dir: str, first_new: str = "2024-04", name: str = "trips_by_date") -> DataFrame:
    """Merges the months from ``first_new`` on, each by a run of its own, into a table by trip date that holds the earlier ones."""
    rows = trip_rows(spark, data_dir)
    loads.store_trips_by_date(rows.where(F.col("archive_month") < first_new), name)
    with loads.staged_batches(rows.where(F.col("archive_month") >= first_new), "archive_month") as (_, months):
        for _, month in months:
            loads.load_trips(month, name, by_date=True)
    return spark.table(name)


def curate_trips(spark: SparkSession, data_dir: str, name: str = "clean_trips", quarantine: str = "quarantined_trips") -> DataFrame:
    """Writes the latest filing of every ride to the clean table, or to quarantine with the rules it breaks."""
    return loads.load_curated_trips(trip_rows(spark, data_dir), name, quarantine)


def archive_to_trips(spark: SparkSession, data_dir: str, name: str = "trips_from_archives") -> DataFrame:
    """Rerun-safe load straight from the archives, one archive per batch."""
    lines = table(spark, data_dir, "archive_lines")
    records = archive_records(lines, keep_archive=True)
    return loads.archive_to_trips(records, name, rebuild=True)


def load_station_status(spark: SparkSession, data_dir: str, name: str = "station_status") -> DataFrame:
    """Daily status exports upserted file by file on (station_id, date)."""
    return loads.load_station_status(table(spark, data_dir, "status_archive"), name, rebuild=True)
