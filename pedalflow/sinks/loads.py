"""Monthly and daily loads: staging, the trips table and the station status table.

The first batch of a load creates the table.  All later ones are upserted in
their order by a single write of the partitions they touch, so a partition that
many batches touch is still shuffled and written once.  The list of batches (months or
files) and their partitions is small and read on the driver; the rows never are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.time import epoch_seconds_to_date
from pedalflow.operators.curation import latest_filings, with_broken_rules
from pedalflow.operators.trips import with_trip_date, with_year_month
from pedalflow.schemas import STATUS_ARCHIVE_COLUMNS, TRIP_COLUMNS, TRIP_KEY
from pedalflow.session import checkpoint_dir, remove_scratch, scratch_path
from pedalflow.sinks.tables import MergeConflictError, append_table, replace_table, table_exists, upsert_table, write_noting

#: Station id columns that may compare NULL-safely in the trip key.
NULLABLE_TRIP_KEYS = ["start_station_id", "end_station_id"]

#: Partition columns of the trips table.
TRIP_PARTITIONS = ["year", "month"]

#: The finer layout, with a partition for each date of ``started_at``.
DATE_PARTITIONS = ["trip_date"]


def _batches(df: DataFrame, column: str, path: str) -> list:
    """Writes ``df`` to ``path`` by batch and returns the batch labels in ascending order.

    A row without a label belongs to no batch; rather than leave it out of the
    table unnoticed, the load stops.
    """
    labels = write_noting(df, column, path)
    if any(label is None for label in labels):
        raise ValueError(f"rows with a NULL {column} belong to no batch")
    return sorted(labels)


@contextmanager
def staged_batches(df: DataFrame, column: str) -> Iterator[tuple[DataFrame, list[tuple[object, DataFrame]]]]:
    """The rows to load, and ``(label, rows)`` for every value of ``column`` in
    ascending order (a NULL value stops the load).

    ``df`` is written once, partitioned by
    ``column``, into a fresh folder under the shared checkpoint folder; each
    batch's rows are then a pruned read of its own partition instead of another
    scan of the whole input.  Hot batches are split by adaptive execution on the
    write.  The folder is removed when the block ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"batches-{column}")
    try:
        labels = _batches(df, column, path)
        staged = spark.read.schema(df.schema).parquet(path)
        yield staged, [(label, staged.where(F.col(column) == label)) for label in labels]
    finally:
        remove_scratch(spark, path)


def write_staged(records: DataFrame, root: str) -> DataFrame:
    """Stages typed trip records as Parquet partitioned by text ``year`` and
    ``month``, and returns the rows this run wrote.

    Like the monthly staging job, a rerun appends the rows again.  The records are
    checkpointed once; both the staged files and the returned rows come from there.
    """
    checkpoint_dir(records.sparkSession)
    records = records.checkpoint(eager=True)
    append_table(records, root, TRIP_PARTITIONS)
    return records


def load_trips_batch(batch: DataFrame, name: str, create: bool, null_safe: bool = False,
                     root: str | None = None, by_date: bool = False) -> DataFrame:
    """Loads one batch of trips: creates the table, or upserts on the trip key."""
    rows = _laid_out(batch.select(*TRIP_COLUMNS), by_date)
    layout = DATE_PARTITIONS if by_date else TRIP_PARTITIONS
    if create:
        return replace_table(rows, name, root, layout)
    return upsert_table(rows, name, TRIP_KEY, NULLABLE_TRIP_KEYS if null_safe else (), layout, root)


def _laid_out(trips: DataFrame, by_date: bool) -> DataFrame:
    return with_trip_date(trips) if by_date else with_year_month(trips)


def _load_batches(rows: DataFrame, batch_column: str, name: str, keys: list[str], null_safe_keys: list[str],
                  layout: list[str], root: str | None, rebuild: bool) -> None:
    """Creates table ``name`` from the first batch if there is none or it is to be
    rebuilt, and upserts all others in ascending order.

    If two rows of a batch match one stored row, the batches before it are stored and the load stops.
    """
    touched: dict[object, list[tuple]] = {}
    for label, *partition in rows.select(batch_column, *layout).distinct().collect():
        touched.setdefault(label, []).append(tuple(partition))
    if None in touched:
        raise ValueError(f"rows with a NULL {batch_column} belong to no batch")
    labels = sorted(touched)
    batch = lambda label: rows.where(F.col(batch_column) == label).drop(batch_column)
    if labels and (rebuild or not table_exists(rows.sparkSession, name)):
        replace_table(batch(labels.pop(0)), name, root, layout)
    if not labels:
        return
    later = rows.where(F.col(batch_column) >= labels[0])
    partitions = list({p for label in labels for p in touched[label]})
    try:
        upsert_table(later, name, keys, null_safe_keys, layout, root, (partitions, True), batch_column)
    except MergeConflictError:
        for label in labels:
            upsert_table(batch(label), name, keys, null_safe_keys, layout, root)
        raise


def _load_trips(trips: DataFrame, batch_column: str, name: str, null_safe: bool, root: str | None, rebuild: bool,
                by_date: bool = False) -> DataFrame:
    rows = _laid_out(trips.select(*TRIP_COLUMNS, batch_column), by_date)
    _load_batches(rows, batch_column, name, TRIP_KEY, NULLABLE_TRIP_KEYS if null_safe else [],
                  DATE_PARTITIONS if by_date else TRIP_PARTITIONS, root, rebuild)
    return trips.sparkSession.table(name)


def load_trips(trips: DataFrame, name: str = "trips", batch_column: str = "archive_month",
               null_safe: bool = False, root: str | None = None, rebuild: bool = False,
               by_date: bool = False) -> DataFrame:
    """Loads batches of trips in ascending order of ``batch_column`` into table ``name``.

    The first batch creates the table if there is none, or if ``rebuild`` asks to
    start afresh; every other one is upserted on
    (started_at, start_station_id, end_station_id, rideable_type).  With
    ``null_safe`` NULL station ids match each other, so re-filed dockless trips
    update instead of duplicating.  The table is partitioned by integer
    ``year`` and ``month`` of ``started_at``, or ``by_date`` by ``trip_date``.
    """
    return _load_trips(trips, batch_column, name, null_safe, root, rebuild, by_date)


def store_trips_by_date(trips: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Stores ``trips`` as they are as table ``name``, a partition for each date of ``started_at``."""
    return replace_table(_laid_out(trips.select(*TRIP_COLUMNS), True), name, root, DATE_PARTITIONS)


def load_curated_trips(trips: DataFrame, name: str, quarantine: str, root: str | None = None) -> DataFrame:
    """Splits the latest filings of all rides: good ones to table ``name``, bad ones to ``quarantine`` with ``broken_rules``.

    The filings are found once and checkpointed, so both tables hold each ride exactly once.
    """
    checkpoint_dir(trips.sparkSession)
    judged = with_broken_rules(latest_filings(trips)).checkpoint()
    bad = F.size("broken_rules") > 0
    replace_table(judged.where(bad), quarantine, root)
    return replace_table(judged.where(~bad).drop("broken_rules"), name, root)


def status_date(last_updated: str = "last_updated"):
    """Date of a status export's ``last_updated``: epoch seconds (all digits, UTC) or
    ISO ``YYYY-MM-DD`` followed by ``T`` or a space and a time; else NULL."""
    c = F.col(last_updated)
    iso = F.regexp_replace(c, "^(\\d{4}-\\d{2}-\\d{2})T", "$1 ")
    return (
        F.when(c.rlike(r"^\d+$"), epoch_seconds_to_date(c.try_cast("bigint")))
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d"), F.to_date(iso.try_cast("timestamp_ntz")))
    )


def load_station_status(exports: DataFrame, name: str = "station_status",
                        file_column: str = "archive_file", root: str | None = None,
                        rebuild: bool = False) -> DataFrame:
    """Loads daily status export files in file order into table ``name``.

    Each file adds ``date``; the first creates the table if there is none or
    ``rebuild`` asks to start afresh, every other one is upserted on (station_id, date) with plain equality.  Partitioned by date.
    """
    rows = exports.select(*STATUS_ARCHIVE_COLUMNS, status_date().alias("date"), file_column)
    _load_batches(rows, file_column, name, ["station_id", "date"], [], ["date"], root, rebuild)
    return exports.sparkSession.table(name)


def archive_to_trips(records: DataFrame, name: str = "trips", root: str | None = None,
                     rebuild: bool = False) -> DataFrame:
    """Rerun-safe load straight from archive records (with their ``archive`` path).

    One batch per archive in ascending order, upserted with NULL-safe station
    ids, so loading a month again leaves the table unchanged.  The records are
    parsed once, into the shared checkpoint folder.
    """
    with staged_batches(records.select(*TRIP_COLUMNS, "archive"), "archive") as (staged, _):
        return _load_trips(staged, "archive", name, True, root, rebuild)
