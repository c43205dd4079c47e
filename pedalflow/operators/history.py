"""Station history analyses.

The history has one row per status message: ``station_id``, both counts,
``event_time`` (text), ``ingest_time`` (the micro-batch) and ``utilization_pct``.

Order within a station is ``ingest_time, event_time, bikes, docks`` with NULL
lowest.  "Latest row" questions use ``max`` over a struct of that order, a
hash aggregation with map-side partial results, so a station holding a third
of all rows is still reduced in every task before the shuffle.

Running counts and run lengths need the rows in order.  The rows are
range-partitioned on (station, history order, row id): Spark samples the sort
keys and cuts them into chunks of similar size, so a hot station, an hour
holding a whole stream backlog, or a pile of identical copies all spread over
many tasks.  Each chunk is counted on its own, and a small per-(station,
chunk) table carries the counts across chunks.  No task ever holds more than
one chunk.  Where the rows and the per-chunk table both read the chunks, the
chunked rows are checkpointed once so both see the same boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.stations import status_color
from pedalflow.functions.time import utc_hour
from pedalflow.session import checkpoint_dir

ORDER_COLUMNS = ["ingest_time", "event_time", "num_bikes_available", "num_docks_available"]


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def station_series(history: DataFrame, station_id: str) -> DataFrame:
    """Bikes, docks and utilization of one station by ``ingest_time``."""
    return history.where(F.col("station_id") == station_id).select(
        "ingest_time", "num_bikes_available", "num_docks_available", "utilization_pct")


def station_utilization(history: DataFrame) -> DataFrame:
    """Plain mean of per-row utilization per station; NULL station is its own row."""
    return history.groupBy("station_id").agg(F.avg("utilization_pct").alias("avg_utilization"))


def peak_hours(history: DataFrame) -> DataFrame:
    """Mean available bikes per UTC hour of ``ingest_time``.  Nothing is ranked."""
    return history.groupBy(utc_hour("ingest_time").alias("hour")).agg(
        F.avg("num_bikes_available").alias("avg_bikes"))


def station_outages(history: DataFrame) -> DataFrame:
    """Rows with zero bikes per station (rows, not episodes); stations without are absent."""
    return (history.where(F.col("num_bikes_available") == 0).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("outage_events")))


def top_outage_stations(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with most zero-bike rows, ties by id; NULL id left out."""
    counted = station_outages(history.where(F.col("station_id").isNotNull()))
    return counted.orderBy(F.col("outage_events").desc(), F.col("station_id").asc()).limit(n)


def bikes_over_time(history: DataFrame) -> DataFrame:
    """Sum of available bikes per ``ingest_time``; an all-NULL batch sums to 0."""
    return (history.where(F.col("ingest_time").isNotNull()).groupBy("ingest_time")
            .agg(F.coalesce(F.sum("num_bikes_available"), F.lit(0)).cast("bigint").alias("total_bikes")))


def utilization_over_time(history: DataFrame) -> DataFrame:
    """Mean utilization per ``ingest_time``."""
    return (history.where(F.col("ingest_time").isNotNull()).groupBy("ingest_time")
            .agg(F.avg("utilization_pct").alias("avg_utilization")))


def station_peak_hours(history: DataFrame, station_id: str) -> DataFrame:
    """Mean available bikes per UTC hour of ingestion for one station."""
    rows = history.where((F.col("station_id") == station_id) & F.col("num_bikes_available").isNotNull())
    return rows.groupBy(utc_hour("ingest_time").alias("hour")).agg(
        F.avg("num_bikes_available").alias("avg_bikes"))


# ---------------------------------------------------------------- latest rows

def latest_status(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The last row of every non-NULL station in history order (NULL lowest).

    Rows equal in all four order columns are equal in every output column, so
    any of them may be kept.
    """
    columns = columns or [c for c in history.columns if c != "station_id"]
    payload = [c for c in columns if c not in ORDER_COLUMNS]
    best = F.max(F.struct(_order_struct().alias("o"), *[F.col(c) for c in payload])).alias("best")
    latest = history.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(best)
    out = [F.col("station_id")]
    for c in columns:
        out.append((F.col(f"best.o.{c}") if c in ORDER_COLUMNS else F.col(f"best.{c}")).alias(c))
    return latest.select(*out)


def current_outages(history: DataFrame) -> DataFrame:
    """Stations whose latest row shows zero bikes (a station empty only earlier is absent)."""
    latest = latest_status(history, ["num_bikes_available", "ingest_time"])
    return latest.where(F.col("num_bikes_available") == 0).select(
        "station_id", "num_bikes_available", "ingest_time")


def snapshot_as_of(history: DataFrame, at: datetime | Column) -> DataFrame:
    """Every station's last row with ``ingest_time <= at``, red when empty else green."""
    bound = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    kept = history.where(F.col("ingest_time") <= bound)
    latest = latest_status(kept, ["num_bikes_available", "ingest_time"])
    return latest.select("station_id", "num_bikes_available", "ingest_time",
                         status_color().alias("status_color"))


# ---------------------------------------------------------------- running counts and runs

def _in_order_chunks(rows: DataFrame) -> DataFrame:
    """``rows`` range-partitioned on (station, history order, row id), with the
    partition index as ``chunk``.

    Chunks of one station are consecutive in history order.  The row id makes
    every sort key distinct, so even identical rows can fall into different
    chunks; it is stable when a task is rerun because the scan's partitions are.

    Range boundaries come from a sample, so two separate range shuffles of the
    same rows may cut them differently; branches that share chunks must read them
    from one checkpoint.
    """
    keyed = rows.withColumn("_row", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(*_chunk_order())
    return ranged.withColumn("chunk", F.spark_partition_id())


def _chunk_order() -> list[Column]:
    return ([F.col("station_id").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS] + [F.col("_row").asc()])


def _within_chunk() -> Window:
    return Window.partitionBy("chunk", "station_id").orderBy(*_chunk_order()[1:])


def _count_down_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``inner_count``, the running count of down rows per station, to one chunk in order."""
    station, total = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("station_id")
        codes = ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        down = batch.column("is_down").to_numpy(zero_copy_only=False).astype(np.int64)
        running, starts = np.cumsum(down), np.flatnonzero(np.diff(codes, prepend=-2))
        before = running[starts] - down[starts]
        if ids[0].as_py() == station:
            before[0] -= total
        count = running - np.repeat(before, np.diff(starts, append=len(codes)))
        station, total = ids[-1].as_py(), count[-1]
        yield batch.append_column("inner_count", pa.array(count))


def with_down_count(history: DataFrame) -> DataFrame:
    """``is_down`` (zero bikes; NULL is not down) and ``down_duration``, the running
    count of down rows per station in history order.  It never resets and is a
    count, not a time; NULL for rows without a station.  Rows equal in all
    order columns take consecutive counts in either order.

    All rows are shuffled once, into chunks in order; each chunk counts its own down
    rows as it is written.  The down rows of the station's earlier
    chunks come from the per-chunk table (at most one row per chunk and
    station), which adaptive execution broadcasts once its size is known.
    """
    is_down = F.coalesce(F.col("num_bikes_available") == 0, F.lit(False))
    chunks = _in_order_chunks(history.withColumn("is_down", is_down)).sortWithinPartitions(*_chunk_order())
    schema = T.StructType([*chunks.schema.fields, T.StructField("inner_count", T.LongType())])
    checkpoint_dir(history.sparkSession)
    # Both branches below, and every retried task, read one assignment of rows to chunks.
    counted = chunks.mapInArrow(_count_down_rows, schema).checkpoint(eager=True)
    per_chunk = counted.groupBy("station_id", "chunk").agg(F.max("inner_count").alias("chunk_down"))
    before = Window.partitionBy("station_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        F.col("station_id").alias("o_station"), F.col("chunk").alias("o_chunk"),
        F.coalesce(F.sum("chunk_down").over(before), F.lit(0)).alias("offset"))
    cond = counted["station_id"].eqNullSafe(offsets["o_station"]) & (counted["chunk"] == offsets["o_chunk"])
    joined = counted.join(offsets, cond, "left")
    total = F.when(F.col("station_id").isNotNull(), F.col("offset") + F.col("inner_count"))
    return joined.select(*history.columns, "is_down", total.cast("bigint").alias("down_duration"))


def outage_episodes(history: DataFrame) -> DataFrame:
    """Zero-bike episodes per station next to the zero-row count.

    Rows with NULL bikes are dropped; an episode is a maximal run of consecutive
    remaining rows with zero bikes.  Runs are counted inside each chunk; a run
    that continues from the station's previous chunk is joined to it using
    each chunk's first and last row.
    """
    rows = history.where(F.col("station_id").isNotNull() & F.col("num_bikes_available").isNotNull())
    rows = rows.withColumn("zero", (F.col("num_bikes_available") == 0).cast("int"))
    chunks = _in_order_chunks(rows)
    prev = F.lag("zero").over(_within_chunk())
    chunks = chunks.withColumn("starts", ((F.col("zero") == 1) & F.coalesce(prev == 0, F.lit(False))).cast("int"))
    pos = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("_row"))
    per_chunk = chunks.withColumn("pos", pos).groupBy("station_id", "chunk").agg(
        F.sum("starts").alias("inner_starts"),
        F.sum("zero").alias("zeros"),
        F.min_by("zero", "pos").alias("first_zero"),
        F.max_by("zero", "pos").alias("last_zero"),
    )
    prev_last = F.lag("last_zero").over(Window.partitionBy("station_id").orderBy("chunk"))
    per_chunk = per_chunk.withColumn(
        "episodes",
        F.col("inner_starts") + ((F.col("first_zero") == 1) & F.coalesce(prev_last == 0, F.lit(True))).cast("int"),
    )
    return (per_chunk.groupBy("station_id")
            .agg(F.sum("episodes").cast("bigint").alias("episodes"),
                 F.sum("zeros").cast("bigint").alias("down_rows"))
            .where(F.col("down_rows") > 0))


# ---------------------------------------------------------------- quality

def history_quality_report(history: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``negative_counts`` and ``passed`` (non-empty, none negative)."""
    negative = (F.col("num_bikes_available") < 0) | (F.col("num_docks_available") < 0)
    report = history.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_counts"),
    )
    return report.withColumn("passed", (F.col("row_count") > 0) & (F.col("negative_counts") == 0))


# ---------------------------------------------------------------- reports against trips and time

def status_staleness(messages: DataFrame) -> DataFrame:
    """Per station, how far its reports lag behind the messages that carry them, in seconds.

    ``messages`` holds ``station_id``, ``last_reported`` (epoch seconds) and
    ``broker_time``.  ``age_s`` counts from the newest report to the newest message of any
    station, so a station that fell silent keeps ageing.
    """
    sent = F.unix_micros("broker_time") / 1_000_000
    newest = messages.agg(F.max(sent).alias("newest"))
    found = messages.where("station_id is not null").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("messages"), F.avg(sent - F.col("last_reported")).alias("mean_lag_s"),
        F.max(sent - F.col("last_reported")).alias("max_lag_s"), F.max("last_reported").alias("last"))
    return found.crossJoin(newest).select(  # newest is one row
        "station_id", "messages", "mean_lag_s", "max_lag_s", F.timestamp_seconds("last").alias("last_report"),
        (F.col("newest") - F.col("last")).alias("age_s"))


def rebalancing_need(messages: DataFrame, trips: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per station and hour of day: mean bikes and docks, trips started and ended, and what is needed.

    A station runs 'empty' where more trips start than end and bikes are scarcer than docks,
    'full' in the opposite case; without a mean the need is NULL.  Trip times are wall-clock
    in ``zone``, where the hour of ``broker_time`` is taken too.  The three sources are
    aggregated, put together and summed, so nothing but counts is shuffled.
    """
    none = F.lit(None)
    parts = [("bikes", "double"), ("n_bikes", "long"), ("docks", "double"), ("n_docks", "long"), ("started", "long"), ("ended", "long")]
    shaped = lambda df, have: df.select("station_id", "hour", *[
        (F.col(c) if c in have else none).cast(t).alias(c) for c, t in parts])
    local = F.from_utc_timestamp(F.to_utc_timestamp("broker_time", messages.sparkSession.conf.get("spark.sql.session.timeZone")), zone)
    seen = messages.withColumn("hour", F.hour(local)).groupBy("station_id", "hour").agg(
        F.sum("num_bikes_available").alias("bikes"), F.count("num_bikes_available").alias("n_bikes"),
        F.sum("num_docks_available").alias("docks"), F.count("num_docks_available").alias("n_docks"))
    moved = [shaped(trips.select(F.col(f"{side}_station_id").alias("station_id"), F.hour(time).alias("hour"))
                    .groupBy("station_id", "hour").agg(F.count(F.lit(1)).alias(name)), (name,))
             for side, time, name in (("start", "started_at", "started"), ("end", "ended_at", "ended"))]
    every = shaped(seen, ("bikes", "n_bikes", "docks", "n_docks")).unionByName(moved[0]).unionByName(moved[1])
    total = every.where("station_id is not null and hour is not null").groupBy("station_id", "hour").agg(
        *[F.sum(c).alias(c) for c, _ in parts])
    mean = lambda value, n: F.when(F.col(n) > 0, F.col(value) / F.col(n))
    out = total.select("station_id", "hour", mean("bikes", "n_bikes").alias("mean_bikes"), mean("docks", "n_docks").alias("mean_docks"),
                       F.coalesce("started", F.lit(0)).alias("started"), F.coalesce("ended", F.lit(0)).alias("ended"))
    need = (F.when(F.col("mean_bikes").isNull() | F.col("mean_docks").isNull(), none.cast("string"))
            .when((F.col("started") > F.col("ended")) & (F.col("mean_bikes") < F.col("mean_docks")), "empty")
            .when((F.col("ended") > F.col("started")) & (F.col("mean_docks") < F.col("mean_bikes")), "full").otherwise("none"))
    return out.withColumn("need", need)
