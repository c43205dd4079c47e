"""Row-level trip quality: the latest filing of every ride, with the rules it breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.quality import BAD_DURATION, NULL_START_STATION, NULL_STARTED_AT
from pedalflow.schemas import TRIP_COLUMNS

#: What makes a ride bad, under the names that the quality report uses.  An unknown time breaks no duration rule.
RULES = {
    NULL_STARTED_AT: "started_at is null",
    NULL_START_STATION: "start_station_id is null",
    BAD_DURATION: "coalesce(ended_at <= started_at, false)",
}


def latest_filings(trips: DataFrame) -> DataFrame:
    """One row per ``ride_id``: its row of the greatest ``archive_month``, ties by all columns in order (NULL lowest).

    A ride filed over and over is reduced in every task before the shuffle.
    """
    filing = F.max(F.struct("archive_month", *TRIP_COLUMNS)).alias("latest")
    return trips.groupBy(F.col("ride_id").alias("ride")).agg(filing).select("latest.*").select(*TRIP_COLUMNS)


def with_broken_rules(trips: DataFrame) -> DataFrame:
    """Adds ``broken_rules``, the names of all rules that a trip breaks (none: empty)."""
    return trips.withColumn("broken_rules", F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()])))
