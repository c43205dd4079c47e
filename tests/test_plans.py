"""Physical plans: filters reach the Parquet scan, scans read only the needed
columns, aggregations are partial before the shuffle, trip analyses stay in
the JVM, and the running count shuffles its rows once per step."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from pedalflow.operators import history as hist
from pedalflow.operators.joins import join_small, side_size
from pedalflow.operators import trip_stats
from pedalflow.operators.trips import filter_trips, with_year_month
from pedalflow.plans.common import history, trips
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sources.tables import read_trips
from tests.conftest import data_root

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_year_filter_is_pushed_to_the_scan(spark):
    path = os.path.join(small_folder(), "trip_rows.parquet")
    plan = plan_text(read_trips(spark, path, [2024]))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(started_at" in plan
    assert "LessThan(started_at" in plan


def test_year_partitions_are_pruned(spark, scratch):
    root = os.path.join(scratch, "plans", "trips_by_year")
    t = with_year_month(trips(spark, small_folder()))
    t.write.mode("overwrite").partitionBy("year", "month").parquet(root)
    df = read_trips(spark, root, [2024], partitioned=True)
    plan = plan_text(df)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert df.count() == t.where(F.col("year") == 2024).count()


def test_dashboard_date_range_is_pushed_to_the_scan(spark):
    df = filter_trips(trips(spark, small_folder()), ["member"], ["classic_bike"],
                      (dt.date(2024, 1, 1), dt.date(2024, 1, 31)))
    pushed = plan_text(df).split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "started_at" in pushed and "member_casual" in pushed and "rideable_type" in pushed


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(trip_stats.trips_by_hour(trips(spark, small_folder())))
    schema = plan.split("ReadSchema: ", 1)[1].splitlines()[0]
    assert schema == "struct<started_at:timestamp_ntz>"
    unused = [c for c in TRIP_COLUMNS if c != "started_at"]
    assert not any(f"{c}:" in schema for c in unused)


def test_station_aggregates_are_partial_before_the_shuffle(spark):
    plan = plan_text(hist.station_outages(history(spark, small_folder())))
    assert "partial_count" in plan
    plan = plan_text(hist.latest_status(history(spark, small_folder())))
    assert "partial_max" in plan


def test_trip_analyses_run_no_python(spark):
    t = trips(spark, small_folder())
    for df in [trip_stats.trip_kpis(t), trip_stats.od_matrix(t), trip_stats.top_routes(t),
               trip_stats.duration_histogram(t), trip_stats.station_net_flow(t),
               trip_stats.monthly_metrics(t), hist.with_down_count(history(spark, small_folder()))]:
        plan = plan_text(df, "extended")
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_running_count_branches_read_one_chunk_assignment(spark):
    df = hist.with_down_count(history(spark, small_folder()))
    plan = plan_text(df)
    # both the rows and the per-chunk totals scan the checkpointed chunks;
    # neither samples range boundaries of its own
    assert plan.count("Scan ExistingRDD") >= 2 or plan.count("ExistingRDD") >= 2, plan
    assert "rangepartitioning" not in plan.lower()


def test_small_sides_are_broadcast_only_within_bounds(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("name", F.lit("x" * 100))
    rows, size = side_size(small)
    assert rows == 10 and size > 10 * 100
    assert "strategy=broadcast" in plan_text(join_small(big, small, "k"), "extended")
    # past either bound no broadcast is requested; Spark's own size check decides
    assert "strategy=broadcast" not in plan_text(join_small(big, small, "k", byte_limit=size - 1), "extended")
    assert "strategy=broadcast" not in plan_text(join_small(big, small, "k", limit=5), "extended")
    assert join_small(big, small, "k", limit=5).count() == 10
