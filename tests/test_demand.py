"""Demand model: seeded split, 24 repeatable predictions within the label range."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from pedalflow.operators import demand
from pedalflow.plans import demand as jobs
from pedalflow.session import path_exists
from tests.conftest import data_root

DDL = "ride_id string, started_at timestamp_ntz"


def test_predictions_are_repeatable_and_bounded(spark):
    rng = random.Random(2)
    rows = [(str(i), dt.datetime(2024, 1, 1 + rng.randrange(20), rng.choice(range(24)))) for i in range(800)]
    trips = spark.createDataFrame(rows + [("x", None)], DDL)
    training = demand.demand_training_data(trips, seed=7).cache()
    got = training.collect()
    assert len(got) == 24 and sum(r["trips"] for r in got) == 800
    assert sum(1 for r in got if r["split"] == "train") == round(24 * 0.8)
    assert [tuple(r) for r in demand.demand_training_data(trips, seed=7).orderBy("hour").collect()] == \
        [tuple(r) for r in training.orderBy("hour").collect()]
    model = demand.fit_demand_model(training, seed=7)
    preds = demand.predict_hourly_demand(spark, model).orderBy("hour").collect()
    assert [r["hour"] for r in preds] == list(range(24))
    lo = min(r["trips"] for r in got)
    hi = max(r["trips"] for r in got)
    assert all(lo <= r["predicted_trips"] <= hi for r in preds)
    again = demand.predict_hourly_demand(spark, demand.fit_demand_model(training, seed=7)).orderBy("hour").collect()
    assert [r["predicted_trips"] for r in again] == [r["predicted_trips"] for r in preds]


def test_prediction_uses_the_saved_model(spark):
    folder = os.path.join(data_root(), "sf0.001")
    path = jobs.model_path(spark, folder, seed=11)
    assert not path_exists(spark, path)
    first = [tuple(r) for r in jobs.predict_hourly_demand(spark, folder, seed=11).orderBy("hour").collect()]
    assert path_exists(spark, path) and len(first) == 24
    saved = demand.predict_hourly_demand(spark, demand.load_model(path)).orderBy("hour").collect()
    assert [tuple(r) for r in saved] == first
    training = jobs.train_demand_model(spark, folder, seed=11).collect()
    lo, hi = min(r["trips"] for r in training), max(r["trips"] for r in training)
    again = [tuple(r) for r in jobs.predict_hourly_demand(spark, folder, seed=11).orderBy("hour").collect()]
    assert again == first and all(lo <= p <= hi for _, p in again)


def test_backtest_beats_the_mean_and_sees_no_tested_date(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = jobs.demand_backtest(spark, folder).collect()
    hourly = demand.demand_by_date(spark.read.parquet(f"{folder}/trip_rows.parquet")).cache()
    rows = hourly.collect()
    dates = sorted({r.date for r in rows})
    tested = dates[-math.ceil(len(dates) / 5):]
    assert len(rows) == 24 * len(dates) and sorted({r.date for r in found}) == tested and len(found) == 24 * len(tested)
    earlier = [r.trips for r in rows if r.date < tested[0]]
    mean = sum(earlier) / len(earlier)
    assert sum((r.predicted_trips - r.trips) ** 2 for r in found) < sum((mean - r.trips) ** 2 for r in found)
    error = sum(abs(r.predicted_trips - r.trips) for r in found) / len(found)
    assert abs(spark.table("demand_backtest_error").first()["mean_absolute_error"] - error) < 1e-9
    # Other trips on the tested dates change no prediction, and a seed gives one model.
    changed = hourly.withColumn("trips", F.when(F.col("tested"), F.col("trips") * 9 + 5).otherwise(F.col("trips"))).repartition(7)
    again = demand.forecast(demand.fit_forecast(changed), changed).collect()
    assert {(r.date, r.hour): r.predicted_trips for r in again} == {(r.date, r.hour): r.predicted_trips for r in found}
