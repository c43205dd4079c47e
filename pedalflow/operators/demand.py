"""Hourly demand model: a random forest of trips per start hour on the hour.

The work that grows with the data is the aggregation to at most 24 rows;
the forest is fitted with Spark ML on that table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.time import weekday_name
from pedalflow.operators.trip_stats import trips_by_hour
from pedalflow.operators.trips import with_demand_features

#: Forest size and depth, close to common single-machine defaults.
NUM_TREES = 100
MAX_DEPTH = 30
TRAIN_FRACTION = 0.8


def demand_training_data(trips: DataFrame, seed: int = 42, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Trips per start hour with a seeded ``split`` of about ``train_fraction`` train rows.

    Rows are ranked by a seeded hash of the hour, which gives the same split on
    every run and partitioning (unlike a random split of 24 rows).
    """
    hourly = trips_by_hour(trips)
    rank = F.row_number().over(Window.orderBy(F.xxhash64(F.col("hour"), F.lit(seed)), F.col("hour")))
    total = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    n_train = F.greatest(F.lit(1), F.round(total * F.lit(train_fraction)))
    return hourly.select(
        F.col("hour").cast("int").alias("hour"), F.col("trips").cast("bigint").alias("trips"),
        F.when(rank <= n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def fit_demand_model(training: DataFrame, seed: int = 42) -> PipelineModel:
    """Fits the forest on the ``train`` rows only."""
    train = training.where(F.col("split") == "train").select(
        F.col("hour").cast("double").alias("hour_f"), F.col("trips").cast("double").alias("label"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["hour_f"], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=NUM_TREES,
                              maxDepth=MAX_DEPTH, seed=seed, minInstancesPerNode=1),
    ])
    return pipeline.fit(train)


def predict_hourly_demand(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``predicted_trips`` for hours 0-23: totals over the loaded period, not daily rates."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"),
                                   F.col("id").cast("double").alias("hour_f"))
    return model.transform(hours).select("hour", F.col("prediction").alias("predicted_trips"))


# ---------------------------------------------------------------- forecast by date

#: What the forecast knows of a date and hour.
FORECAST_INPUTS = ["hour", "is_weekend", "rush_hour"]


def demand_by_date(trips: DataFrame) -> DataFrame:
    """``trips`` started per ``date`` and ``hour``: all 24 hours of every date with a trip, and the inputs of the forecast.

    ``tested`` marks the latest fifth of the dates, rounded up.
    """
    counted = trips.where("started_at is not null").groupBy(F.to_date("started_at").alias("date"), F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    dates = counted.select("date").distinct()  # few: one row a day
    every = Window.partitionBy(F.lit(1))
    newest = F.row_number().over(Window.orderBy(F.desc("date")))
    grid = dates.select("date", (newest <= F.ceil(F.count(F.lit(1)).over(every) / 5)).alias("tested")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.join(counted, ["date", "hour"], "left").fillna(0, "trips").withColumn("weekday", weekday_name("date"))
    return with_demand_features(filled).drop("weekday")


def fit_forecast(demand: DataFrame, seed: int = 42) -> PipelineModel:
    """A forest fitted to the rows of ``demand`` that aren't ``tested``."""
    earlier = demand.where(~F.col("tested")).orderBy("date", "hour").coalesce(1)  # one order, so that a seed gives one forest
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features"),
        RandomForestRegressor(labelCol="trips", numTrees=30, maxDepth=8, featureSubsetStrategy="all", seed=seed),
    ]).fit(earlier)


def forecast(model: PipelineModel, demand: DataFrame) -> DataFrame:
    """``predicted_trips`` next to what happened, for the ``tested`` dates."""
    return model.transform(demand.where("tested")).select(
        "date", "hour", "trips", F.greatest("prediction", F.lit(0.0)).alias("predicted_trips"))


def forecast_error(predicted: DataFrame) -> DataFrame:
    """One row: the ``mean_absolute_error`` of a forecast, in trips per hour."""
    return predicted.agg(F.avg(F.abs(F.col("predicted_trips") - F.col("trips"))).alias("mean_absolute_error"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
