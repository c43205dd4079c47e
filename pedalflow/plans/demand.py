"""The hourly demand model jobs: training saves the model, prediction trains on the given trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import demand
from pedalflow.plans.common import state_dir, trips
from pedalflow.sinks.tables import replace_table


def model_path(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """Where the model trained on ``data_dir`` with ``seed`` is kept."""
    return state_dir(spark, f"models/demand-seed{seed}", data_dir)


def train_demand_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fits the forest on the seeded train split and saves it; returns the training rows."""
    training = demand.demand_training_data(trips(spark, data_dir), seed).cache()
    model = demand.fit_demand_model(training, seed)
    demand.save_model(model, model_path(spark, data_dir, seed))
    return training


def predict_hourly_demand(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Predicted trips for hours 0-23 from a model trained on the trips as they are now."""
    train_demand_model(spark, data_dir, seed)
    return demand.predict_hourly_demand(spark, demand.load_model(model_path(spark, data_dir, seed)))


def demand_backtest(spark: SparkSession, data_dir: str, seed: int = 42, report: str = "demand_backtest_error") -> DataFrame:
    """Forecasts the latest fifth of all dates from the earlier ones, hour by hour.

    Saves the model, and its mean absolute error in the table ``report``.
    """
    hourly = demand.demand_by_date(trips(spark, data_dir)).cache()
    path = state_dir(spark, f"models/forecast-seed{seed}", data_dir)
    demand.save_model(demand.fit_forecast(hourly, seed), path)
    predicted = demand.forecast(demand.load_model(path), hourly)
    replace_table(demand.forecast_error(predicted), report)
    return predicted
