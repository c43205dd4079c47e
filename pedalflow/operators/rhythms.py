"""Groups of stations that fill and empty at the same hours of the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.time import utc_hour

#: Starts of the search for groups; the best result counts, as a single one may be far off.
STARTS = 8


def station_rhythms(messages: DataFrame) -> DataFrame:
    """``station_id`` and ``rhythm``: the mean share of docks that hold a bike, for each UTC hour of the day.

    An hour without messages takes the station's mean over all its messages.  Messages
    without a station or a count, with a negative count or without any dock are left out.
    """
    bikes, docks = F.col("num_bikes_available"), F.col("num_docks_available")
    rows = messages.where((bikes >= 0) & (docks >= 0) & (bikes.cast("long") + docks > 0) & F.col("station_id").isNotNull())
    hourly = rows.groupBy("station_id", utc_hour("broker_time").alias("hour")).agg(
        F.sum(bikes / (bikes.cast("long") + docks)).alias("fill"), F.count(F.lit(1)).alias("n"))
    own = [F.max(F.when(F.col("hour") == h, F.col("fill") / F.col("n"))) for h in range(24)]
    mean = F.sum("fill") / F.sum("n")
    # Sums in another order differ in their last digits only.
    return hourly.groupBy("station_id").agg(F.array(*[F.round(F.coalesce(x, mean), 12) for x in own]).alias("rhythm"))


def rhythm_groups(rhythms: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``rhythms`` with ``station_group``, from 0: ``k`` groups of like rhythms, none of them empty.

    With no more than ``k`` different rhythms each is a group of its own.
    """
    distinct = rhythms.groupBy("rhythm").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    few = sorted(r.rhythm for r in distinct.select("rhythm").limit(k + 1).collect())
    if len(few) <= k:
        number = F.array_position(F.array(*[F.array(*map(F.lit, r)) for r in few]), F.col("rhythm")) if few else F.lit(1)
        return rhythms.withColumn("station_group", (number - 1).cast("int"))
    # One fixed order, so that a seed gives one result.
    points = distinct.withColumn("features", array_to_vector("rhythm")).repartition(8, "rhythm").sortWithinPartitions("rhythm").persist()
    try:
        fits = [KMeans(k=k, seed=seed + i, weightCol="weight", maxIter=40).fit(points) for i in range(STARTS)]
        best = min(fits, key=lambda m: (k - sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    finally:
        points.unpersist()
    found = best.transform(rhythms.withColumn("features", array_to_vector("rhythm")))
    return found.drop("features").withColumnRenamed("prediction", "station_group")


def group_rhythms(grouped: DataFrame) -> DataFrame:
    """The mean ``fill`` of each ``station_group`` per ``hour``."""
    return grouped.select("station_group", F.posexplode("rhythm").alias("hour", "fill")).groupBy("station_group", "hour").agg(
        F.avg("fill").alias("fill"))
