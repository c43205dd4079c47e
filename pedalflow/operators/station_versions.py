"""The station dimension with history: what each station was called, held and where it stood, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.sources.feeds import ENVELOPE, info_stations, parse_documents

VERSION = ["name", "capacity", "lat", "lon"]


def _document_times(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and ``next_at`` (the following document's time) of every station list.

    Of documents with one time the greatest ``doc_id`` counts.  Documents are put in order
    day by day; only the first time of each day meets those of other days.
    """
    at = F.col("doc.last_updated").try_cast("decimal(20,6)")
    listed = parse_documents(docs, ENVELOPE).where(F.col("doc.data.stations").isNotNull() & at.isNotNull())
    times = listed.groupBy(at.alias("at")).agg(F.max("doc_id").alias("doc_id")).withColumn("day", F.floor(F.col("at") / 86400))
    days = times.groupBy("day").agg(F.min("at").alias("first")).select(
        "day", F.lead("first").over(Window.orderBy("day")).alias("following"))
    own = F.lead("at").over(Window.partitionBy("day").orderBy("at"))
    return times.withColumn("own", own).join(days, "day").select("doc_id", "at", F.coalesce("own", "following").alias("next_at"))


def station_versions(docs: DataFrame) -> DataFrame:
    """One row per station and unbroken run of documents that list it with one name, capacity and position.

    ``valid_from`` is the time of the run's first document, ``valid_to`` that of the
    document after its last, NULL while the version holds.  A station that closes and
    reopens gets a new row.  Of several entries for a station in one document the
    greatest counts.  A run begins where a version is listed, but wasn't in the document
    before, and ends in the opposite case; only those changes are put in order.
    """
    timed = docs.join(_document_times(docs), "doc_id")
    listed = info_stations(timed, keep=["at", "next_at"]).where("station_id is not null").groupBy("station_id", "at", "next_at").agg(
        F.max(F.struct(*VERSION)).alias("version"))
    seen = F.explode(F.array(F.struct(F.col("at"), F.lit(True).alias("listed")),
                             F.struct(F.col("next_at").alias("at"), F.lit(False).alias("listed"))))
    changes = listed.select("station_id", "version", seen.alias("seen")).where("seen.at is not null").groupBy(
        "station_id", "version", "seen.at").agg(F.bool_or("seen.listed").alias("begins"), F.count(F.lit(1)).alias("n")).where("n = 1")
    end = F.lead("at").over(Window.partitionBy("station_id", "version").orderBy("at"))
    return changes.withColumn("end", end).where("begins").select(
        "station_id", "version.*", F.timestamp_seconds("at").alias("valid_from"), F.timestamp_seconds("end").alias("valid_to"))
