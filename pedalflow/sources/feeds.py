"""GBFS feed documents: status and information.

Each fetched document is a row whose ``body`` holds the JSON text.  Station
elements are expanded with ``inline`` so one document fans out over the
executors like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.schemas import INFO_DOCUMENT_SCHEMA, STATUS_DOCUMENT_SCHEMA
from pedalflow.sources.json import is_valid, parse_object


#: A document with its stations as raw JSON text, so that one odd value costs no more than itself.
ENVELOPE = T.StructType([
    T.StructField("data", T.StructType([T.StructField("stations", T.ArrayType(T.StringType()))])),
    T.StructField("last_updated", T.StringType())])


def station_elements(docs: DataFrame, keep: list[str] | None = None, body: str = "body") -> DataFrame:
    """``element``: the JSON text of every station object of every document whose body is valid JSON."""
    parsed = parse_documents(docs, ENVELOPE, body)
    return (parsed.select(*(keep or []), F.explode("doc.data.stations").alias("element"))
            .where(F.col("element").startswith("{")))


def parse_documents(docs: DataFrame, schema: T.StructType, body: str = "body") -> DataFrame:
    """Keeps documents whose body is valid JSON, adding the parsed ``doc`` struct."""
    parsed = parse_object(F.col(body), schema)
    return docs.withColumn("doc", parsed).where(is_valid(F.col("doc")))


def feed_stations(docs: DataFrame, schema: T.StructType, keep: list[str] | None = None,
                  body: str = "body") -> DataFrame:
    """One row per element of ``data.stations`` of every valid document.

    ``keep`` lists document columns (such as ``doc_id``) carried onto each row.  A value
    of another type than the schema's is NULL; the other fields are read.
    """
    element = schema["data"].dataType["stations"].dataType.elementType
    found = station_elements(docs, keep, body).withColumn("station", F.from_json("element", element))
    return found.select(*(keep or []), "station.*")


def status_stations(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return feed_stations(docs, STATUS_DOCUMENT_SCHEMA, keep)


def info_stations(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return feed_stations(docs, INFO_DOCUMENT_SCHEMA, keep)


def newest_document(docs: DataFrame, schema: T.StructType, body: str = "body") -> DataFrame:
    """The valid document with the greatest ``last_updated``; ties go to the greater ``doc_id``.

    A global top-1: each task keeps its best row and only those meet.
    """
    parsed = parse_documents(docs, ENVELOPE, body)
    newest = parsed.orderBy(F.col("doc.last_updated").try_cast("double").desc_nulls_last(),
                            F.col("doc_id").desc()).limit(1)
    return newest.withColumn("doc", F.from_json(body, schema))


def newest_stations(docs: DataFrame, schema: T.StructType, body: str = "body") -> DataFrame:
    """Station elements of the newest valid document."""
    return feed_stations(newest_document(docs, schema, body).drop("doc"), schema, body=body)


def newest_status_stations(docs: DataFrame) -> DataFrame:
    return newest_stations(docs, STATUS_DOCUMENT_SCHEMA)


def newest_info_stations(docs: DataFrame) -> DataFrame:
    return newest_stations(docs, INFO_DOCUMENT_SCHEMA)


def parse_feed_documents(raw: DataFrame, schema: T.StructType = STATUS_DOCUMENT_SCHEMA,
                         value: str = "value") -> DataFrame:
    """One row per raw feed document read from the topic: the nested ``data``
    (its station list is not exploded), ``last_updated``, ``ttl`` and ``version``.

    The envelope fields sit at the top level of the document.  A broken
    document stays as a row of NULLs, as it arrived.  Works on a stream or a
    batch alike.
    """
    doc = F.from_json(F.col(value).cast("string"), schema)
    return raw.select(doc.alias("d")).select("d.data", "d.last_updated", "d.ttl", "d.version")
