"""Station status streams.

Producer side: fetched status documents are split into one JSON message per
station and published to the topic.  Consumer side: messages are parsed into
history rows with utilization and appended to the history table.  Both are
stateless, checkpointed streams; a restart on the same checkpoint neither
repeats nor loses a message.

The topic is Kafka on a cluster (``fmt="kafka"``).  A folder of text files
stands in for it where no broker runs: both expose the message as ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pedalflow.schemas import STATUS_STATION_SCHEMA
from pedalflow.sources.feeds import parse_feed_documents, station_elements
from pedalflow.sources.messages import parse_station_messages


def utc_iso_now(spark: SparkSession):
    """The current instant as zoneless ISO-8601 UTC text (microseconds)."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def station_messages(docs: DataFrame, event_time=None, keep: list[str] | None = None) -> DataFrame:
    """One message per station element of every valid document.

    ``value`` is the element's own JSON text with ``event_time`` added, so unknown
    fields and nulls travel along.
    Works on batch and streaming documents alike.
    """
    spark = docs.sparkSession
    stamp = event_time if event_time is not None else utc_iso_now(spark)
    found = station_elements(docs, keep).withColumn("event_time", stamp)
    opened = F.regexp_replace("element", r"\s*\}\s*$", "")
    comma = F.when(F.trim(opened) == "{", "").otherwise(",")
    value = F.concat(opened, comma, F.lit('"event_time":"'), F.col("event_time"), F.lit('"}'))
    station = F.from_json("element", STATUS_STATION_SCHEMA)
    return found.select(*(keep or []), station.alias("station"), "event_time", value.alias("value")).select(
        *(keep or []), "station.*", "event_time", "value")


def read_documents(spark: SparkSession, source: str, schema: T.StructType,
                   fmt: str = "parquet") -> DataFrame:
    """Stream of fetched documents landed as files at ``source``."""
    return spark.readStream.format(fmt).schema(schema).load(source)


def read_messages(spark: SparkSession, source: str, fmt: str = "text", starting: str = "latest",
                  schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Subscribes to the message topic.

    ``fmt="kafka"`` reads topic ``source`` (``startingOffsets`` from
    ``starting``; pass ``kafka.bootstrap.servers`` in ``options``).  File
    formats read the files landed at ``source``; ``schema`` is required for
    formats other than text.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("subscribe", source).option("startingOffsets", starting)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(source)


def publish(messages: DataFrame, sink: str, checkpoint: str | None = None, fmt: str = "text",
            **options: str) -> StreamingQuery | None:
    """Writes unkeyed ``value`` messages to the topic.

    A streaming DataFrame is started as a checkpointed append stream that
    drains what is available and is returned; a batch DataFrame is appended
    at once.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if not messages.isStreaming:
        writer = values.write.mode("append").format(fmt)
        for k, v in options.items():
            writer = writer.option(k, v)
        if fmt == "kafka":
            writer.option("topic", sink).save()
        else:
            writer.save(sink)
        return None
    writer = values.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer = writer.trigger(availableNow=True)
    if fmt == "kafka":
        return writer.option("topic", sink).start()
    return writer.start(sink)


def append_stream(df: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                  available_now: bool = True) -> StreamingQuery:
    """Checkpointed append of a stream to the table folder ``target``.

    ``available_now`` drains what is available and stops; otherwise the
    default micro-batch trigger keeps the stream running.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def stream_station_history(raw: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Parses a message stream into history rows and appends them to ``target``.

    ``ingest_time`` is the processing time of each micro-batch.
    """
    return append_stream(parse_station_messages(raw), target, checkpoint, available_now=available_now)


def document_messages(docs: DataFrame, body: str = "body") -> DataFrame:
    """Whole fetched documents as topic messages, one ``value`` per document.

    Raw line breaks can only sit between JSON tokens, so they are turned into
    spaces: the document keeps its meaning and fits one line of a text topic.
    """
    return docs.select(F.regexp_replace(F.col(body), "[\\r\\n]+", " ").alias("value"))


def stream_raw_feed(raw: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Appends one row per document read from the topic to the raw feed table:
    nested ``data``, ``last_updated``, ``ttl`` and ``version``."""
    return append_stream(parse_feed_documents(raw), target, checkpoint, available_now=available_now)
