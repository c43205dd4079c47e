"""JSON parsing that tells valid documents from broken ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parses a JSON object; the struct keeps the raw text in ``_corrupt_record`` when broken."""
    return F.from_json(text, with_corrupt_field(schema), {"columnNameOfCorruptRecord": CORRUPT})


def is_valid(parsed: Column) -> Column:
    """True when ``parse_object`` read a whole JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()
