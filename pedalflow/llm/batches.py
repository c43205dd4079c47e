"""Arrow batches of documents: slices of bounded size, and tables written to shared storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pedalflow.session import scratch_path

#: Text bytes that one slice of an Arrow batch holds (one longer text stands alone).
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose ``column`` holds at most ``limit`` bytes.

    Memory in a task then depends on ``limit`` and on the longest single value,
    not on how many rows Spark puts into a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The values as UTF-8 bytes; a null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: later steps read the files, and a lost executor costs no more
    than the tasks it was running.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
