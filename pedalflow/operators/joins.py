"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.session import checkpoint_dir

#: Most rows a side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000

#: Most bytes (measured as the side's rows written as JSON text) a side may
#: have to be broadcast; every executor holds a copy in memory.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def side_size(small: DataFrame) -> tuple[int, int]:
    """Rows of ``small`` and their size as JSON text, in one aggregation."""
    row = small.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.length(F.to_json(F.struct(*[F.col(c) for c in small.columns])))), F.lit(0))
        .alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Joins ``big`` to ``small``, broadcasting ``small`` only when both its row
    count and its size are within bounds.

    The size is measured first (``small`` is checkpointed for it, so it is computed
    once and holds no memory afterwards); beyond either bound a shuffle join is planned and adaptive execution
    handles any skew.
    """
    checkpoint_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    rows, size = side_size(small)
    if rows <= limit and size <= byte_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
