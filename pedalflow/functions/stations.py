"""Station status expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utilization_pct(bikes: str | Column = "num_bikes_available",
                    docks: str | Column = "num_docks_available") -> Column:
    """How full a station is: ``100 * bikes / (bikes + docks)``.

    0 when either count is NULL or the sum is not positive.  Not clamped, so a
    dock count of -1 can push it past 100.
    """
    b = F.col(bikes) if isinstance(bikes, str) else bikes
    d = F.col(docks) if isinstance(docks, str) else docks
    total = b + d
    return (
        F.when(total > 0, F.lit(100.0) * b.cast("double") / total.cast("double"))
        .otherwise(F.lit(0.0))
    )


def status_color(bikes: str | Column = "num_bikes_available") -> Column:
    """'red' for an empty station, 'green' otherwise (a NULL count is green)."""
    b = F.col(bikes) if isinstance(bikes, str) else bikes
    return F.when(b == 0, F.lit("red")).otherwise(F.lit("green"))


# Map colours as RGB triples: large stations red, the rest green.
RED = [255, 0, 0]
GREEN = [0, 255, 0]


def capacity_color(capacity: str | Column = "capacity", threshold: int = 10) -> Column:
    """RGB colour of a station marker: red above ``threshold`` docks, else green."""
    cap = F.col(capacity) if isinstance(capacity, str) else capacity
    red = F.array(*[F.lit(v) for v in RED])
    green = F.array(*[F.lit(v) for v in GREEN])
    return F.when(cap > threshold, red).otherwise(green)
