"""Header cleaning for CSV inputs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters replaced by '_' in a header name: whitespace and , ; { } ( ) =
_UNSAFE = r"[ \t\n,;{}()=]"


def clean_column_name(name: str) -> str:
    """Replaces each unsafe character with ``_`` (runs are kept) and lower-cases."""
    return re.sub(_UNSAFE, "_", name).lower()


def clean_column_names(names: list[str]) -> list[str]:
    """Cleans every name; raises when two names clean to the same text."""
    cleaned = [clean_column_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both clean to {new!r}")
        seen[new] = original
    return cleaned


def clean_name_column(c: Column) -> Column:
    """The same cleaning as a column expression, for headers held as data."""
    return F.lower(F.regexp_replace(c, _UNSAFE, "_"))
