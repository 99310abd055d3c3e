"""Text helpers used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_name(col: Column) -> Column:
    """Turn ``Last First Middle`` into ``Last F. M.``.

    The name is split at every single space (consecutive spaces give empty parts, nothing is trimmed); an empty part
    contributes nothing. NULL when the name is NULL or has fewer than three parts.
    """
    parts = F.split(col, " ", -1)
    first = F.get(parts, 0)
    second = F.substring(F.get(parts, 1), 1, 1)
    third = F.substring(F.get(parts, 2), 1, 1)
    return F.when(F.size(parts) >= 3, F.concat(first, F.lit(" "), second, F.lit(". "), third, F.lit(".")))
