"""Measures of the marts: deviations, volume allocation, group flags and shift idle time.

Per-group totals are computed with ``groupBy`` and joined back instead of unordered window aggregates, so a group
with very many rows is combined map-side rather than buffered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pct_gap(actual: Column, norm: Column) -> Column:
    """``|(actual - norm) / norm| * 100`` in double; NULL when ``norm`` is 0 or NULL."""
    a, n = actual.cast("double"), norm.cast("double")
    return F.when(n != 0, F.abs((a - n) / n) * 100)


def round_half_away(x: Column, digits: int) -> Column:
    """Round half away from zero (not banker's rounding)."""
    return F.round(x, digits)


def idle_hours(unit_hours: Column, capacity: float | int) -> Column:
    """Unused part of a shift: ``max(0, capacity - hours)``; a unit with no known hours is not idle."""
    cap = F.lit(capacity).cast("decimal(10,2)")
    return F.when(unit_hours.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), cap - unit_hours))


def first_by(df: DataFrame, by: list[str], order: list[Column], carry: list[str], alias: str = "__first") -> DataFrame:
    """Per group, the ``carry`` columns of the first row by ``order`` (an aggregation, not a window)."""
    key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    return (df.groupBy(*by).agg(F.min_by(F.struct(*[F.col(c) for c in carry]), key).alias(alias))
            .select(*by, *[F.col(f"{alias}.{c}").alias(c) for c in carry]))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once (from the left side)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def shared(df: DataFrame) -> DataFrame:
    """Write an intermediate that several branches of one plan read, as Parquet in the shared folder.

    Branches over the same rows are pruned differently, so Spark cannot reuse their exchanges and would derive
    the rows again per branch. Each branch reads only its own columns of the files.
    """
    from stratavault.session import new_work_dir
    path = f"{new_work_dir(df.sparkSession, 'shared')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
