"""Current state of vault tables: latest versions, latest blocks, open periods, point-in-time views.

"Latest" is ``row_number() == 1`` over the key: Spark plans it as a ``WindowGroupLimit`` before and after the
shuffle, so each map task forwards at most one row per key and a key with very many versions is cut down before
it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` (a per-key limit of one, applied map-side and after the shuffle)."""
    rn = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("__rn", rn).where(F.col("__rn") == 1).drop("__rn")


def latest(sat: DataFrame, key: str, hdiff: str, where: Column | None = None) -> DataFrame:
    """One row per key: the version with the greatest load time, ties broken by the greater hashdiff.

    With ``where`` only versions passing the predicate are considered, so a later failing version brings back the
    last passing one.
    """
    rows = sat if where is None else sat.where(where)
    return top_one(rows, key, [F.col("loadts").desc(), F.col(hdiff).desc()])


def as_of(sat: DataFrame, key: str, hdiff: str, moment) -> DataFrame:
    """Each key's version as known at ``moment``: the latest with ``loadts <= moment``."""
    return latest(sat, key, hdiff, F.col("loadts") <= F.lit(moment).cast("timestamp"))


def latest_block(msat: DataFrame, key: str) -> DataFrame:
    """Every row of each key's latest block (rows with the key's greatest load time)."""
    last = msat.groupBy(F.col(key).alias("__key")).agg(F.max("loadts").alias("__last"))
    # No row is later than the last one. An equality would make Spark shuffle rows that are partitioned by key already.
    return msat.join(last, (F.col(key) == F.col("__key")) & (F.col("loadts") >= F.col("__last")), "left_semi")


def active_links(esat: DataFrame, link: str) -> DataFrame:
    """Links whose latest period is open.

    Per link the row with the greatest load time wins; among those a closed row beats an open one, then the
    greater end date. Effectivity tables may hold superseded open rows, which this ordering skips.
    """
    order = [F.col("loadts").desc(), F.col("end_date").isNotNull().desc(), F.col("end_date").desc()]
    return top_one(esat, link, order).where(F.col("end_date").isNull())
