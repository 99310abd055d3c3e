"""Hub and link loaders: one row per hash key, taken from its earliest staged row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.functions.hashing import DEFAULT, HashConfig


def _earliest(rows: DataFrame, key: str, carry: list[str], config: HashConfig) -> DataFrame:
    # earliest row by loadts, then recsource (NULL last); partial aggregation keeps hot keys cheap
    pick = F.min(F.struct(F.col("loadts"), F.col("recsource").isNull().alias("__rs_null"), F.col("recsource"),
                          *[F.col(c) for c in carry])).alias("__first")
    first = rows.groupBy(key).agg(pick)
    return first.select(key, F.lit(config.collision_code).alias("hkcode"), F.col("__first.recsource"),
                        F.col("__first.loadts"), *[F.col(f"__first.{c}") for c in carry])


def _union(stages: list[DataFrame], cols: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [s.select(*cols) for s in stages])


def load_hub(stages: list[DataFrame], hk: str, bks: list[str], stored: DataFrame | None = None,
             config: HashConfig = DEFAULT) -> DataFrame:
    """Rows to append to a hub fed by one or more staged feeds.

    One row per hash key not yet in ``stored``: ``hk, hkcode, recsource, loadts, *bks`` from the key's earliest
    staged row. There is no time filter, so keys first seen in late rows load too.
    """
    rows = _union(stages, [hk, *bks, "loadts", "recsource"])
    new = _earliest(rows, hk, bks, config)
    if stored is not None:
        new = new.join(stored.select(hk), hk, "left_anti")
    return new.select(hk, "hkcode", "recsource", "loadts", *bks)


def load_link(stages: list[DataFrame], hk: str, parents: list[str], stored: DataFrame | None = None,
              config: HashConfig = DEFAULT) -> DataFrame:
    """Rows to append to a link: one row per link hash key not yet stored, parent hash keys in name order."""
    parents = sorted(parents)
    rows = _union(stages, [hk, *parents, "loadts", "recsource"])
    new = _earliest(rows, hk, parents, config)
    if stored is not None:
        new = new.join(stored.select(hk), hk, "left_anti")
    return new.select(hk, "hkcode", "recsource", "loadts", *parents)
