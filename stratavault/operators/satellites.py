"""Satellite loaders: change history of a hub or link, one row per attribute change.

Only consecutive repeats collapse (A, A, B, A keeps A, B, A). Rows equal in key, load time and hashdiff count once;
different hashdiffs at one load time are all kept. An incremental run takes rows above the stored table's greatest
load time (strict), and a key's first new row is compared with the key's stored latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratavault.operators.ordered import load_bucket, neighbour, split_large_keys


def high_water_mark(stored: DataFrame | None, ts: str = "loadts"):
    """Greatest stored load time (one scalar), or None for a missing or empty table."""
    if stored is None:
        return None
    return stored.agg(F.max(ts)).first()[0]


def load_sat(stage: DataFrame, key: str, hdiff: str, attrs: list[str], stored: DataFrame | None = None,
             bucket_unit: str = "hour") -> DataFrame:
    """Rows to append to a satellite: ``key, loadts, recsource, hdiff, *attrs``."""
    rows = stage.select(key, "loadts", "recsource", hdiff, *attrs)
    mark = high_water_mark(stored)
    latest = None
    if mark is not None:
        rows = rows.where(F.col("loadts") > F.lit(mark))
        latest = (stored.join(rows.select(key).distinct(), key, "left_semi")
                  .groupBy(key).agg(F.max(F.struct("loadts", hdiff)).alias("__l")))
    rows, large = split_large_keys(rows, key)
    # one shuffle by key serves all steps
    versions = _versions(rows.repartition(key), key, hdiff, attrs)
    previous = F.lag(hdiff).over(Window.partitionBy(key).orderBy("loadts", hdiff))
    if latest is None:
        versions = versions.withColumn("__previous", previous)
    else:
        versions = versions.join(latest, key, "left").withColumn("__previous", F.coalesce(previous, F.col(f"__l.{hdiff}")))
    kept = versions.where(~F.col(hdiff).eqNullSafe(F.col("__previous"))).select(key, "loadts", "recsource", hdiff, *attrs)
    return kept if large is None else kept.unionByName(_spread_changes(large, key, hdiff, attrs, latest, bucket_unit))


def _versions(rows: DataFrame, key: str, hdiff: str, attrs: list[str]) -> DataFrame:
    """One row per (key, loadts, hdiff); the smallest payload wins so reruns pick the same row."""
    return (rows.groupBy(key, "loadts", hdiff).agg(F.min(F.struct("recsource", *attrs)).alias("__v"))
            .select(key, "loadts", hdiff, "__v.*"))


def _spread_changes(rows: DataFrame, key: str, hdiff: str, attrs: list[str], latest: DataFrame | None,
                    bucket_unit: str) -> DataFrame:
    """The same rows for keys too large for one task."""
    versions = _versions(rows, key, hdiff, attrs)
    # Within one load time every hashdiff but the smallest differs from its predecessor, so only the block's
    # smallest hashdiff needs the previous load time's greatest one.
    blocks = versions.groupBy(key, "loadts").agg(F.min(hdiff).alias("__lo"), F.max(hdiff).alias("__hi"),
                                                 F.lit(False).alias("__stored"))
    if latest is not None:
        blocks = blocks.unionByName(latest.join(rows.select(key).distinct(), key, "left_semi").select(
            key, F.col("__l.loadts").alias("loadts"), F.col(f"__l.{hdiff}").alias("__lo"),
            F.col(f"__l.{hdiff}").alias("__hi"), F.lit(True).alias("__stored")))
    blocks = neighbour(blocks, [key], "loadts", ["__hi"], load_bucket("loadts", bucket_unit))
    blocks = blocks.where(~F.col("__stored")).select(key, "loadts", "__lo", "prev___hi")
    kept = (versions.join(blocks, [key, "loadts"])
            .where((F.col(hdiff) != F.col("__lo")) | ~F.col("__lo").eqNullSafe(F.col("prev___hi"))))
    return kept.select(key, "loadts", "recsource", hdiff, *attrs)
