"""Effectivity satellite loader: validity periods of a link under its driving key.

Per driving key and load time the set of dependent keys is a snapshot. Snapshots equal to the one before are
dropped; each surviving snapshot opens one row per member, ended by the next surviving snapshot's load time
(NULL while open). A member that stays while a sibling changes is closed and reopened. Incrementally, the stored
open rows act as each driving key's earliest snapshot; they are emitted again only when superseded (as closing
rows with their original start), and the stored open rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratavault.operators.current import active_links
from stratavault.operators.ordered import (DIGEST_COLUMNS, changed_blocks, hex_digits, load_bucket, multiset_digest,
                                          neighbour, split_large_keys)


def load_esat(stage: DataFrame, link: str, drive: str, depend: str, stored: DataFrame | None = None,
              bucket_unit: str = "hour") -> DataFrame:
    """Rows to append: ``link, drive, depend, loadts, start_date, end_date``."""
    members = stage.select(drive, depend, link, "loadts").withColumn("__stored", F.lit(False))
    mark = None
    if stored is not None:
        mark = stored.where(F.col("end_date").isNull()).agg(F.max("loadts")).first()[0]
    if mark is not None:
        members = members.where(F.col("loadts") > F.lit(mark))
        open_rows = (active_links(stored, link)
                     .join(members.select(drive).distinct(), drive, "left_semi")
                     .select(drive, depend, link, F.col("start_date").alias("loadts"))
                     .withColumn("__stored", F.lit(True)))
        members = members.unionByName(open_rows)
    members, large = split_large_keys(members, drive)
    # one shuffle by driving key serves all steps
    periods = changed_blocks(members.repartition(drive).distinct(), drive, depend)
    following = F.lead("loadts").over(Window.partitionBy(drive).orderBy("loadts", depend))
    # only the last row of a snapshot has a row of another load time after it
    end = F.max(F.when(F.col("__following") > F.col("loadts"), F.col("__following"))).over(Window.partitionBy(drive, "loadts"))
    periods = periods.withColumn("__following", following).withColumn("next_loadts", end).drop("__following")
    if large is not None:
        periods = periods.unionByName(_spread_periods(large.distinct(), drive, depend, bucket_unit))
    # stored open rows come back only as closing rows
    periods = periods.where(~F.col("__stored") | F.col("next_loadts").isNotNull())
    return periods.select(link, drive, depend, "loadts", F.col("loadts").alias("start_date"),
                          F.col("next_loadts").alias("end_date"))


def _spread_periods(members: DataFrame, drive: str, depend: str, bucket_unit: str) -> DataFrame:
    """Members of changed snapshots with the next one's load time, for driving keys too large for one task."""
    snaps = members.groupBy(drive, "loadts").agg(*multiset_digest(hex_digits(members, depend)))
    bucket = load_bucket("loadts", bucket_unit)
    snaps = neighbour(snaps, [drive], "loadts", DIGEST_COLUMNS, bucket)
    same = F.lit(True)
    for c in DIGEST_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("prev_" + c))
    surviving = snaps.where(F.col("prev_loadts").isNull() | ~same).select(drive, "loadts")
    surviving = neighbour(surviving, [drive], "loadts", [], bucket, direction="next", prefix="next_")
    return members.join(surviving, [drive, "loadts"]).select(*members.columns, "next_loadts")


def without_superseded(esat: DataFrame, link: str) -> DataFrame:
    """One row per link and start: the closing row where there is one (with the greatest end), else the open row."""
    others = [c for c in esat.columns if c not in (link, "start_date", "end_date")]
    last = esat.groupBy(link, "start_date").agg(F.max(F.struct("end_date", *others)).alias("__v"))   # NULL is the smallest
    return last.select(link, "start_date", "__v.*").select(*esat.columns)
