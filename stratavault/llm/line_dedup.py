"""Removal of boilerplate lines: lines that appear on many distinct sites.

A HyperLogLog sketch of the sites is kept per line hash; sketches merge by aggregation, so a line on every page of a
large site costs no more than a rare one. Only lines whose estimate lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratavault.llm.tables import keyed, saved

#: Relative error that the estimates are trusted to keep: over five standard errors of a sketch of 2^12 registers.
MARGIN = 0.1


def _bare(line: Column) -> Column:
    """A line without surrounding white space."""
    return F.btrim(line, F.lit(" \t\x0b\x0c\r"))


def _line_key(line: Column) -> Column:
    """Hash of a line without surrounding white space; NULL for a blank line."""
    line = _bare(line)
    return F.when(line != "", F.xxhash64(line, F.crc32(line)))


def boilerplate_lines(docs: DataFrame, min_sites: int, site: str = "source") -> DataFrame:
    """Hashes (``line``) of the lines found on at least ``min_sites`` distinct values of ``site``.

    The first document that holds such a line comes along as ``home``. NULL sites and NULL texts don't count.
    """
    lines = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(site).cast("string").alias("site"),
                         F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line"))
             .select("doc_id", "site", _line_key(F.col("line")).alias("line")).where("line is not null"))
    spread = saved(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"), F.min("doc_id").alias("home"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)), "spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (lines.join(near, "line").groupBy("line", "site").count().groupBy("line")
             .agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites))
    return spread.join(exact, "line", "left").where(
        (F.col("sites") > min_sites * (1 + MARGIN)) | F.col("exact").isNotNull()).select("line", "home")


def without_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Cut lines that appear on ``min_sites`` or more sites from all documents but the first that holds them.

    ``docs`` needs ``doc_id``, ``text`` and the site column. Its rows come back with all their columns: ``text`` has the
    lines left, in order, and ``n_lines`` (lines that had text) and ``n_removed`` are added, replacing columns of those
    names. The document with the smallest doc_id keeps the line, so no passage is lost from the corpus. Lines are
    compared without surrounding white space; blank lines stay. A NULL text stays NULL with 0 lines. In repeated rows
    the same lines are cut. Rows with a NULL doc_id never count as the first document, unless no other row has the line.
    """
    texts = keyed(docs)
    found = (texts.select("doc_id", "content", F.explode(F.split("text", "\n")).alias("line"))
             .select("doc_id", "content", _line_key(F.col("line")).alias("line"))
             .join(boilerplate_lines(docs, min_sites, site), "line").where(~F.col("doc_id").eqNullSafe(F.col("home")))
             .groupBy("content").agg(F.collect_set("line").alias("cut")))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("cut", _line_key(x)), F.lit(False)))
    filled = F.coalesce(F.size(F.filter(lines, lambda x: _bare(x) != "")), F.lit(0))
    rows = texts.join(found, "content", "left").select(
        "doc", F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(filled).cast("long").alias("n_lines"),
        F.when(F.col("cut").isNull(), 0).otherwise(F.size(lines) - F.size(left)).cast("long").alias("n_removed"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return rows.select(*("text" if c == "text" else F.col("doc").getField(c).alias(c) for c in others), "n_lines", "n_removed")
