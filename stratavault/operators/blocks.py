"""Multi-active satellite loader: versioned blocks of rows per parent key.

A block is all rows sharing ``(key, loadts)``. Its signature is the multiset of the rows' hashdiffs (row order is
ignored, duplicates count), summarised by order-independent sums (see ``multiset_digest``). A block is stored
whole when its signature differs from the block before it; its rows are numbered ``sub_seq`` 1..n by hashdiff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratavault.operators.ordered import (DIGEST_COLUMNS, changed_blocks, expand_copies, hex_digits, load_bucket,
                                          multiset_digest, neighbour, split_large_keys, weighted_offset)
from stratavault.operators.satellites import high_water_mark


def _signatures(rows: DataFrame, key: str, hdiff: str) -> DataFrame:
    return rows.groupBy(key, "loadts").agg(*multiset_digest(hex_digits(rows, hdiff)))


def load_msat(stage: DataFrame, key: str, hdiff: str, attrs: list[str], stored: DataFrame | None = None,
              bucket_unit: str = "hour", numbering: str = "spread") -> DataFrame:
    """Rows to append: ``key, loadts, sub_seq, recsource, hdiff, *attrs`` for every kept block.

    Blocks of a key with very many rows are compared and numbered in steps that spread them over tasks. Of these keys,
    ``numbering="spread"`` also numbers rows without windowing a whole block in one task (for loads that write);
    ``"window"`` uses one ``row_number`` per block, which the optimizer drops entirely when ``sub_seq`` is not read
    (for views computed on the fly). Both give the same rows.
    """
    rows = stage.select(key, "loadts", "recsource", hdiff, *attrs)
    mark = high_water_mark(stored)
    before = None
    if mark is not None:
        rows = rows.where(F.col("loadts") > F.lit(mark))
        touched = stored.select(key, "loadts", hdiff).join(rows.select(key).distinct(), key, "left_semi")
        before = (_signatures(touched, key, hdiff).groupBy(key)
                  .agg(F.max_by(F.struct("loadts", *DIGEST_COLUMNS), "loadts").alias("__l")).select(key, "__l.*"))
    rows, large = split_large_keys(rows, key)
    # one shuffle by key serves all steps
    out = _numbered(changed_blocks(rows.repartition(key), key, hdiff, before), key, hdiff, attrs)
    if large is None:
        return out
    changed = _spread_changes(large, key, hdiff, before, bucket_unit)
    number = _numbered if numbering == "window" else number_rows
    return out.unionByName(number(changed, key, hdiff, attrs))


def _spread_changes(rows: DataFrame, key: str, hdiff: str, before: DataFrame | None, bucket_unit: str) -> DataFrame:
    """Rows of changed blocks for keys too large for one task."""
    sigs = _signatures(rows, key, hdiff).withColumn("__stored", F.lit(False))
    if before is not None:
        known = before.join(rows.select(key).distinct(), key, "left_semi")
        sigs = sigs.unionByName(known.withColumn("__stored", F.lit(True)))
    sigs = neighbour(sigs, [key], "loadts", DIGEST_COLUMNS, load_bucket("loadts", bucket_unit))
    same = F.lit(True)
    for c in DIGEST_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("prev_" + c))
    kept = sigs.where(~F.col("__stored") & (F.col("prev_loadts").isNull() | ~same)).select(key, "loadts")
    return rows.join(kept, [key, "loadts"], "left_semi")


def _numbered(rows: DataFrame, key: str, hdiff: str, attrs: list[str]) -> DataFrame:
    seq = F.row_number().over(Window.partitionBy(key, "loadts").orderBy(
        *[F.col(c).asc_nulls_first() for c in [hdiff, "recsource", *attrs]]))
    return rows.select(key, "loadts", seq.cast("long").alias("sub_seq"), "recsource", hdiff, *attrs)


def number_rows(rows: DataFrame, key: str, hdiff: str, attrs: list[str]) -> DataFrame:
    """``sub_seq`` = 1..n per block in (hashdiff, recsource, attributes) order; copies get consecutive numbers.

    Exact copies are first counted by aggregation, each distinct row's position comes from a two-level running
    sum (per block and hashdiff prefix), and copies are expanded afterwards, so neither a large block nor a large
    group of copies is numbered in one task.
    """
    cols = ["recsource", hdiff, *attrs]
    distinct = rows.groupBy(key, "loadts", *cols).agg(F.count(F.lit(1)).alias("__copies"))
    order = [F.col(c).asc_nulls_first() for c in [hdiff, "recsource", *attrs]]
    placed = weighted_offset(distinct, [key, "loadts"], order, "__copies", F.substring(hex_digits(rows, hdiff), 1, 3),
                             "__start")
    numbered = expand_copies(placed, "__copies", "__start", "sub_seq")
    return numbered.select(key, "loadts", F.col("sub_seq").cast("long"), "recsource", hdiff, *attrs)
