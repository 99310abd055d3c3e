"""Contiguous shards of nearly equal size in bytes.

Documents are put in order over many partitions. The total of each partition gives the byte offset at which it starts, so
every document's place in the whole order is known without any global sort in one task, and the order is cut at equal
targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratavault.llm.tables import saved


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents to ``shards`` contiguous ranges of doc_id with nearly the same number of bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Per input row: ``doc_id``, ``size`` (UTF-8 bytes
    and 1 more), ``text_crc32`` (unsigned; 0 for a NULL text), ``shard`` from 0 and ``slot``, the place in the shard. A
    document belongs to the shard in which its middle byte lies, so shards differ by less than the largest document.
    NULL ids come first; rows of equal id keep the order in which they are stored.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.length(data) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.monotonically_increasing_id().alias("stored"))
    # Written, since the number of a partition has to stay the same in all that follows.
    placed = saved(rows.repartitionByRange("doc_id", "stored").withColumn("part", F.spark_partition_id()), "placed")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
             .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("bytes").over(Window.partitionBy(F.lit(0))).alias("total")))
    within = Window.partitionBy("part").orderBy("doc_id", "stored").rowsBetween(Window.unboundedPreceding, 0)
    ordered = placed.withColumns({"ends": F.sum("size").over(within), "nth": F.count("*").over(within)}).join(parts, "part")
    middle = 2 * (F.col("bytes_before") + F.col("ends")) - F.col("size")
    cut = saved(ordered.select(
        "doc_id", "size", "text_crc32",
        F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col("total"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth") - 1).alias("place")), "sharded")
    starts = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
