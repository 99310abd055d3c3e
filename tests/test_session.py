"""What the session settings do to disk and memory."""

import time

from pyspark.sql import functions as F

from stratavault.session import configure


def _shuffle_blocks(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {b for b in blocks.mkString(" ").split() if b.startswith("shuffle_")}


def test_a_finished_query_leaves_no_shuffle_files(spark, tmp_path):
    configure(spark)
    before = _shuffle_blocks(spark)
    rows = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    rows.write.parquet(str(tmp_path / "rows"))
    for _ in range(50):
        if not _shuffle_blocks(spark) - before:
            break
        time.sleep(0.2)
    assert not _shuffle_blocks(spark) - before
    assert rows.count() == 100


def test_shuffled_partitions_stay_small_enough_to_sort(spark):
    configure(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))   # about 40 MB
        assert rows.repartition("text").rdd.getNumPartitions() >= 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
