"""Jobs over a folder of corpus tables: each takes (spark, data_dir) and returns the result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratavault.llm.decontamination import contaminated
from stratavault.llm.jaccard_join import similar_documents
from stratavault.llm.language_id import identify
from stratavault.llm.lexical_search import search
from stratavault.llm.license_scan import scan_licenses
from stratavault.llm.line_dedup import without_boilerplate
from stratavault.llm.packing import pack_documents
from stratavault.llm.quality_rules import judged
from stratavault.llm.sharding import sharded
from stratavault.llm.substring_dedup import without_repeats
from stratavault.llm.token_counts import token_counts
from stratavault.llm.warc import archive_folder, read_archives, write_archives
from stratavault.llm.whitening import whitened


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and read the archives back."""
    pages = _table(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, archive_folder(spark)), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of 2048."""
    counts = token_counts(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it, with thresholds learned from the labels."""
    return judged(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal size in bytes."""
    return sharded(_table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the best window."""
    found = contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "start", "n_words", "similarity")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by nine tenths or more."""
    groups = similar_documents(_table(spark, data_dir, "documents"), shingle=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), 2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    return identify(_table(spark, data_dir, "documents"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that ten or more sites share."""
    return without_boilerplate(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the first 16 principal axes, each scaled to variance 1."""
    return whitened(_table(spark, data_dir, "embeddings"), 16).withColumn("deviation", F.col("deviation").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 13 words or more that an earlier document has."""
    left = without_repeats(_table(spark, data_dir, "documents"), width=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
