"""Clean a document corpus and pack it for training: five stages, each written as Parquet before the next one starts.

``spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet>`` runs all stages.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratavault.llm.decontamination import contaminated
from stratavault.llm.jaccard_join import similar_documents
from stratavault.llm.language_id import UNKNOWN, held_out, predictor, train
from stratavault.llm.line_dedup import without_boilerplate
from stratavault.llm.packing import pack_documents
from stratavault.llm.queries import vocabulary
from stratavault.llm.tables import keyed, saved


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any language go."""
    predict = predictor(spark, train(docs.where(~held_out(F.col("doc_id")))))
    found = docs.select(F.struct("*").alias("doc"), predict("text").lang_pred.alias("found")).where(F.col("found") != UNKNOWN)
    return found.select(*(F.col("found" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns))


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that ten or more sites share; documents with no other text go."""
    left = without_boilerplate(docs).where((F.col("n_removed") == 0) | (F.regexp_replace("text", r"\s+", "") != ""))
    return left.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, similarity from 0.8)."""
    kept = similar_documents(docs, shingle=5, percent=80).where("first").select("content").distinct()
    # Rows repeated as they are share their content key, and one of them stays.
    place = F.row_number().over(Window.partitionBy("content").orderBy("content"))
    return keyed(docs).join(kept, "content", "left_semi").withColumn("place", place).where("place = 1").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")).select("content")
    return keyed(docs).join(found, "content", "left_anti").select("doc.*")


def into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), 2048)


STAGES = [
    ("language_id", with_language),
    ("line_dedup", without_shared_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    from stratavault.session import build_session

    run(build_session(), sys.argv[1]).show()
