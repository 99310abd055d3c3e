"""Written intermediate tables and small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratavault.session import work_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The written table cuts the lineage, so a lost executor costs a re-read and never a re-computation, and branches
    that use the table see the same rows (row ids and partition ids stay as written).
    """
    path = f"{work_root(df.sparkSession)}/stratavault/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(doc_id: Column, text: Column) -> Column:
    """64-bit identity of a document's content, for joining results back to rows with repeated or NULL ids."""
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")), text.isNull())


def keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as a struct ``doc`` beside ``doc_id``, ``text`` and ``content``, so that no other column can clash."""
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), doc_id.alias("doc_id"),
                       text.alias("text"), text_key(doc_id, text).alias("content"))
