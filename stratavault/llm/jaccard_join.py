"""Join of documents whose word n-gram sets are similar: prefix filtering, then exact overlaps of the pairs left.

Each document is a row of n-gram hashes, its columns, ordered from rare to common. The similarity wanted bounds the overlap
that a row of ``n`` n-grams needs, so any partner must meet it within its ``n - needed + 1`` rarest columns. A join on these
leading columns gives the pairs that can pass; those whose sizes or parity sketches are too unlike are discarded. The whole
sets of the pairs left are then intersected, and pairs below the bound are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratavault.llm.components import connected_components
from stratavault.llm.shingles import shingle_hashes, word_hashes
from stratavault.llm.tables import saved, text_key


def row_set(text: str, shingle: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text (words between ASCII white space, A-Z in lower case)."""
    return np.unique(shingle_hashes(word_hashes(text.encode().lower().split()), shingle))


def leading_columns(row: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The columns of a row in which every similar enough row must meet it: its rarest ones, ties by hash."""
    if not len(row):
        return row
    size = len(row) * (100 - percent) // 100 + 1
    if not len(common):
        return row[:size]
    at = np.minimum(np.searchsorted(common, row), len(common) - 1)
    known = np.where(common[at] == row, counts[at], 0)
    return row[np.argsort(known, kind="stable")[:size]]


def parity(row: np.ndarray) -> np.ndarray:
    """For each of 4096 ranges of hashes whether the row has an odd number in it, as 64 numbers of 64 bits.

    Every range in which two rows differ holds a column that only one of them has, so the number of such ranges never
    exceeds the number of those columns.
    """
    return np.packbits(np.bincount(row >> np.uint64(52), minlength=4096) & 1).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).view(np.int64)))


def _repeated(shingle: int):
    """N-grams that several texts of a part hold, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 5000):
            rows = np.sort(np.concatenate([row_set(t.as_py() or "", shingle) for t in part.column("text")]))
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.empty(0, np.int64)
            counts = np.diff(np.r_[starts, len(rows)])
            more = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(rows[starts[more]].view(np.int64)),
                                              pa.array(counts[more].astype(np.int64))], ["gram", "n"])
    return run


def common_columns(texts: DataFrame, shingle: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` most common n-grams, sorted by hash, and their counts.

    They only set the order of columns: any order gives the same result, and this one keeps passages that many documents
    share out of the leading blocks. All texts are counted; the list is bounded so that each task can hold it.
    """
    top = (texts.select("text").mapInArrow(_repeated(shingle), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .where("n > 9").orderBy(F.desc("n"), "gram").limit(most).toArrow())
    grams, counts = top.column("gram").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def _profiles(shingle: int, percent: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = common.value
        for part in _parts(batches, 500):
            rows = [row_set(t.as_py() or "", shingle) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("content"), pa.array(map(len, rows), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(r.tobytes()) for r in rows], pa.binary()),
                 _lists([leading_columns(r, grams, counts, percent) for r in rows]),
                 _lists(odd := [parity(r) for r in rows]),
                 _lists([np.bitwise_xor.reduce(p.reshape(-1, 4)) for p in odd])],  # the same over 256 wider ranges
                ["doc_id", "content", "n_shingles", "signature", "leading", "parity", "short_parity"])
    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 500):
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), _lists([row_set(t.as_py() or "", shingle) for t in part.column("text")])],
                ["node", "row"])
    return run


def _may_link(percent: int) -> Column:
    """Bounds that every linked pair meets in the first column it shares.

    They hold for the ratio of its sizes, for the short parities that differ and for the overlap still possible: all
    shared columns lie from the first one on, so neither row may have fewer columns left than the overlap needed.
    """
    a, b = F.col("size_a"), F.col("size_b")
    enough = F.least("left_a", "left_b") * (100 + percent) >= (a + b) * percent
    differ = sum((F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(4)), F.lit(0))
    return enough & (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


def _linked(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose overlap count reaches the bound.

    Most pairs that meet by chance are discarded by a bound on the columns in which they differ; only for the others are
    whole rows made and overlaps counted.
    """
    known = profiles.select(F.col("row_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("parity").alias("parity_a"))
    differ = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = saved(pairs.join(known, "a").join(known.toDF("b", "size_b", "parity_b"), "b")
                 .where(differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)).select("a", "b"), "near")
    wanted = saved(near.select("a").union(near.select("b")).distinct().withColumnRenamed("a", "row_id")
                   .join(profiles.select("row_id", "content"), "row_id").toDF("node", "content"), "wanted")
    rows = saved(texts.join(wanted, "content").select("node", "content", "text").dropDuplicates(["content"])
                 .mapInArrow(_sets(shingle), "node long, row array<long>"), "rows")
    overlap = F.size(F.array_intersect("row_a", "row_b"))
    return (near.join(rows.toDF("a", "row_a"), "a").join(rows.toDF("b", "row_b"), "b")
            .select("a", "b", overlap.alias("overlap"), (F.size("row_a") + F.size("row_b")).alias("sizes"))
            .where(F.col("overlap") * 100 >= (F.col("sizes") - F.col("overlap")) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80,
                      most_common: int = 500_000) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of 100 between their n-gram sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per input row comes back: ``doc_id``,
    ``content`` (see ``text_key``), ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, itself
    included) and ``first`` (true for one row of each component). A text of fewer words than an n-gram has its whole
    sequence as its only n-gram. NULL and empty texts have no n-grams and link with nothing. Repeated rows link with
    each other; a component whose ids are all NULL has a NULL ``component_id``.

    Equal sets count as one node. In each column, first all nodes are compared with the one that meets the most
    others; then only pairs that this has not joined yet. A large group of near copies thus takes few comparisons per
    copy, and every link that could join two components is still tested.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("content", text_key(F.col("doc_id"), F.col("text")))
    common = docs.sparkSession.sparkContext.broadcast(common_columns(texts, shingle, most_common))
    profiles = saved(
        texts.mapInArrow(_profiles(shingle, percent, common),
                         "doc_id long, content long, n_shingles long, signature binary, leading array<long>, "
                         "parity array<long>, short_parity array<long>")
        .withColumn("row_id", F.monotonically_increasing_id()), "profiles")
    classes = profiles.where("n_shingles > 0").groupBy("signature").agg(F.min("row_id").alias("node"))
    nodes = profiles.join(classes.select(F.col("node").alias("row_id")), "row_id")
    # ``left`` counts the columns of a row from this one on, in the order of columns.
    entries = nodes.select(F.col("row_id").alias("node"), "n_shingles", F.posexplode("leading").alias("place", "key")).select(
        "key", "node", (F.col("n_shingles") - F.col("place")).alias("left"))
    shared = entries.groupBy("key").agg(F.count("*").alias("together")).where("together > 1")
    met = saved(entries.join(shared, "key").join(
        profiles.select(F.col("row_id").alias("node"), "n_shingles", "short_parity"), "node"), "met")

    centrality = met.groupBy("node").agg(F.sum("together").alias("weight"))
    centres = (met.join(centrality, "node").groupBy("key")
               .agg(F.max(F.struct("weight", "node", "n_shingles", "short_parity", "left")).alias("c"))
               .select("key", F.col("c.node").alias("centre"), F.col("c.n_shingles").alias("size_b"),
                       F.col("c.short_parity").alias("parity_b"), F.col("c.left").alias("left_b")))
    members = met.select("key", "node", F.col("n_shingles").alias("size_a"), F.col("short_parity").alias("parity_a"),
                         F.col("left").alias("left_a"))
    tested = members.join(centres, "key").where("node <> centre").where(_may_link(percent)).select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    stars = saved(_linked(tested, profiles, texts, shingle, percent), "stars")
    heads = connected_components(stars)
    placed = met.join(heads, "node", "left").select(
        "key", "node", "n_shingles", "short_parity", "left", F.coalesce("component", "node").alias("head"))
    x = placed.toDF("key", "a", "size_a", "parity_a", "left_a", "head_a")
    y = placed.toDF("key", "b", "size_b", "parity_b", "left_b", "head_b")
    others = (x.join(y, "key").where("a < b and head_a <> head_b").where(_may_link(percent))
              .select("a", "b").distinct().join(tested, ["a", "b"], "left_anti"))
    found = connected_components(heads.toDF("a", "b").union(_linked(others, profiles, texts, shingle, percent)))

    rows = (profiles.drop("leading", "parity", "short_parity").join(classes, "signature", "left").join(found, "node", "left")
               .withColumn("group", F.coalesce("component", "node", "row_id")))
    rows = rows.select("row_id", "doc_id", "content", "n_shingles", "group")
    names = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"),
                                         F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).row_id.alias("kept"))
    return rows.join(names, "group").select(
        "doc_id", "content", "n_shingles", "component_id", (F.col("row_id") == F.col("kept")).alias("first"))
