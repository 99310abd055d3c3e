"""Ranked lexical search: the best documents for each item of a query set, by weighted term frequencies.

Documents are reduced to the terms that items ask for. Scores are then dense matrix products: item counts of a tile of
terms times the impacts of these terms on a tile of documents. Weights and impacts are integers, and the partial sums of a
tile stay below 2^53, so float64 products are exact and ties are real ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratavault.llm.tables import saved

#: Letters A-Z in lower case; ASCII that is neither letter nor digit parts terms.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = 2 ** 63 - 1  # stands for a NULL doc_id, so that such documents come last among equal scores
_COUNTS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "item int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def _counted(vocabulary):
    """Documents as counts of the vocabulary's terms, with the number of all their terms."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            lengths, counts = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                found = Counter(map(number, terms))
                found.pop(None, None)
                lengths.append(len(terms))
                counts.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()),
                                              pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                                              pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], schema=schema)
    return run


class Queries:
    """Term counts of a block of items, handed out as dense tiles of ``rows`` items by ``columns`` terms."""

    def __init__(self, items: list[Counter], weights: np.ndarray, rows: int = 256, columns: int = 2048):
        self.weights, self.size, self.rows = weights, len(items), rows
        self.tiles = []
        for start in range(0, len(items), rows):
            part = items[start:start + rows]
            used = np.unique(np.concatenate([np.fromiter(c, np.int64, len(c)) for c in part]))
            self.tiles.append((start, len(part), [(used[i:i + columns], part) for i in range(0, len(used), columns)]))

    def tile(self, terms: np.ndarray, part: list[Counter]) -> np.ndarray:
        """Counts as float64 where no score of the tile can reach 2^53, else as integers (slower, as exact)."""
        place = {t: i for i, t in enumerate(terms.tolist())}
        counts = np.zeros((len(part), len(terms)), np.int64)
        for i, c in enumerate(part):
            for term, times in c.items():
                if term in place:
                    counts[i, place[term]] = times
        # an impact is below 10^6 times the weight
        largest = (counts.astype(float) @ self.weights[terms]).max(initial=0) * 1e6
        return counts.astype(np.float64) if largest < 2 ** 53 else counts


class Best:
    """The best documents of every item so far: higher scores first, equal ones by smaller id."""

    def __init__(self, items: int, keep: int):
        self.keep, self.least = keep, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, start: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row per item from ``start`` on. All that could still be among the best is taken, ties included."""
        row, column = np.nonzero(scores >= self.least[start:start + len(scores), None])
        self.item = np.r_[self.item, row + start]
        self.score = np.r_[self.score, scores[row, column]]
        self.doc = np.r_[self.doc, docs[column]]
        if len(self.item) > 4 * self.keep * len(self.least):
            self.cut()

    def cut(self) -> None:
        order = np.lexsort((self.doc, -self.score, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.keep]
        self.item, self.score, self.doc = self.item[order], self.score[order], self.doc[order]
        full = np.flatnonzero(rank == self.keep - 1)
        self.least[item[full]] = self.score[np.searchsorted(self.item, item[full], "right") - 1]


def _scored(shared, documents: int, length: int, keep: int, width: int = 512):
    """The best ``keep`` of a task's documents for every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = Best(queries.size, keep)
        tiles = [(start, [(terms, queries.tile(terms, part)) for terms, part in parts]) for start, _, parts in queries.tiles]
        for whole in batches:
            for at in range(0, len(whole), width):
                batch = whole.slice(at, width)
                docs, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                m = 75 + 25 * n * documents // length
                impact = queries.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
                for start, parts in tiles:
                    scores = 0
                    for known, counts in parts:
                        place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                        here = known[place] == terms
                        dense = np.zeros((len(known), len(batch)), counts.dtype)
                        dense[place[here], doc[here]] = impact[here]
                        scores = scores + (counts @ dense).astype(np.int64)
                    best.add(start, scores, docs)
        best.cut()
        yield pa.RecordBatch.from_arrays([pa.array(best.item.astype(np.int32)), pa.array(best.doc), pa.array(best.score)],
                                         ["item", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` per item. Candidates of very many tasks are first cut within 64 shares, then together."""
    for by in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= keep)
    return found


def search(docs: DataFrame, items: DataFrame, keep: int = 20, bytes_at_once: int = 1 << 22) -> DataFrame:
    """The ``keep`` best documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored. NULL and
    empty texts have no terms: such documents are never found, such items find nothing. Rows of documents that repeat are
    documents of their own; items equal in id and text are asked once. Documents with a NULL id come last among equals.

    Items are taken in blocks of about ``bytes_at_once`` of text, with one pass over the documents for each, so that what
    a task holds stays bounded however many items there are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "text <> ''").distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bytes_at_once
    result = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        asked_terms = [(r.item_id, t) for r in rows if (t := terms_of(r.text))]
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, ts in asked_terms for t in ts}))}
        counted = saved(texts.mapInArrow(_counted(spark.sparkContext.broadcast(vocabulary)), _COUNTS).where("n > 0"), "terms")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        if not asked_terms or not documents:
            part = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        else:
            queries = Queries([Counter(vocabulary[t] for t in ts) for _, ts in asked_terms], weights)
            found = counted.where(F.size("terms") > 0).mapInArrow(
                _scored(spark.sparkContext.broadcast(queries), documents, length, keep), _FOUND)
            names = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(asked_terms)], "item int, item_id long")
            part = _ranked(found, keep).join(names, "item").select(
                "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        result = part if result is None else result.unionByName(part)
    return result
