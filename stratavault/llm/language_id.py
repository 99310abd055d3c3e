"""Language identification in two steps: the language family first, then the language within it.

Both steps use linear support vector machines over hashed byte n-grams (lengths 1 to 3). Families are told apart by one
machine per pair of families, and closely related languages by one machine per pair of languages of that family.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Families of languages by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
BUCKETS = 4096
UNKNOWN = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """Buckets of all 1-, 2- and 3-byte grams, those of each length by start."""
    x = data.astype(np.uint32)
    two = x[:-1] * np.uint32(257) + x[1:]
    three = two[:-1] * np.uint32(263) + x[2:]
    mix = [(g + np.uint32(k)) * np.uint32(2654435761) >> np.uint32(20) for k, g in ((1, x), (100003, two), (20000003, three))]
    return np.concatenate(mix)


def _vector(text: str) -> np.ndarray:
    """Shares of the n-gram buckets, as square roots (so that frequent grams don't drown the others)."""
    counts = np.zeros(BUCKETS)
    data = np.frombuffer(text.lower().encode(), np.uint8)
    for i in range(0, len(data), 1 << 20):
        counts += np.bincount(_grams(data[i:i + (1 << 20) + 2]), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def _machine(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss, classes weighted alike."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (2 * float(share @ np.einsum("ij,ij->i", x, x)) + penalty))
    for k in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (np.float32(penalty) * ahead - 2 * (x.T @ (share * sign * slack)))
        ahead, w = new + np.float32(k / (k + 3)) * (new - w), new
    return w


class Model:
    """Languages, their families and one linear machine per pair; picklable."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, families: dict[str, str]):
        self.family = {str(v): families.get(str(v), str(v)) for v in sorted(set(labels))}
        self.groups = {f: sorted(v for v in self.family if self.family[v] == f) for f in sorted(set(self.family.values()))}
        of = np.array([self.family[str(v)] for v in labels])
        self.machines = {p: self._pair(x, of, *p) for p in combinations(self.groups, 2)}
        for group in self.groups.values():
            self.machines |= {p: self._pair(x, labels, *p) for p in combinations(group, 2)}

    @staticmethod
    def _pair(x: np.ndarray, labels: np.ndarray, one: str, other: str) -> np.ndarray:
        rows = (labels == one) | (labels == other)
        return _machine(x[rows], np.where(labels[rows] == one, 1, -1).astype(np.float32))

    def _vote(self, x: np.ndarray, names: list[str]) -> tuple[str, float]:
        """Winner of the pairwise machines (ties: the larger sum of margins) and its weakest probability."""
        won, least = dict.fromkeys(names, (0, 0.0)), dict.fromkeys(names, 1.0)
        for one, other in combinations(names, 2):
            w = self.machines[one, other]
            margin = float(x @ w[:-1] + w[-1])
            for name, m in ((one, margin), (other, -margin)):
                won[name] = (won[name][0] + (m > 0), won[name][1] + m)
                least[name] = min(least[name], 1 / (1 + np.exp(np.clip(-3 * m, -50, 50))))
        best = max(names, key=won.get)
        return best, least[best]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.family or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = _vector(text)
        family, sure = self._vote(x, list(self.groups))
        language, surer = self._vote(x, self.groups[family])
        return language, min(sure, surer)


def train(labelled: DataFrame, most: int = 3000, families: dict[str, str] | None = None) -> Model:
    """Learn from ``text`` and ``lang`` of ``labelled``.

    At most ``most`` texts are used in all, as many for each language (one each if there are more languages than that);
    the choice follows a hash of the text, and equal texts count once. Rows without a language or without text are left
    out. With no rows left, the model predicts ``und`` for every text.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("h"), "text").where(
        "lang is not null and length(text) > 0")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not sizes:
        return Model(np.zeros((0, BUCKETS), np.float32), np.array([], str), families or FAMILIES)
    each = max(1, most // len(sizes))
    # One scan takes a range of hashes that holds about a third more than needed, then the smallest hashes of it stay.
    limits = {lang: int(-2 ** 63 + min(1.0, (1.3 * each + 30) / n) * (2 ** 64 - 1025)) for lang, n in sizes.items()}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang")]
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    picked = (rows.where(F.col("h") <= limit).dropDuplicates(["lang", "h"]).withColumn("place", place)
              .where(F.col("place") <= each).select("lang", "text"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([_vector(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")],
                                                pa.binary())], ["lang", "x"])

    table = picked.mapInArrow(vectors, "lang string, x binary").toArrow()
    labels = np.array(table.column("lang").to_pylist(), str)
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return Model(x, labels, families or FAMILIES)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training leaves out (by CRC-32 of the id's text; a NULL id is left out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def predictor(spark: SparkSession, model: Model):
    """Column function of a text: struct of ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read. NULL texts and texts without a letter are ``und`` with score 0. Only the text is looked at, so
    repeated rows get equal answers.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    # Reading a whole text is costly: marked like this, Spark asks once per row even where the answer is used twice.
    return predict.asNondeterministic()


def identify(docs: DataFrame, most: int = 3000) -> DataFrame:
    """Train on the labelled documents that are not held out and predict all.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. Per input row: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``. Without labelled documents every answer is ``und``.
    """
    predict = predictor(docs.sparkSession, train(docs.where(~held_out(F.col("doc_id").cast("long"))), most))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), predict(F.col("text").cast("string")).alias("p")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "p.lang_pred", "p.score")
