"""Token counts of documents without producing token ids.

A sub-word vocabulary splits a text into pre-tokens and cuts each of them alone. So every distinct pre-token of the corpus
is cut once, and a document's count is the sum over its pre-token frequencies. Frequent pre-tokens reach the tasks as one
table of bounded size; all others are joined by a shuffle.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from stratavault.llm.tables import saved

#: White space for Python's str.split, yet not for the vocabulary's patterns.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


class PreTokens:
    """Pre-tokens of a vocabulary that lower-cases text and drops white space (``tokenizer.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def words(self, text: str | None) -> tuple[Counter, int]:
        """Frequencies of the words between white space, and the number of special tokens."""
        text, special = text or "", 0
        if self.special and "<|" in text:
            text, special = self.special.subn(" ", text)
        return Counter(regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()), special

    def of(self, word: str) -> list[str]:
        """Pre-tokens of a word; letters are lower-cased one by one, so sigma has one lower case."""
        return self.pattern.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())


def _distinct(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = PreTokens(tokenizer)
        for batch in batches:
            words, tokens = Counter(), Counter()
            for text in batch.column("text"):
                words.update(cut.words(text.as_py())[0])
            for word, n in words.items():
                for token in cut.of(word):
                    tokens[token] += n
            yield pa.RecordBatch.from_arrays([pa.array(tokens.keys(), pa.string()), pa.array(tokens.values(), pa.int64())],
                                             ["token", "n"])
    return run


def _pieces(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Tokenizer.from_file(tokenizer)
        vocabulary.normalizer = Sequence([])  # pre-tokens are normal already; doing it twice may reorder accents
        for batch in batches:
            cut = vocabulary.encode_batch_fast(batch.column("token").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column("token"), batch.column("n"), pa.array(map(len, cut), pa.int64())],
                                             ["token", "n", "pieces"])
    return run


def _sums(tokenizer: str, frequent):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("known", pa.int64()),
                        ("rare", pa.map_(pa.string(), pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, pieces = PreTokens(tokenizer), frequent.value
        for batch in batches:
            cost, others, rows = {}, {}, []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words, known = cut.words(text)
                for word in (w for w in words if w not in cost):
                    tokens = cut.of(word)
                    cost[word] = sum(pieces.get(t, 0) for t in tokens)
                    if rare := [t for t in tokens if t not in pieces]:
                        others[word] = rare
                known += sum(n * cost[word] for word, n in words.items())
                rest = Counter()
                for word in words.keys() & others.keys():
                    for token in others[word]:
                        rest[token] += words[word]
                rows.append({"doc_id": doc_id, "n_bytes": len((text or "").encode()), "known": known, "rare": [*rest.items()]})
            yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def token_counts(docs: DataFrame, tokenizer: str, frequent: int = 200_000) -> DataFrame:
    """Tokens of every whole text, without begin and end tokens: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of the vocabulary on every
    worker. Special strings inside a text count as one token each. NULL and empty texts have 0 tokens; repeated rows and
    NULL ids are counted like any other row. ``frequent`` bounds the table of common pre-tokens that each task holds; it
    doesn't change the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lexicon = saved(
        texts.select("text").mapInArrow(_distinct(tokenizer), "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
        .mapInArrow(_pieces(tokenizer), "token string, n long, pieces long"), "lexicon")
    top = lexicon.where("n > 1 and length(token) < 50").orderBy(F.desc("n"), "token").limit(frequent).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        dict(zip(top.column("token").to_pylist(), top.column("pieces").to_pylist(), strict=True)))
    sums = saved(texts.mapInArrow(_sums(tokenizer, shared), "doc_id long, n_bytes long, known long, rare map<string,long>")
                 .withColumn("row_id", F.monotonically_increasing_id()), "token_sums")
    rare = (sums.select("row_id", F.explode("rare").alias("token", "times")).join(lexicon, "token")
            .groupBy("row_id").agg(F.sum(F.col("times") * F.col("pieces")).alias("more")))
    return sums.drop("rare").join(rare, "row_id", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
