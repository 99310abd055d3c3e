"""Search for benchmark items inside documents.

Windows of an item's length are fingerprinted with SimHash. Fingerprints within a Hamming radius are found by a multi-index
of five blocks of bits: two fingerprints up to 19 bits apart differ by at most three bits in some block. Items are entered
under all values that near, so a join on blocks misses none. The candidates are verified by the exact similarity of their
shingles, weighted by how often each occurs.

Only windows that share a shingle with some item are fingerprinted. All others have similarity 0, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.llm.shingles import mixed, shingle_hashes, word_hashes
from stratavault.llm.tables import text_key

#: Bytes of ASCII that part words: all but letters and digits.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SHINGLE = 5
#: Blocks of bits that a fingerprint is looked up by.
BLOCKS = 5


def words_of(text: str | None) -> np.ndarray:
    """Hashes of a text's words, in lower case and without ASCII punctuation."""
    return word_hashes((text or "").lower().encode().translate(_PLAIN).split())


def fingerprint(words: np.ndarray) -> int:
    """SimHash of a window: the sign of each bit's sum over the window's words, as a signed 64-bit number."""
    bits = np.unpackbits(mixed(words).view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(words)).view(np.int64)[0])


def weighted_shingles(words: np.ndarray) -> np.ndarray:
    """Shingle hashes where the second, third... occurrence of a shingle counts as one of its own.

    Set overlap of these equals the overlap weighted by occurrences.
    """
    grams = np.sort(shingle_hashes(words, SHINGLE))
    if not len(grams):
        return grams
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    seen = np.arange(len(grams)) - np.repeat(first, np.diff(np.r_[first, len(grams)]))
    return np.where(seen == 0, grams, mixed(grams + seen.astype(np.uint64)))


class Anchors:
    """All shingles of a block of items with their places, for finding windows worth a fingerprint."""

    def __init__(self, items: list[np.ndarray]):
        self.tables = {}
        for size in sorted({min(SHINGLE, len(w)) for w in items if len(w)}):
            mine = [w for w in items if min(SHINGLE, len(w)) == size and (size == SHINGLE or len(w) == size)]
            grams = [shingle_hashes(w, size) for w in mine]
            gram = np.concatenate(grams)
            offset = np.concatenate([np.arange(len(g)) for g in grams])
            length = np.concatenate([np.full(len(g), len(w)) for g, w in zip(grams, mine, strict=True)])
            order = np.argsort(gram, kind="stable")
            quick = np.zeros(1 << 20, bool)
            quick[gram >> np.uint64(44)] = True
            self.tables[size] = quick, gram[order], offset[order], length[order]

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Distinct (start, length) of the windows that hold an item's shingle where the item has it."""
        found = [np.empty((0, 2), np.int64)]
        for size, (quick, gram, offset, length) in self.tables.items():
            if len(words) < size:
                continue
            here = shingle_hashes(words, size)
            at = np.flatnonzero(quick[here >> np.uint64(44)])
            low, high = np.searchsorted(gram, here[at]), np.searchsorted(gram, here[at], "right")
            times = high - low
            if not times.sum():
                continue
            place = np.repeat(at, times)
            entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
            start = np.clip(place - offset[entry], 0, np.maximum(0, len(words) - length[entry]))
            found.append(np.stack([start, length[entry]], 1))
        return np.unique(np.concatenate(found), axis=0)


def _windows(anchors):
    schema = pa.schema([("doc_id", pa.int64()), ("content", pa.int64()), ("start", pa.int64()), ("size", pa.int64()),
                        ("fingerprint", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, content, text in zip(batch.column("doc_id").to_pylist(), batch.column("content").to_pylist(),
                                             batch.column("text"), strict=True):
                words = words_of(text.as_py())
                for start, size in anchors.value.windows(words).tolist():
                    window = words[start:start + size]
                    rows.append({"doc_id": doc_id, "content": content, "start": start, "size": size,
                                 "fingerprint": fingerprint(window), "grams": weighted_shingles(window).view(np.int64)})
                if len(rows) > 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def _blocks(flips: int = 0):
    """One row per block of a fingerprint and value within ``flips`` flipped bits of it: a struct of (number, bits)."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    entries = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        bits = F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
        near = [sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(high - low), n)]
        flipped = F.transform(F.array(*map(F.lit, near)), lambda mask, bits=bits: bits.bitwiseXOR(mask.cast("long")))
        entries.append(F.transform(flipped, lambda value, i=i: F.struct(F.lit(i).alias("number"), value.alias("bits"))))
    return F.explode(F.concat(*entries))


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 19,
                 items_at_once: int = 20_000) -> DataFrame:
    """Find the documents that hold an item of ``items`` (``item_id``, ``text``), exactly or nearly.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row comes back per document and item found:
    ``doc_id``, ``content`` (see ``text_key``), ``item_id``, ``start`` (first word of the most similar window, ties: the
    first), ``n_words`` and ``similarity``. NULL and empty texts hold nothing and match nothing; equal items are all
    reported, repeated rows once. Whole texts are searched.

    Fingerprints may differ in ``radius`` bits. Of near copies with a similarity of 0.8 or more, about one in a thousand
    lies beyond 14 bits and none was seen beyond 19.

    Items are taken in blocks of ``items_at_once``, with one pass over the documents for each, so that what a task holds
    stays bounded however many items there are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("content", text_key(F.col("doc_id"), F.col("text"))).where("text <> ''")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "text <> ''").distinct()
    passes = max(1, -(-asked.count() // items_at_once))
    found = None
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        words = [(r.item_id, w) for r in rows if len(w := words_of(r.text))]
        known = spark.createDataFrame(
            [(n, k, len(w), fingerprint(w), weighted_shingles(w).view(np.int64).tolist()) for n, (k, w) in enumerate(words)],
            "item long, item_id long, size long, fingerprint long, wanted array<long>")
        anchors = spark.sparkContext.broadcast(Anchors([w for _, w in words]))
        windows = texts.mapInArrow(_windows(anchors), "doc_id long, content long, start long, size long, "
                                                      "fingerprint long, grams array<long>")
        left = windows.select("*", _blocks().alias("block"))
        right = known.select("item", "size", F.col("fingerprint").alias("other"), _blocks(radius // BLOCKS).alias("block"))
        overlap = F.size(F.array_intersect("grams", "wanted"))
        pairs = (left.join(right, ["size", "block"])
                 .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
                 .join(known.select("item", "item_id", "wanted"), "item")
                 .withColumn("similarity", overlap / (F.size("grams") + F.size("wanted") - overlap))
                 .where(F.col("similarity") >= similarity))
        best = pairs.groupBy("doc_id", "content", "item_id").agg(
            F.min(F.struct((-F.col("similarity")).alias("s"), "start", "size")).alias("best"))
        part = best.select("doc_id", "content", "item_id", "best.start", F.col("best.size").alias("n_words"),
                           (-F.col("best.s")).alias("similarity"))
        found = part if found is None else found.unionByName(part)
    return found
