"""Removal of passages that an earlier document already has, by recompression.

Rounds of recompression name runs of equal words, then pairs of neighbours, then pairs of pairs. Names are hashes of what they
stand for, so all tasks give equal passages the same names without asking each other. A name depends only on the words close
to it. Every window of words therefore holds some highest symbol that all its copies share, and Spark groups windows by that
symbol: only where two documents share one are the windows themselves compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratavault.llm.shingles import PLACES, mixed, word_hashes
from stratavault.llm.tables import saved

NO_ID = 2 ** 63 - 1  # stands for a NULL doc_id: such documents come after all others
_BASE = int(PLACES[0])
_PIECES = "symbol long, doc_id long, place long, size int, windows array<int>"


class Passages:
    """Hashes of any stretch of a sequence of words, from sums of powers modulo 2^64."""

    def __init__(self, words: np.ndarray):
        self.back = np.cumprod(np.r_[np.uint64(1), np.full(len(words), pow(_BASE, -1, 2 ** 64), np.uint64)])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(max(0, len(words) - 1), _BASE, np.uint64)])[:len(words)]
        self.sums = np.r_[np.uint64(0), np.cumsum(words * powers)]

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def recompressed(words: np.ndarray, rounds: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of every round: their names, and from which word to which (exclusive) they depend on the text.

    The first round names runs, which end where a neighbour differs, so both neighbours count. In each later round a hash of
    its name makes every symbol a left or a right one, and a left one joins a right one that follows it.
    """
    at = np.arange(len(words))
    levels = [(words, at, at + 1)]
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    after = np.r_[first[1:], len(words)]
    size = (after - first).astype(np.uint64)
    names = np.where(size > 1, mixed(words[first] + size * PLACES[3]), words[first])
    low, high = first - 1, after + 1
    levels.append((names, low, high))
    for step in range(rounds):
        left = mixed(names ^ np.uint64(step + 1)) >> np.uint64(63) == 0
        joins = left & ~np.r_[left[1:], True]
        at = np.flatnonzero(~np.r_[False, joins[:-1]])
        after, before = np.minimum(at + 1, len(names) - 1), np.maximum(at - 1, 0)
        pair = mixed(names[at] * PLACES[1] + names[after] * PLACES[2])
        # a symbol that stays single does so because of the neighbour it might have joined
        low, high = np.where(left[at], low[at], low[before]), np.where(left[at], high[after], high[at])
        names = np.where(joins[at], pair, names[at])
        levels.append((names, low, high))
    return levels


def shared_symbols(words: np.ndarray, width: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``width`` words, the stretch of text (from, to) behind the highest symbol inside it.

    Of several such symbols the one with the smallest hash counts. Copies of a window have it at the same place in them.
    """
    starts = np.arange(max(0, len(words) - width + 1))
    low, high = np.full(len(starts), -1), np.full(len(starts), -1)
    for names, begin, end in reversed(recompressed(words, rounds)):
        todo = np.flatnonzero(low < 0)
        if not len(todo):
            break
        first = np.searchsorted(begin, todo)
        count = np.searchsorted(end, todo + width, "right") - first
        todo, first, count = todo[count > 0], first[count > 0], count[count > 0]
        order, best = mixed(names), first.copy()
        for k in range(1, int(count.max(initial=0))):
            more = np.flatnonzero(count > k)
            better = more[order[first[more] + k] < order[best[more]]]
            best[better] = first[better] + k
        low[todo], high[todo] = begin[best], end[best]
    return low, high


def _pieces(width: int, rounds: int, words_at_once: int = 1 << 20):
    """Neighbouring windows with the same symbol, as one row each.

    Pieces that an earlier document of the same task part has as a whole need no search: they come out without ``windows``
    and under a name of their own, with their number of windows as ``size``. A passage in very many documents so gives few rows of one name.
    """
    schema = pa.schema([("symbol", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("size", pa.int32()),
                        ("windows", pa.list_(pa.int32()))])

    def rows(texts: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        """``texts``: document id, checksum and words, each followed by a word that parts documents."""
        lengths = np.array([len(w) for *_, w in texts])
        words = np.concatenate([w for *_, w in texts])
        begins = np.cumsum(lengths) - lengths
        low, high = shared_symbols(words, width, rounds)
        starts = np.arange(len(low))
        owner = np.repeat(np.arange(len(texts)), lengths)[:len(low)]
        starts = starts[starts + width < (begins + lengths)[owner]]
        passages = Passages(words)
        new = np.r_[True, (np.diff(starts) > 1) | (np.diff(low[starts]) != 0) | (np.diff(high[starts]) != 0)][:len(starts)]
        cut = np.flatnonzero(new)
        size = np.diff(np.r_[cut, len(starts)])
        first = starts[cut]
        symbol = passages.names(low[first], high[first])
        doc = owner[first]
        doc_id = np.array([t[0] for t in texts], np.int64)[doc]
        place = (np.array([t[1] for t in texts], np.int64)[doc] << 32) + first - begins[doc]
        whole = passages.names(first, first + size + width - 1)
        order = np.lexsort((doc_id, whole))
        least = doc_id[order][np.searchsorted(whole[order], whole)]
        known = least < doc_id
        symbol[known] = mixed(whole[known] + place[known].astype(np.uint64))
        names = (passages.names(starts, starts + width) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        names = names[~np.repeat(known, size)]
        ends = np.cumsum(np.where(known, 0, size)).astype(np.int32)
        # a NULL among the offsets marks a list that is NULL
        offsets = pa.array(np.r_[np.int32(0), ends], mask=np.r_[known, False])
        return pa.RecordBatch.from_arrays([pa.array(symbol.view(np.int64)), pa.array(doc_id), pa.array(place),
                                           pa.array(np.where(known, size, 1).astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(names))],
                                          schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, held = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                data = text.as_py().encode()
                words = data.split()
                if len(words) < width:
                    continue
                waiting.append((doc_id, zlib.crc32(data), np.r_[word_hashes(words), np.uint64(0)]))
                held += len(words)
                if held > words_at_once:
                    yield rows(waiting)
                    waiting, held = [], 0
            if waiting:
                yield rows(waiting)
    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its covered words."""
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, covered in zip(batch.column("text"), batch.column("covered"), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if covered.is_valid:
                start, size = (covered.values.field(f).to_numpy().astype(np.int64) for f in ("start", "size"))
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + size, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, width: int = 13, rounds: int = 2) -> DataFrame:
    """Remove every word inside a window of ``width`` words that also occurs in a document with a smaller ``doc_id``.

    Words are parted by ASCII white space and compared as they are. Windows are judged on the texts as given, not on what is
    left of them. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the words left, joined by one space. NULL and empty texts have no words. Rows with one id
    (repeated rows too) never remove each other's words; documents with a NULL id come after all others.

    Windows are told apart by 96 bits: 64 of their symbol and 32 of their own words.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = docs.select(key.alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.where("text is not null").mapInArrow(_pieces(width, rounds), _PIECES)
    same = Window.partitionBy("symbol")
    shared = pieces.withColumn("least", F.min("doc_id").over(same)).withColumn("most", F.max("doc_id").over(same)).where(
        "windows is null or least < most")
    # The rows of a symbol are together already, so comparing its windows takes no second shuffle.
    each = shared.select("symbol", "doc_id", "place", "size", F.posexplode_outer("windows").alias("at", "window"))
    each = each.withColumn("least", F.min("doc_id").over(Window.partitionBy("symbol", "window")))
    covered = each.where("window is null or least < doc_id").select(
        "doc_id", F.shiftrightunsigned("place", 32).alias("checksum"),
        F.struct((F.col("place").bitwiseAND(F.lit(2 ** 32 - 1)) + F.coalesce("at", F.lit(0))).cast("int").alias("start"),
                 (F.col("size") + width - 1).alias("size")).alias("part"))
    # Written, so that an executor lost later on costs no second search.
    covered = saved(covered.groupBy("doc_id", "checksum").agg(F.collect_list("part").alias("covered")), "repeats")
    whole = texts.withColumn("checksum", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return whole.join(covered, ["doc_id", "checksum"], "left").select("doc_id", "text", "covered").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, text string").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
