"""Packing of tokenised documents into sequences of a fixed length with as few sequences as possible.

Pieces are dealt to groups of bounded size at random. In each group a best-fit start is improved by local search: pieces
move or change places between underfull bins whenever that raises the sum of squared fills, until bins run empty. The
emptiest bins of all groups are then packed once more together.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratavault.llm.tables import saved

#: Pre-token pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level ``tokenizer.json``; ids equal those of ``tokenizers``.

    Merges of such a vocabulary are ranked in the order of their ids, which is all that the encoder needs.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts, with special strings as special tokens.

    The fast encoder gives up on very long runs of white space. Such texts go to ``tokenizers``, which gives the same ids.
    """

    def __init__(self, path: str):
        self.path, self.fast, self.patient = path, byte_level_encoding(path), None

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.patient = self.patient or Tokenizer.from_file(self.path)
            return self.patient.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    A cut document has pieces of ``capacity`` tokens, only the first may be shorter. Special strings inside a text become
    their special tokens. ``tokenizer`` is the path of the vocabulary on every worker. A NULL text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encoder.ids(text.as_py() or ""), end_id], "<u4")
                ends = [*range(len(ids), 0, -capacity)][::-1]
                rows += [(doc_id, i, start, end - start, zlib.crc32(ids[start:end]))
                         for i, (start, end) in enumerate(zip([0, *ends], ends, strict=False))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, PIECES)


def best_fit(lengths: list[int], capacity: int) -> Counter:
    """Put each length, longest first, into the fullest bin with room for it.

    A bin is the sorted tuple of the lengths it holds; the result counts equal bins.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for n in sorted(lengths, reverse=True):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(n)
        by_room[room - n].append(b)
        rooms |= 1 << (room - n)
    return Counter(tuple(reversed(b)) for b in bins)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can undercut.

    Lengths over half the capacity need a bin each. For every smallest length ``k`` looked at, what does not fit beside
    them needs further bins.
    """
    x = np.sort(lengths)
    total = np.r_[0, np.cumsum(x, dtype=np.int64)]
    half = np.searchsorted(x, capacity // 2, "right")
    k = np.unique(np.r_[0, x[:half]])
    alone = np.searchsorted(x, capacity - k, "right")
    beside = (alone - half) * capacity - (total[alone] - total[half])
    rest = total[half] - total[np.searchsorted(x, k)] - beside
    return int(len(x) - half + np.maximum(0, -(-rest // capacity)).max())


class Exchanges:
    """One sweep of exchanges between underfull bins. Bins that hold the same lengths change together."""

    def __init__(self, bins: Counter, capacity: int):
        self.bins, self.kinds = bins, sorted((b for b in bins if sum(b) < capacity), key=lambda b: (sum(b), b))
        # What a bin can give back: one of its lengths, or nothing (0). It can take up to ``reach`` for that.
        back = [(n, capacity - sum(b) + n, k) for k, b in enumerate(self.kinds) for n in {0, *b}]
        self.size, self.reach, self.kind = np.array(sorted(back, key=lambda x: (x[1], -x[0], x[2])), np.int64).reshape(-1, 3).T
        self.fresh = np.ones(len(self.kinds), bool)

    def _partner(self, a: int, given: int) -> int | None:
        """The entry that bins of kind ``a`` fill best by giving ``given`` for less; only bins at least as full count."""
        low = int(np.searchsorted(self.reach, given))
        for high in (low + 256, len(self.reach)):  # mostly one of the first will do
            kind = self.kind[low:high]
            good = (self.size[low:high] < given) & self.fresh[kind] & (kind >= a)
            if self.bins[self.kinds[a]] < 2:
                good &= kind != a
            if good.any():
                return low + int(good.argmax())
        return None

    def _exchange(self, a: int) -> bool:
        """Move one or two pieces of the bins of kind ``a`` into fuller ones, for one piece or none."""
        mine = self.kinds[a]
        gifts = {sum(out): out for n in (2, 1) for out in combinations(mine, n)}
        found = [(int(self.reach[at]) - given, given, at) for given in gifts if (at := self._partner(a, given)) is not None]
        if not found:
            return False
        _, given, at = min(found)
        b, back = int(self.kind[at]), int(self.size[at])
        out, returned = Counter(gifts[given]), Counter([back] if back else [])
        times = self.bins[mine] // 2 if a == b else min(self.bins[mine], self.bins[self.kinds[b]])
        for old, less, more in ((mine, out, returned), (self.kinds[b], returned, out)):
            self.bins[old] -= times
            if changed := tuple(sorted((Counter(old) - less + more).elements())):
                self.bins[changed] += times
        self.fresh[[a, b]] = False
        return True

    def sweep(self) -> bool:
        """Let every kind of bin, emptiest first, take part in one exchange at most; false if none was left."""
        changed = [self._exchange(a) for a in range(len(self.kinds)) if self.fresh[a]]
        return any(changed)


def searched(bins: Counter, capacity: int, enough: int) -> Counter:
    """Improve a packing by exchanges until ``enough`` bins are left or no exchange is.

    A piece moves, or one or two pieces change places with one, from a bin to another that is at least as full and gets
    fuller. Each such exchange raises the sum of squared fills, so the search ends.
    """
    while bins.total() > enough and Exchanges(bins, capacity).sweep():
        bins = +bins
    return +bins


def _pack(capacity: int, step: int, open_below: float):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy()
        bins = searched(best_fit(lengths.tolist(), capacity), capacity, fewest_bins(lengths, capacity))
        waiting: dict[int, list[int]] = {}
        for i, n in enumerate(lengths.tolist()):
            waiting.setdefault(n, []).append(i)
        rows = [(waiting[n].pop(), (int(key[0]) << 32) + (step << 24 << 32) + b, offset, sum(held))
                for b, held in enumerate(bins.elements()) for n, offset in zip(held, accumulate(held, initial=0), strict=False)]
        at, names, offsets, fills = (np.array(x, np.int64) for x in zip(*rows, strict=True))
        packed = pieces.drop(columns="pack_group").iloc[at].assign(sequence_id=names, offset=offsets)
        return packed.assign(closed=fills >= open_below * capacity)
    return run


def packed(pieces: DataFrame, capacity: int, group_rows: int = 20_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; no sequence exceeds ``capacity`` tokens.

    Groups hold about ``group_rows`` pieces whatever the input's size, and each wastes less than about one sequence. Bins
    filled to less than nine tenths are opened again and packed with those of other groups.
    """
    def grouped(rows: DataFrame, count: int, step: int, open_below: float) -> DataFrame:
        groups = -(-count // group_rows)
        # Pieces without a number of their own (repeated rows) are spread by where they are stored.
        key = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(max(1, groups)))
        return rows.withColumn("pack_group", key).groupBy("pack_group").applyInPandas(
            _pack(capacity, step, open_below), f"{PIECES}, sequence_id long, offset long, closed boolean")

    first = saved(grouped(pieces, pieces.count(), 0, 0.9), "packed")
    again = first.where("not closed").drop("sequence_id", "offset", "closed")
    return first.where("closed").union(grouped(again, again.count(), 1, 0)).drop("closed")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty texts are one end token. Repeated
    rows and NULL ids are packed like any other row. See ``token_pieces`` for the cuts.
    """
    return packed(saved(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)
