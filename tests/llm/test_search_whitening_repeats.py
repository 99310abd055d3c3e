"""Lexical search, whitening and removal of repeated passages against plain versions, on small rows made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from stratavault.llm import lexical_search, substring_dedup, whitening
from stratavault.llm.whitening import eigenvectors

WORDS = "amber basin cedar delta ember flint grove heron inlet jasper kelp lumen mesa north opal pine".split()


def prose(seed: int, n: int, words: int = len(WORDS)) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[:words], n))


def ranked_by_hand(docs, items, keep):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = [(i, Counter(split.findall((t or "").translate(lower)))) for i, t in docs]
    n, total = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in terms:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in split.findall((text or "").translate(lower)) if c[t])
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        rows += [(item, r + 1, None if d == math.inf else d, -s) for r, (s, d) in enumerate(sorted(scores)[:keep])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("bytes_at_once", [1 << 22, 200])
def test_search_equals_scoring_every_pair(spark, bytes_at_once):
    docs = [(i, prose(i % 40, 5 + i % 50)) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "ÉTÉ Opal-PINE été"), (None, prose(3, 8)), docs[5], (204, prose(9, 30000))]
    items = [(1, prose(100, 12)), (2, "ÉTÉ opal"), (3, None), (4, "unknown"), (5, "amber " * 300), (5, "pine"), (None, "Kelp.mesa"), (1, prose(100, 12))]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, doc_id int")
    got = lexical_search.search(table, asked, 5, bytes_at_once).collect()
    assert sorted(map(tuple, got), key=str) == ranked_by_hand(docs, items[:-1], 5)


def test_partial_sums_beyond_float_precision_stay_exact():
    items = [Counter({0: 10 ** 6, 1: 1})]
    queries = lexical_search.Queries(items, np.array([25000, 3]))
    assert queries.tile(np.array([0, 1]), items).dtype == np.int64
    assert queries.tile(np.array([1]), items).dtype == np.float64


@pytest.mark.parametrize("values", [np.linspace(1, 3, 30), np.r_[np.full(8, 2.0), np.full(8, 2 + 1e-9), 5, 9], np.exp(-np.arange(50.0)), np.zeros(4)])
def test_eigenvectors_of_spread_and_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = eigenvectors(matrix)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * max(1, values.max())
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * max(1, values.max()) * 10)


def test_whitened_vectors_equal_the_plain_rule(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, vectors[0]), (None, vectors[1]), (301, None), (302, [1.0, None] * 3),
                                                      (303, [float("nan")] * 6), (304, [float("inf")] * 6), (305, [1.0, 2.0])]
    got = whitening.whitened(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, n string"), 4).collect()
    good = [(i, [*v, *[0.0] * (6 - len(v))]) for i, v in rows if v and all(e is not None and math.isfinite(e) for e in v)]
    x = {i: tuple(math.floor(64 * e) + 1_000_000 for e in v) for i, v in good}
    fit = np.array(sorted(set(x.values())))
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(good)
    for row in got:
        off = n * np.array(x[row.vec_id]) - sums
        assert (row.n, int(row.deviation)) == (n, int((off ** 2).sum()))
        assert abs(row.whitened) == pytest.approx(abs(off / n @ axes[:, -row.component]) / math.sqrt(values[-row.component]), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum()) and row.identity_error < 1e-9


def test_whitening_without_variance_has_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def left_by_hand(docs, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    order = [math.inf if i is None else i for i, _ in docs]
    first = {}
    for i, w in zip(order, words, strict=True):
        for k in range(len(w) - width + 1):
            window = tuple(w[k:k + width])
            first[window] = min(i, first.get(window, math.inf))
    rows = []
    for (doc, _), i, w in zip(docs, order, words, strict=True):
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for j in range(width)}
        rows.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("width", [5, 13])
def test_repeats_equal_comparing_all_windows(spark, width):
    shared = prose(1, 60)
    docs = [(i, f"{prose(i, 5 + i)} {shared if i % 3 else prose(2, width)}\n{prose(i + 500, 9)}") for i in range(40)]
    docs += [(50 + i, prose(900 + i, 400, words=2)) for i in range(6)]                       # many short repeats
    docs += [(60, "a " * 40), (61, "a " * 25 + "b"), (62, "b " + "a " * 13), (63, "a b " * 30), (64, "c b " + "a b " * 20)]  # runs
    docs += [(70, None), (71, ""), (72, " \n\t"), (73, "one"), docs[4], docs[4], (None, shared), (None, shared + " x"), (4, "other " + shared),
             (74, prose(3, 30000) + " " + shared), (75, shared.upper() + " " + shared), (76, prose(5, width)), (77, prose(5, width))]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, place string").repartition(3)
    got = substring_dedup.without_repeats(table, width).collect()
    assert sorted(map(tuple, got), key=str) == left_by_hand(docs, width)


def test_search_and_repeats_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([(1, "opal")], items.schema)).count() == 0
    assert substring_dedup.without_repeats(docs).count() == 0
