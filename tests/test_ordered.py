"""The two-level previous/next and running-maximum helpers against plain Python over random rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratavault.operators.ordered import multiset_digest, neighbour, running_max_before


def random_rows(seed, keys=3, n=300):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    seen, rows = set(), []
    while len(rows) < n:
        k = rnd.choice("abc"[:keys])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 3000))
        if (k, ts) not in seen:
            seen.add((k, ts))
            rows.append((k, ts, rnd.choice(["x", "y", None])))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour_matches_sorted_scan(spark, seed, direction):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    out = neighbour(df, ["k"], "ts", ["v"], F.date_trunc("hour", "ts"), direction, prefix="n_")
    got = {(r.k, r.ts): (r.n_ts, r.n_v) for r in out.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        if direction == "next":
            seq = seq[::-1]
        prev = (None, None)
        for r in seq:
            expected[(key, r[1])] = prev
            prev = (r[1], r[2])
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_running_max_before_matches_scan(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 500))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, ts timestamp").withColumn("g", F.lit("f"))
    out = running_max_before(df, ["g"], "id", "ts", F.floor(F.col("id") / 37), "m")
    got = {r.id: r.m for r in out.collect()}
    best, expected = None, {}
    for i, ts in rows:
        expected[i] = best
        best = ts if best is None or ts > best else best
    assert got == expected


def test_multiset_digest_ignores_order_and_counts_repeats(spark):
    import hashlib
    h = [hashlib.sha1(s.encode()).hexdigest() for s in ("a", "b", "c")]
    df = spark.createDataFrame([("1", h[0]), ("1", h[1]), ("2", h[1]), ("2", h[0]), ("3", h[0]), ("3", h[0]),
                                ("3", h[1])], "g string, hd string")
    sig = {r.g: tuple(r[1:]) for r in df.groupBy("g").agg(*multiset_digest("hd")).collect()}
    assert sig["1"] == sig["2"] and sig["1"] != sig["3"]


def test_number_rows_matches_sorted_enumeration(spark):
    from stratavault.operators.blocks import number_rows
    from stratavault.operators.ordered import expand_copies
    rnd = random.Random(7)
    t = dt.datetime(2025, 1, 1)
    rows = [("k", t, "s", rnd.choice(["0a", "0b", "1c", "ff"]), rnd.choice(["p", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "hk string, loadts timestamp, recsource string, hd string, a string")
    got = sorted((r.sub_seq, r.hd, r.a) for r in number_rows(df, "hk", "hd", ["a"]).collect())
    ordered = sorted(rows, key=lambda r: (r[3], r[4] is not None, r[4] or ""))
    assert got == [(i + 1, r[3], r[4]) for i, r in enumerate(ordered)]
    big = spark.createDataFrame([("x", 0, 25)], "v string, start long, n long")
    assert sorted(r.seq for r in expand_copies(big, "n", "start", "seq", chunk=4).collect()) == list(range(1, 26))
