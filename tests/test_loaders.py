"""Hand-traced loader cases: hubs, satellites, multi-active blocks and effectivity periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratavault.operators.blocks import load_msat
from stratavault.operators.current import active_links, latest
from stratavault.operators.effectivity import load_esat
from stratavault.operators.hubs import load_hub, load_link
from stratavault.operators.satellites import load_sat

T1, T2, T3, T4 = (dt.datetime(2025, 1, d) for d in (1, 2, 3, 4))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hub_keeps_earliest_row_per_key(spark):
    stage = spark.createDataFrame([("h_a", "a", T2, "s1"), ("h_a", "a", T1, "s2"), ("h_n", "-1", T1, None),
                                   ("h_n", "-1", T1, "s0")], "hk string, bk string, loadts timestamp, recsource string")
    out = load_hub([stage], "hk", ["bk"])
    # NULL recsource sorts after a named one at the same load time
    assert rows(out, "hk", "loadts", "recsource") == [("h_a", T1, "s2"), ("h_n", T1, "s0")]


def test_hub_incremental_loads_late_new_keys_only(spark):
    stored = spark.createDataFrame([("a", "default", "s", T2, "a")], "hk string, hkcode string, recsource string, loadts timestamp, bk string")
    stage = spark.createDataFrame([("a", "a", T3, "s"), ("b", "b", T1, "s")], "hk string, bk string, loadts timestamp, recsource string")
    out = load_hub([stage], "hk", ["bk"], stored)
    assert rows(out, "hk", "loadts") == [("b", T1)]
    assert load_hub([stage], "hk", ["bk"], stored.unionByName(out)).count() == 0


def test_link_parents_in_name_order(spark):
    stage = spark.createDataFrame([("l1", "w", "j", T1, "s")], "hk string, hk_work string, hk_journal string, loadts timestamp, recsource string")
    out = load_link([stage], "hk", ["hk_work", "hk_journal"])
    assert out.columns == ["hk", "hkcode", "recsource", "loadts", "hk_journal", "hk_work"]


def sat_stage(spark, data):
    return spark.createDataFrame([("k", t, "s", h, h) for t, h in data],
                                 "hk string, loadts timestamp, recsource string, hd string, a string")


def test_sat_collapses_only_consecutive_repeats(spark):
    stage = sat_stage(spark, [(T1, "A"), (T2, "A"), (T3, "B"), (T4, "A"), (T4, "A")])
    assert rows(load_sat(stage, "hk", "hd", ["a"]), "loadts", "hd") == [(T1, "A"), (T3, "B"), (T4, "A")]


def test_sat_keeps_all_hashdiffs_of_one_load(spark):
    stage = sat_stage(spark, [(T1, "A"), (T2, "A"), (T2, "B")])
    assert rows(load_sat(stage, "hk", "hd", ["a"]), "loadts", "hd") == [(T1, "A"), (T2, "B")]
    stage = sat_stage(spark, [(T1, "B"), (T2, "A"), (T2, "C")])
    assert rows(load_sat(stage, "hk", "hd", ["a"]), "loadts", "hd") == [(T1, "B"), (T2, "A"), (T2, "C")]


def test_sat_incremental_compares_with_stored_latest(spark):
    stored = load_sat(sat_stage(spark, [(T1, "A")]), "hk", "hd", ["a"])
    stage = sat_stage(spark, [(T1, "A"), (T2, "A"), (T3, "B"), (T4, "A")])
    assert rows(load_sat(stage, "hk", "hd", ["a"], stored), "loadts", "hd") == [(T3, "B"), (T4, "A")]


def test_sat_incremental_new_key_repeats_collapse_and_late_rows_skip(spark):
    other = spark.createDataFrame([("o", T1, "s", "Z", "Z")], "hk string, loadts timestamp, recsource string, hd string, a string")
    stage = spark.createDataFrame([("x", T2, "s", "X", "X"), ("x", T3, "s", "X", "X")], other.schema)
    assert rows(load_sat(stage, "hk", "hd", ["a"], other), "loadts", "hd") == [(T2, "X")]
    late_store = other.withColumn("loadts", F.lit(T2))
    stage = spark.createDataFrame([("x", T1, "s", "X", "X"), ("x", T2, "s", "Y", "Y")], other.schema)
    assert load_sat(stage, "hk", "hd", ["a"], late_store).count() == 0


def msat_stage(spark, blocks):
    data = [("k", t, "s", h, h) for t, hs in blocks for h in hs]
    return spark.createDataFrame(data, "hk string, loadts timestamp, recsource string, hd string, a string")


def test_msat_keeps_changed_blocks_whole(spark):
    stage = msat_stage(spark, [(T1, "ab"), (T2, "ba"), (T3, "abb"), (T4, "a")])
    out = load_msat(stage, "hk", "hd", ["a"])
    assert rows(out, "loadts", "sub_seq", "hd") == [(T1, 1, "a"), (T1, 2, "b"), (T3, 1, "a"), (T3, 2, "b"),
                                                   (T3, 3, "b"), (T4, 1, "a")]


def test_msat_incremental_compares_first_block_with_stored(spark):
    stored = load_msat(msat_stage(spark, [(T1, "ab")]), "hk", "hd", ["a"])
    out = load_msat(msat_stage(spark, [(T2, "ba"), (T3, "abb")]), "hk", "hd", ["a"], stored)
    assert rows(out, "loadts", "sub_seq") == [(T3, 1), (T3, 2), (T3, 3)]


def esat_stage(spark, snaps):
    data = [(f"l{m}", "d", m, t) for t, ms in snaps for m in ms]
    return spark.createDataFrame(data, "link string, drive string, dep string, loadts timestamp")


def test_esat_periods(spark):
    out = load_esat(esat_stage(spark, [(T1, "AB"), (T2, "BA"), (T3, "AC")]), "link", "drive", "dep")
    assert rows(out, "dep", "start_date", "end_date") == [("A", T1, T3), ("A", T3, None), ("B", T1, T3),
                                                         ("C", T3, None)]


def test_esat_incremental_closes_stored_open_rows_and_replay_adds_nothing(spark):
    stored = load_esat(esat_stage(spark, [(T1, "AB")]), "link", "drive", "dep")
    new = load_esat(esat_stage(spark, [(T2, "AB"), (T3, "AC")]), "link", "drive", "dep", stored)
    assert rows(new, "dep", "start_date", "end_date") == [("A", T1, T3), ("A", T3, None), ("B", T1, T3),
                                                         ("C", T3, None)]
    table = stored.unionByName(new)
    assert rows(active_links(table, "link"), "dep") == [("A",), ("C",)]
    assert load_esat(esat_stage(spark, [(T2, "AB"), (T3, "AC")]), "link", "drive", "dep", table).count() == 0


def test_latest_with_predicate_brings_back_last_valid(spark):
    sat = spark.createDataFrame([("j", T1, "h1", False), ("j", T2, "h2", True)],
                                "hk string, loadts timestamp, hd string, deleted boolean")
    assert rows(latest(sat, "hk", "hd", ~F.col("deleted")), "loadts") == [(T1,)]
    assert latest(sat, "hk", "hd").where(~F.col("deleted")).count() == 0
