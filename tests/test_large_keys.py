"""Loaders shuffle the rows of ordinary keys once, and give keys too large for one task the same history."""

import datetime as dt
import random

import pytest

from stratavault.operators import ordered
from stratavault.operators.blocks import load_msat
from stratavault.operators.effectivity import load_esat
from stratavault.operators.satellites import load_sat
from stratavault.plans.audits import attribute_changes
from stratavault.plans.history import validity
from stratavault.plans.vault import Vault, load_table, stage
from stratavault.plans.worksite import worksite_mapping
from stratavault.sources.landing import schema_of

LOADERS = {
    "sat": lambda stage, stored=None: load_sat(stage, "hk", "hd", ["a"], stored),
    "msat": lambda stage, stored=None: load_msat(stage, "hk", "hd", ["a"], stored),
    "esat": lambda stage, stored=None: load_esat(stage, "link", "hk", "hd", stored),
}


def staged(spark, first_day: int, days: int, seed: int):
    """Four keys with few different hashes, so that many deliveries repeat the one before."""
    pick = random.Random(seed)
    rows = []
    for key in "abcd":
        for day in range(first_day, first_day + days):
            at = dt.datetime(2025, 1, day, pick.choice((3, 4)))
            rows += [(key, at, pick.choice("st"), h, h, f"{key}{h}") for h in pick.choices("12", k=pick.randrange(4))]
    return spark.createDataFrame(rows, "hk string, loadts timestamp, recsource string, hd string, a string, link string")


@pytest.mark.parametrize("kind", LOADERS)
def test_large_keys_get_the_same_rows(spark, monkeypatch, kind):
    load = LOADERS[kind]

    def history():
        first = load(staged(spark, 1, 9, 1)).localCheckpoint()
        return sorted(map(str, first.collect())), sorted(map(str, load(staged(spark, 10, 9, 2), first).collect()))

    ordinary = history()
    assert all(ordinary)
    monkeypatch.setattr(ordered, "LARGE_KEY", 0)
    assert history() == ordinary
    monkeypatch.setattr(ordered, "LARGE_KEY", 16)   # some keys of each kind
    assert history() == ordinary


@pytest.mark.parametrize("kind", LOADERS)
def test_first_load_shuffles_rows_once(spark, kind):
    plan = LOADERS[kind](staged(spark, 1, 9, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


HISTORIES = {
    "changes": lambda sat: attribute_changes(sat, "s", "hk", "hd", ("a", "recsource")),
    "validity": lambda sat: validity(sat, "hk", "hd", ("a",)),
}


@pytest.mark.parametrize("kind", HISTORIES)
def test_rows_meet_their_neighbours_in_one_shuffle(spark, monkeypatch, kind):
    sat = load_sat(staged(spark, 1, 20, 3), "hk", "hd", ["a"])
    found = HISTORIES[kind](sat if kind == "changes" else sat.localCheckpoint())
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    ordinary = sorted(map(str, found.collect()))
    monkeypatch.setattr(ordered, "LARGE_KEY", 0)
    assert ordinary and sorted(map(str, HISTORIES[kind](sat).collect())) == ordinary


def test_views_shuffle_only_attributes_they_read(spark):
    fields, mapping = schema_of("equipment_feed").fieldNames(), worksite_mapping()
    row = {"loadts": dt.datetime(2025, 1, 1), "recsource": "s", "work_id": "w", "equipment_id": "e"}
    # made up: deliveries of one version that differ only in what hashdiffs ignore
    notes = [("n", "p "), ("n ", "p"), (" n", "p  "), ("n", "p")]
    rows = [row | {"note": n, "plate": p} for n, p in notes]
    rows += [row | {"work_id": "v", "note": n, "plate": p} for n, p in ((None, "p "), ("N\\A", "p"))]
    feed = spark.createDataFrame([tuple((r | {"id": i}).get(f) for f in fields) for i, r in enumerate(rows)], schema_of("equipment_feed"))
    vault = Vault.from_feeds({"equipment_feed": feed}, mapping)
    narrow = vault.reading("sat_equipment", ["plate"])
    assert "note" not in narrow.columns
    whole = vault["sat_equipment"].select(*narrow.columns)
    assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.collect()))


def test_hashes_are_shuffled_as_bytes(spark):
    fields = schema_of("work_feed").fieldNames()
    row = {"id": 1, "loadts": dt.datetime(2025, 1, 1), "journal_id": "j", "work_id": "w", "is_deleted": False}
    feed = spark.createDataFrame([tuple(row.get(f) for f in fields)], schema_of("work_feed"))
    mapping = worksite_mapping()
    staged_feed = stage(feed, mapping.stages["work_feed"])
    spec = mapping.tables["sat_work"]
    out = load_table(spec, {"work_feed": staged_feed})
    assert "unhex" in out._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert out.select("hk_work", "hdiff_work").collect() == staged_feed.select("hk_work", "hdiff_work").collect()
