"""Repairs, withdrawn sources, compaction and past states on made-up works, and against marts built for a month's close."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratavault.plans.history import month_close_restatement
from stratavault.plans.marts import mart_workload
from stratavault.plans.runs import load_vault, read_vault
from stratavault.plans.vault import Vault, stage_all
from stratavault.plans.worksite import worksite_mapping
from stratavault.session import new_work_dir
from stratavault.sources.landing import read_feeds, read_lookups, schema_of
from stratavault.sources.tables import TableStore

MAPPING = worksite_mapping()


def works(spark, rows):
    """Rows of (id, day of March, source, journal, work, identifier)."""
    schema = schema_of("work_feed")
    made = [dict(id=i, loadts=day and dt.datetime(2025, 3, day), recsource=source, journal_id=j, work_id=w, identifier=v, is_deleted=False)
            for i, day, source, j, w, v in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in made], schema)


ROWS = [(1, 2, "docs", "J1", "W1", "A"), (2, 4, "docs", "J1", "W1", "B"), (3, 4, "docs", "J1", "W2", "X"), (4, 6, "old", "J1", "W1", "B"),
        (5, 3, "docs", "J1", "W1", "B"), (6, 1, "old", "J2", "W3", "Y"), (7, 7, None, "J2", "W3", "Z"), (8, None, "docs", "J3", "W9", "N")]


def same_as_full_load(store, feed):
    full = Vault.from_feeds({"work_feed": feed}, MAPPING)
    for spec in MAPPING.tables_of(None, ["work_feed"]):
        got = store.read(spec.name)
        want = full[spec.name].select(*got.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), spec.name


@pytest.fixture(scope="module")
def small_warehouse(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feeds = read_feeds(spark, folder, ("journal_feed", "work_feed", "equipment_feed"))
    store = TableStore(spark, new_work_dir(spark, "history-test"))
    load_vault(spark, feeds, MAPPING, store)
    staged = TableStore(spark, new_work_dir(spark, "history-stage"))
    for name, df in stage_all(feeds, MAPPING).items():
        staged.append(name, df, "r1")
    return store, {name: staged.read(name) for name in feeds}, read_lookups(spark, folder)["sites"]


@pytest.mark.parametrize("month", [dt.date(2025, 1, 1), dt.date(2025, 9, 1)])
def test_restatement_equals_marts_built_for_the_close_and_for_now(spark, small_warehouse, month):
    store, staged, sites = small_warehouse
    close = (month.replace(day=28) + dt.timedelta(days=5)).replace(day=1)

    def hours(feeds):
        vault = Vault.from_staged(feeds, MAPPING)
        flags = spark.createDataFrame([], "operation_type string, is_normed_type boolean")
        rows = mart_workload(vault, sites, flags=flags).where(F.trunc("doc_ts", "month") == F.lit(month)).groupBy("site_name").agg(
            F.count_distinct("hk_work").alias("works"), F.sum("hours").alias("hours")).collect()
        return {r.site_name: (r.works, r.hours or 0) for r in rows}

    then = hours({f: df.where(F.col("loadts") < F.lit(str(close)).cast("timestamp")) for f, df in staged.items()})
    now = hours(staged)
    got = month_close_restatement(read_vault(store, MAPPING), sites).where(F.col("month") == F.lit(month)).collect()
    assert {r.site_name: ((r.works_at_close, r.hours_at_close), (r.works_now, r.hours_now)) for r in got} == {
        s: (then.get(s, (0, 0)), now.get(s, (0, 0))) for s in {*then, *now}}
    assert all(r.restated_hours == r.hours_now - r.hours_at_close for r in got) and got
