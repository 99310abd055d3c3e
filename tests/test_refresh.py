"""Vault runs stage only new history; lookup fingerprints decide a mart rebuild; scope replacement is null-safe."""

import datetime as dt
import os
import threading

from pyspark.sql import functions as F
from stratavault.plans import business, marts, refresh
from stratavault.plans.refresh import lookup_fingerprint
from stratavault.plans.runs import build_and_publish_marts, load_vault, new_history, read_vault, refresh_marts
from stratavault.plans.vault import stage_all
from stratavault.plans.worksite import worksite_mapping
from stratavault.session import new_work_dir
from stratavault.sources.tables import TableStore


def test_lookup_fingerprint_ignores_row_order(spark):
    sites = spark.createDataFrame([(1, "A", True, "a"), (2, "B", None, None)],
                                  "site_id long, name string, is_active boolean, alias string")
    saved = lookup_fingerprint(sites)
    assert lookup_fingerprint(sites.orderBy(F.col("site_id").desc())) == saved
    assert lookup_fingerprint(sites.withColumn("is_active", F.lit(True))) != saved


def _feed(spark, name, rows):
    from stratavault.sources.landing import schema_of
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_downtime_refresh_recomputes_whole_days(spark):
    import datetime as dt
    import decimal

    from stratavault.plans.marts import mart_downtime
    from stratavault.plans.refresh import refresh_mart
    from stratavault.plans.vault import Vault
    from stratavault.plans.worksite import worksite_mapping

    t1, t2 = dt.datetime(2025, 5, 1, 20), dt.datetime(2025, 5, 2, 20)
    day = dt.datetime(2025, 5, 1, 8)
    # made-up journal, works and unit hours for the test
    journal = _feed(spark, "journal_feed", [dict(id=1, recsource="docs", loadts=t1, journal_id="j1", is_posted=True,
                                                 is_deleted=False, doc_ts=day, shift_name="Дневная смена",
                                                 activity_name="Site A")])
    works = _feed(spark, "work_feed", [dict(id=i, recsource="docs", loadts=t1, journal_id="j1", work_id=w,
                                            unique_code=w, is_deleted=False) for i, w in ((1, "w1"), (2, "w2"))])
    unit = dict(recsource="docs", equipment_id="u1", resource_code="R1", resource_name="Crane")
    equipment = [dict(unit, id=1, loadts=t1, work_id="w1", hours=decimal.Decimal(3)),
                 dict(unit, id=2, loadts=t1, work_id="w2", hours=decimal.Decimal(4)),
                 dict(unit, id=3, loadts=t2, work_id="w2", hours=decimal.Decimal(5))]
    norm = _feed(spark, "norm_feed", [])
    sites = spark.createDataFrame([(1, "S1", "Site one", True, "Site A")],
                                  "site_id long, code string, name string, is_active boolean, alias string")
    mapping = worksite_mapping()

    def vault(eq_rows):
        feeds = {"journal_feed": journal, "work_feed": works, "norm_feed": norm,
                 "equipment_feed": _feed(spark, "equipment_feed", eq_rows)}
        return Vault.from_feeds(feeds, mapping)

    before = mart_downtime(vault(equipment[:2]), sites)
    assert [(float(r.worked_hours), float(r.idle_hours)) for r in before.collect()] == [(7.0, 3.0)]
    after = vault(equipment)
    refreshed = refresh_mart("mart_downtime", before, after, sites, sites)
    assert [(float(r.worked_hours), float(r.idle_hours)) for r in refreshed.collect()] == [(8.0, 2.0)]
    rebuilt = mart_downtime(after, sites)
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0


def test_idle_is_charged_in_full_to_each_site(spark):
    import datetime as dt
    import decimal

    from stratavault.plans.marts import shift_idle_hours
    from stratavault.plans.vault import Vault
    from stratavault.plans.worksite import worksite_mapping

    t1, day = dt.datetime(2025, 5, 1, 20), dt.datetime(2025, 5, 1, 8)
    # made-up journals at two sites, one unit working 3 h at the first and 4 h at the second
    journal = _feed(spark, "journal_feed", [
        dict(id=i, recsource="docs", loadts=t1, journal_id=j, is_posted=True, is_deleted=False, doc_ts=day,
             shift_name="Дневная смена", activity_name=a) for i, j, a in ((1, "j1", "Site A"), (2, "j2", "Site B"))])
    works = _feed(spark, "work_feed", [dict(id=i, recsource="docs", loadts=t1, journal_id=j, work_id=w,
                                            is_deleted=False) for i, j, w in ((1, "j1", "w1"), (2, "j2", "w2"))])
    equipment = _feed(spark, "equipment_feed", [
        dict(id=i, recsource="docs", loadts=t1, work_id=w, equipment_id="u1", hours=decimal.Decimal(h))
        for i, w, h in ((1, "w1", 3), (2, "w2", 4))])
    sites = spark.createDataFrame([(1, "S1", "One", True, "Site A"), (2, "S2", "Two", True, "Site B")],
                                  "site_id long, code string, name string, is_active boolean, alias string")
    vault = Vault.from_feeds({"journal_feed": journal, "work_feed": works, "equipment_feed": equipment},
                             worksite_mapping())
    got = sorted((r.site_id, float(r.site_hours), float(r.unit_hours), float(r.idle_hours))
                 for r in shift_idle_hours(vault, sites).collect())
    assert got == [(1, 3.0, 7.0, 3.0), (2, 4.0, 7.0, 3.0)]


def _warehouse(spark):
    """One made-up journal without a date, its work and one unit; equipment for an earlier day arrives later."""
    import datetime as dt
    import decimal

    t8, t10 = dt.datetime(2025, 5, 8), dt.datetime(2025, 5, 10)
    feeds = {
        "journal_feed": _feed(spark, "journal_feed", [dict(
            id=1, recsource="docs", loadts=t10, journal_id="j1", is_posted=True, is_deleted=False,
            shift_name="Дневная смена", activity_name="Site A")]),
        "work_feed": _feed(spark, "work_feed", [dict(
            id=1, recsource="docs", loadts=t10, journal_id="j1", work_id="w1", is_deleted=False)]),
        "norm_feed": _feed(spark, "norm_feed", []),
        "equipment_feed": _feed(spark, "equipment_feed", [dict(
            id=1, recsource="docs", loadts=dt.datetime(2025, 5, 7), work_id="w1", equipment_id="u1",
            hours=decimal.Decimal(3))])}
    later = dict(feeds, equipment_feed=feeds["equipment_feed"].union(_feed(spark, "equipment_feed", [dict(
        id=2, recsource="docs", loadts=t8, work_id="w1", equipment_id="u1", hours=decimal.Decimal(5))])))
    sites = spark.createDataFrame([(1, "S1", "Site one", True, "Site A")],
                                  "site_id long, code string, name string, is_active boolean, alias string")
    rates = spark.createDataFrame([], "operation_type string, resource_code string, rate_version int, productivity "
                                      "decimal(20,6), resource_count decimal(20,6), load decimal(20,6), unit string, "
                                      "work_group string")
    mapping, store = worksite_mapping(), TableStore(spark, new_work_dir(spark, "refresh-test"))
    load_vault(spark, feeds, mapping, store, "r1")
    build_and_publish_marts(spark, read_vault(store, mapping), sites, rates, store)
    return mapping, store, later, sites, rates


def test_refresh_takes_a_feed_that_arrives_behind_the_others_and_each_mart_notices_new_lookups(spark):
    mapping, store, later, sites, rates = _warehouse(spark)
    load_vault(spark, later, mapping, store, "r2")
    got = refresh_marts(spark, store, read_vault(store, mapping), sites, rates, ["mart_workload", "mart_downtime"])
    assert [int(r.hours) for r in got["mart_workload"].collect()] == [5]
    assert [(r.day, int(r.worked_hours), int(r.idle_hours)) for r in got["mart_downtime"].collect()] == [(None, 5, 5)]

    renamed = sites.withColumn("name", F.lit("Site two"))
    for mart in ("mart_workload", "mart_journal", "mart_downtime"):      # one run for each
        got = refresh_marts(spark, store, read_vault(store, mapping), renamed, rates, [mart])
        assert [r.site_name for r in got[mart].collect()] == ["Site two"]


def test_second_run_stages_no_loaded_history_but_takes_late_keys(spark):
    # made-up works: the second run offers the first one again, a late one and a new one
    work = dict(recsource="docs", journal_id="j1", is_deleted=False)
    first = _feed(spark, "work_feed", [dict(work, id=1, loadts=dt.datetime(2025, 5, 2), work_id="w1")])
    both = first.union(_feed(spark, "work_feed", [dict(work, id=2, loadts=dt.datetime(2025, 5, 1), work_id="late"),
                                                  dict(work, id=3, loadts=dt.datetime(2025, 5, 3), work_id="w3")]))
    mapping, store = worksite_mapping(), TableStore(spark, new_work_dir(spark, "staging-test"))
    load_vault(spark, {"work_feed": first}, mapping, store, "r1")

    specs = mapping.tables_of(None, ["work_feed"])
    keys = stage_all({"work_feed": both}, mapping)
    history = new_history(keys, specs, {s.name: store.read_others(s.name, "r2") for s in specs})
    assert [r.bk_work for r in history["work_feed"].collect()] == ["w3"]
    assert sorted(r.bk_work for r in keys["work_feed"].collect()) == ["late", "w1", "w3"]
    for run, counts in (("r2", (2, 2, 1, 2)), ("r3", (0, 0, 0, 0))):
        got = {r.table_name: r.appended for r in load_vault(spark, {"work_feed": both}, mapping, store, run).collect()}
        assert got == dict(zip(("hub_work", "link_journal_work", "sat_work", "esat_journal_work"), counts))
    assert not [name for name in os.listdir(store.root.removeprefix("file:")) if name.startswith("stage")]


def test_a_load_writes_only_vault_tables(spark, monkeypatch):
    work = dict(recsource="docs", journal_id="j1", is_deleted=False, loadts=dt.datetime(2025, 5, 2), work_id="w1")
    mapping, store = worksite_mapping(), TableStore(spark, new_work_dir(spark, "written-test"))
    written, write = [], TableStore.append
    monkeypatch.setattr(TableStore, "append", lambda self, name, *args, **kw: written.append(self.path(name)) or write(self, name, *args, **kw))
    load_vault(spark, {"work_feed": _feed(spark, "work_feed", [dict(work, id=1)])}, mapping, store, "r1")
    tables = ("quarantine", "hub_work", "link_journal_work", "sat_work", "esat_journal_work")
    assert sorted(written) == sorted(store.path(t) for t in tables)


def test_workload_refresh_derives_the_active_works_once(spark, monkeypatch):
    mapping, store, later, sites, rates = _warehouse(spark)
    load_vault(spark, later, mapping, store, "r2")
    vault, derived, active_works = read_vault(store, mapping), [], business.active_works

    def counted(given, *args, **kw):
        derived.append(given is vault)
        return active_works(given, *args, **kw)

    for module in (marts, refresh):
        monkeypatch.setattr(module, "active_works", counted)
    got = refresh_marts(spark, store, vault, sites, rates, ["mart_workload"])
    assert [int(r.hours) for r in got["mart_workload"].collect()] == [5]
    assert derived.count(True) == 1


def test_marts_are_refreshed_side_by_side(spark, monkeypatch):
    mapping, store, later, sites, rates = _warehouse(spark)
    load_vault(spark, later, mapping, store, "r2")
    both, refresh_one = threading.Barrier(2, timeout=60), refresh.refresh_mart

    def met(*args, **kw):
        both.wait()    # fails when the other mart has not begun in time
        return refresh_one(*args, **kw)

    monkeypatch.setattr(refresh, "refresh_mart", met)
    got = refresh_marts(spark, store, read_vault(store, mapping), sites, rates, ["mart_workload", "mart_norm_workload"])
    assert [got[name].count() for name in ("mart_workload", "mart_norm_workload")] == [1, 0]
