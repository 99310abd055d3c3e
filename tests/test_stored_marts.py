"""Mart jobs write their tables, build on a stored vault, and follow a changed schema."""

import pytest
from pyspark.sql import functions as F

from stratavault.plans import queries
from stratavault.plans.marts import MART_KEYS
from stratavault.plans.runs import follow_schema, read_vault, refresh_marts
from stratavault.session import new_work_dir
from stratavault.sources.tables import TableStore


@pytest.fixture(scope="module")
def store(spark, data_root):
    location = new_work_dir(spark, "stored-marts")
    queries.vault_full_build(spark, f"{data_root}/sf0.001", location)
    return TableStore(spark, location)


def test_a_mart_job_writes_the_mart_and_its_repeated_keys(spark, data_root, store):
    folder = f"{data_root}/sf0.001"
    written, landed = queries.mart_workload(spark, folder, store.root), queries.mart_workload(spark, folder)
    assert written.count() > 0 and written.exceptAll(landed).isEmpty() and landed.exceptAll(written).isEmpty()
    assert store.read_version("mart_workload").count() == written.count()
    keys = MART_KEYS["mart_workload"]
    assert store.read_version("mart_workload_repeated_keys").count() == written.groupBy(*keys).count().where("count > 1").count()


def test_a_mart_written_from_the_stored_vault_needs_no_rebuild(spark, data_root, store):
    folder = f"{data_root}/sf0.001"
    queries.mart_journal(spark, folder, store.root)
    before = store.version_folders("mart_journal")
    refresh_marts(spark, store, read_vault(store, queries.MAPPING), *queries._lookups(spark, folder), ("mart_journal",))
    assert store.version_folders("mart_journal") == before


def test_a_stored_mart_follows_a_new_schema(spark):
    store = TableStore(spark, new_work_dir(spark, "schema-test"))
    new = spark.createDataFrame([], "hk_journal string, year int, doc_ts timestamp").schema
    store.write_version("mart_journal", spark.sql("select date'2025-05-01' doc_ts, 'k' hk_journal, 'x' old_code"))
    follow_schema(store, "mart_journal", new)
    stored = store.read_version("mart_journal")
    assert [f.dataType for f in stored.schema] == [f.dataType for f in new] and stored.columns == new.names
    assert stored.select("hk_journal", "year", F.date_format("doc_ts", "yyyy-MM-dd HH:mm")).first() == ("k", None, "2025-05-01 00:00")
