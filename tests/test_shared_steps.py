"""Steps that several marts or joins read are derived and shuffled once."""

from stratavault.operators.current import latest_block
from stratavault.plans.refresh import changed_work_scope
from stratavault.plans.vault import Vault


def test_latest_block_keeps_the_partitioning_by_key(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", 1, "x"), (None, 1, "x")], "k string, loadts int, v string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        block = latest_block(rows.repartition("k"), "k")
        plan = block._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "loadts" in line]
        assert sorted(map(tuple, block.collect())) == [("a", 2, "y"), ("a", 2, "z"), ("b", 1, "x")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_changed_works_are_derived_once_for_all_marts(spark):
    names = ("sat_journal", "esat_journal_work", "sat_equipment", "sat_work", "msat_norm", "esat_work_equipment", "link_journal_work",
             "link_work_equipment")
    row = spark.createDataFrame([("j", "w", "l")], "hk_journal string, hk_work string, hk_link_work_equipment string")
    changes = Vault({name: row for name in names})
    works = changed_work_scope(changes, changes)
    assert changed_work_scope(changes, changes) is works
    assert works.inputFiles() and [r[0] for r in works.collect()] == ["w"]
