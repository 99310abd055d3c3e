"""Hand-traced measure cases: name shortening, deviations, allocation, idle time, checks and merges."""

import decimal

import pytest
from pyspark.sql import functions as F

from stratavault.functions.text import short_name
from stratavault.plans.marts import norm_measures, with_allocation

D = decimal.Decimal


@pytest.mark.parametrize("name, short", [
    ("Smith Alex Lee", "Smith A. L."), ("Smith Alex", None), ("Smith Alex Lee ", "Smith A. L."),
    ("Smith  Alex Lee", "Smith . A."), (None, None), ("Иванов Иван Иванович", "Иванов И. И."),
])
def test_short_name(spark, name, short):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(short_name(F.col("n"))).first()[0] == short


def norm_rows(spark, data):
    schema = ("hk_work string, equipment_id string, key_resource_id string, norm_hours decimal(30,6), "
              "actual_hours decimal(30,6), productivity decimal(20,6), volume decimal(20,6)")
    return spark.createDataFrame(data, schema)


def test_deviation_and_allocation(spark):
    rows = norm_rows(spark, [("w", "e1", "e1", D(4), D(5), D(2), D(100)), ("w", "e2", "e2", D(4), D(5), D(4), D(100)),
                             ("w", "e3", "e1", D(12), D(5), None, D(100))])
    totals = norm_measures(rows).first()
    assert totals.deviation_pct == pytest.approx(25) and totals.key_deviation_pct == pytest.approx(25)
    assert totals.has_standard_resource is True
    alloc = sorted(r.allocated_volume or -1 for r in with_allocation(rows, norm_measures(rows)).collect())
    assert alloc == [-1, 33.333, 66.667]


def test_degenerate_deviation(spark):
    rows = norm_rows(spark, [("w", "e1", "e2", D(0), D(5), None, D(100))])
    t = norm_measures(rows).first()
    assert t.deviation_pct is None and t.key_deviation_pct is None and t.has_standard_resource is False
    assert with_allocation(rows, norm_measures(rows)).first().allocated_volume is None


def test_validity_filtered_before_or_after_ranking(spark):
    import datetime as dt
    from stratavault.plans.business import current_valid_journals
    sat = spark.createDataFrame([("j", dt.datetime(2025, 1, 1), "h1", True, False),
                                 ("j", dt.datetime(2025, 1, 2), "h2", True, True)],
                                "hk_journal string, loadts timestamp, hdiff_journal string, is_posted boolean, "
                                "is_deleted boolean")
    assert current_valid_journals(sat).first().hdiff_journal == "h1"
    assert current_valid_journals(sat, filter_after=True).count() == 0


def test_unit_idle_edges(spark):
    import datetime as dt
    from stratavault.plans.marts import unit_idle
    day = dt.date(2025, 5, 1)
    rows = spark.createDataFrame([("u1", day, 1, D(3)), ("u1", day, 1, D(4)), ("u2", day, 1, D(12)),
                                  ("u3", day, None, None), ("u3", day, None, None)],
                                 "bk_equipment string, day date, shift int, hours decimal(20,6)")
    got = {(r.bk_equipment, r.shift): (r.unit_hours, r.idle_hours) for r in unit_idle(rows).collect()}
    assert got == {("u1", 1): (D(7), D(3)), ("u2", 1): (D(12), D(0)), ("u3", None): (None, D(0))}


def test_shared_rows_are_stored_by_column(spark):
    from stratavault.operators.measures import shared
    made = shared(spark.createDataFrame([("a", 1), (None, 2)], "name string, n int"))
    assert all(f.endswith(".parquet") for f in made.inputFiles()) and made.inputFiles()
    assert sorted(r["n"] for r in made.where("name is null or name = 'a'").collect()) == [1, 2]
    assert made.select("n")._jdf.queryExecution().executedPlan().toString().count("name") == 0
