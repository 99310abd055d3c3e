"""Plan shape of the main jobs: everything stays in JVM expressions and no join multiplies rows blindly."""

import pytest

from stratavault.plans import queries
from stratavault.plans.marts import build_marts
from stratavault.plans.vault import load_table

JOBS = ["stage_equipment", "load_hub_work", "load_sat_work", "load_msat_norm", "load_esat_work_equipment",
        "active_works", "active_equipment", "mart_journal", "mart_workload", "mart_norm_workload", "mart_downtime",
        "late_row_report", "changed_works"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    if name.startswith("load_"):   # loads and marts write their table, so the plan is that of the rows written
        spec = queries.MAPPING.tables[name.removeprefix("load_")]
        df = load_table(spec, queries._staged(spark, data_dir, spec.feeds))
    elif name.startswith("mart_"):
        df = build_marts(queries._vault(spark, data_dir), *queries._lookups(spark, data_dir), (name,))[name]
    else:
        df = getattr(queries, name)(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"
