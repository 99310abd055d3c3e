"""Audits checked against plain loops over the stored rows and against the mart itself."""

from itertools import groupby

from stratavault.functions.hashing import attribute_text
from stratavault.plans import queries


def test_change_log_equals_a_loop_over_each_history(spark, data_root):
    folder = f"{data_root}/odd"
    spec = queries.MAPPING.tables["sat_work"]
    sat = queries.load_sat_work(spark, folder)
    types = {f.name: f.dataType for f in sat.schema.fields}
    rows = sorted(map(tuple, sat.select("hk_work", "loadts", "hdiff_work",
                                        *(attribute_text(sat[a], types[a]).alias(a) for a in spec.attrs)).collect()))
    want = []
    for _, history in groupby(rows, key=lambda r: r[0]):
        history = list(history)
        for old, new in zip(history, history[1:]):
            want += [(*new[:3], a, x, y) for a, x, y in zip(spec.attrs, old[3:], new[3:]) if x != y]
    got = queries.attribute_change_log(spark, folder).where("satellite = 'sat_work'").drop("satellite")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_missing_works_and_mart_works_are_all_works(spark, data_root):
    folder = f"{data_root}/sf0.001"
    missing = [r.hk_work for r in queries.works_missing_from_mart(spark, folder).collect()]
    present = [r.hk_work for r in queries.mart_workload(spark, folder).select("hk_work").distinct().collect()]
    assert missing and sorted(missing + present) == sorted(r.hk_work for r in queries.load_hub_work(spark, folder).collect())
