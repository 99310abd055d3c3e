"""Helpers to compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

TABLES = ("journal_feed", "work_feed", "equipment_feed", "norm_feed", "material_feed", "chainage_feed",
          "journal_time_feed", "supply_feed", "sites", "norm_rates")


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    return v


def normalised(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, max_report: int = 5):
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalised(spark_df.collect())
    want = normalised(expected)
    if got != want:
        from collections import Counter
        cg, cw = Counter(got), Counter(want)
        extra = list((cg - cw).elements())[:max_report]
        missing = list((cw - cg).elements())[:max_report]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nextra: {extra}\nmissing: {missing}")
