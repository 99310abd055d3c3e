"""What the marts said in the past, from the load times that the stored vault keeps.

Each version is valid from its load until the next one of its key. A question about many moments so becomes one join on keys
with a condition on times, instead of one mart for each moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratavault.operators.effectivity import without_superseded
from stratavault.operators.ordered import load_bucket, neighbour, neighbour_in_task, split_large_keys
from stratavault.plans.business import valid_journal, valid_work
from stratavault.plans.marts import with_site

NOW = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)   # later than any load


def validity(sat: DataFrame, key: str, hdiff: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Versions as periods: ``key, *columns, since, until``; ``until`` is NULL for the latest version.

    Of versions with one load time the one with the greatest hashdiff counts, as in the current state.
    """
    def one_per_load(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key, "loadts").agg(F.max(F.struct(hdiff, *columns)).alias("__v"))

    rows, large = split_large_keys(sat.select(key, "loadts", hdiff, *columns), key)
    # one shuffle by key serves both steps
    one = neighbour_in_task(one_per_load(rows.repartition(key)), key, "loadts", [], direction="next", prefix="next_")
    if large is not None:
        one = one.unionByName(neighbour(one_per_load(large), [key], "loadts", [], load_bucket("loadts"), direction="next", prefix="next_"))
    return one.select(key, *(F.col(f"__v.{c}").alias(c) for c in columns), F.col("loadts").alias("since"), F.col("next_loadts").alias("until"))


def known_at(moment: Column) -> Column:
    """Whether a version was the latest of those loaded before ``moment``."""
    return (F.col("since") < moment) & (F.col("until").isNull() | (F.col("until") >= moment))


def month_close_restatement(vault, sites: DataFrame) -> DataFrame:
    """Worked hours per month and site as the workload mart gave them at the month's close and as it gives them now.

    A month closes at 00:00 UTC on the first day of the next one. Each journal version is looked at on two moments at most:
    the close of the month it is dated in, and now.
    """
    at = F.col("moment")
    journals = validity(vault["sat_journal"].where(valid_journal()), "hk_journal", "hdiff_journal", ("doc_ts", "activity_name"))
    journals = journals.where("doc_ts is not null").withColumn("month", F.trunc("doc_ts", "month")).withColumn(
        "moment", F.explode(F.array(F.add_months("month", 1).cast("timestamp"), F.lit(NOW)))).where(known_at(at))
    rows = with_site(journals, sites).select("hk_journal", "month", "moment", "site_name")
    links = vault["link_journal_work"].select("hk_journal", "hk_work", F.col("loadts").alias("since"))
    rows = rows.join(links, "hk_journal").where(F.col("since") < at).drop("since", "hk_journal")
    works = validity(vault["sat_work"].where(valid_work()), "hk_work", "hdiff_work")
    rows = rows.join(works, "hk_work").where(known_at(at)).drop("since", "until")
    units = vault["hub_equipment"].where("bk_equipment <> '-1'").select("hk_equipment")
    periods = without_superseded(vault["esat_work_equipment"], "hk_link_work_equipment").join(units, "hk_equipment", "left_semi")
    periods = periods.select("hk_work", "hk_link_work_equipment", F.col("start_date").alias("since"), F.col("end_date").alias("until"))
    rows = rows.join(periods, "hk_work").where(known_at(at)).drop("since", "until")
    hours = validity(vault["sat_equipment"], "hk_link_work_equipment", "hdiff_equipment", ("hours",))
    rows = rows.join(hours, "hk_link_work_equipment").where(known_at(at))

    def total(now: bool) -> Column:
        return F.coalesce(F.sum(F.when((at == F.lit(NOW)) == now, F.col("hours"))), F.lit(0)).cast("decimal(30,6)")

    def works_counted(now: bool) -> Column:
        return F.count_distinct(F.when((at == F.lit(NOW)) == now, F.col("hk_work")))

    found = rows.groupBy("month", "site_name").agg(
        works_counted(False).alias("works_at_close"), works_counted(True).alias("works_now"),
        total(False).alias("hours_at_close"), total(True).alias("hours_now"))
    return found.withColumn("restated_hours", (F.col("hours_now") - F.col("hours_at_close")).cast("decimal(30,6)"))
