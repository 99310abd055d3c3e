"""Audits of the warehouse: what changed when, which works a mart lacks and why, and what new lookups did to the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.functions.hashing import DEFAULT, HashConfig, attribute_text
from stratavault.operators.ordered import load_bucket, neighbour, neighbour_in_task, split_large_keys
from stratavault.plans.business import active_equipment, current_valid_journals, current_valid_works
from stratavault.plans.mapping import Mapping
from stratavault.plans.marts import active_sites


def attribute_changes(sat: DataFrame, name: str, key: str, hdiff: str, attrs: tuple[str, ...],
                      config: HashConfig = DEFAULT) -> DataFrame:
    """One row per attribute that a satellite row changed against the row before it (by load time, then hashdiff)."""
    types = {f.name: f.dataType for f in sat.schema.fields}
    rows = sat.select(F.col(key).alias("hk"), "loadts", F.col(hdiff).alias("hdiff"), F.struct("loadts", hdiff).alias("version"),
                      F.array(*(attribute_text(F.col(a), types[a], config) for a in attrs)).alias("texts"))
    rows, large = split_large_keys(rows, "hk")
    rows = neighbour_in_task(rows, "hk", "version", ["texts"])
    if large is not None:
        rows = rows.unionByName(neighbour(large, ["hk"], "version", ["texts"], load_bucket("loadts", "hour")))
    rows = rows.where(F.col("prev_texts").isNotNull())
    changes = F.arrays_zip(F.array(*map(F.lit, attrs)).alias("attribute"), F.col("prev_texts").alias("old_value"),
                           F.col("texts").alias("new_value"))
    return (rows.select(F.lit(name).alias("satellite"), "hk", "loadts", "hdiff", F.inline(changes).alias(
        "attribute", "old_value", "new_value")).where("old_value <> new_value"))


def attribute_change_log(vault, mapping: Mapping, satellites: tuple[str, ...]) -> DataFrame:
    """The attribute changes of several satellites in one log."""
    specs = [mapping.tables[name] for name in satellites]
    return reduce(DataFrame.unionByName, [attribute_changes(vault[s.name], s.name, s.key, s.hdiff, s.attrs) for s in specs])


def works_missing_from_mart(vault, sites: DataFrame) -> DataFrame:
    """Every known work without a row in the workload mart, with the first condition of the mart that it fails."""
    aliases = active_sites(sites).select(F.col("alias").alias("activity_name"), F.lit(True).alias("at_site")).distinct()
    journals = (current_valid_journals(vault["sat_journal"]).select("hk_journal", "activity_name", F.lit(True).alias("valid"))
                .join(aliases, "activity_name", "left"))
    linked = (vault["link_journal_work"].select("hk_work", "hk_journal").join(journals, "hk_journal", "left")
              .groupBy("hk_work").agg(F.lit(True).alias("linked"), F.max("valid").alias("valid"), F.max("at_site").alias("at_site")))
    valid_works = current_valid_works(vault["sat_work"]).select("hk_work", F.lit(True).alias("valid_work"))
    units = active_equipment(vault).where("bk_equipment <> '-1'").select("hk_work", F.lit(True).alias("unit")).distinct()
    works = (vault["hub_work"].select("hk_work", "bk_work").join(linked, "hk_work", "left")
             .join(valid_works, "hk_work", "left").join(units, "hk_work", "left"))
    reason = (F.when(F.col("linked").isNull(), "no_journal").when(F.col("valid_work").isNull(), "invalid_work")
              .when(F.col("valid").isNull(), "invalid_journal").when(F.col("at_site").isNull(), "no_site")
              .when(F.col("unit").isNull(), "no_unit"))
    return works.select("hk_work", "bk_work", reason.alias("reason")).where("reason IS NOT NULL")


def marts_by_site(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per mart and site name: rows before and after a refresh, newest load time and total productivity afterwards."""
    def side(mart, name, new):
        rate = F.col("productivity") if "productivity" in mart.columns else F.lit(None)
        return mart.select(F.lit(name).alias("model_name"), "site_name", F.lit(new).alias("new"), "loaded_at",
                           rate.cast("decimal(20,6)").alias("productivity"))
    rows = reduce(DataFrame.unionByName, [side(m, n, new) for new, marts in enumerate((before, after)) for n, m in marts.items()])
    return rows.groupBy("model_name", "site_name").agg(
        F.count_if(F.col("new") == 0).alias("rows_before"), F.count_if(F.col("new") == 1).alias("rows_after"),
        F.max(F.when(F.col("new") == 1, F.col("loaded_at"))).alias("last_updated_at"),
        F.sum(F.when(F.col("new") == 1, F.col("productivity"))).cast("decimal(30,6)").alias("productivity_total"))
