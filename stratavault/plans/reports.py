"""Reports over current vault state: supply against plan, time on journals, chainage, materials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.operators import current as cur
from stratavault.plans.business import active_works
from stratavault.plans.marts import with_site


def supply_plan_fact(vault) -> DataFrame:
    """Current daily supply against plan per site, material and date (normalised business keys)."""
    current = cur.latest(vault["sat_supply"], "hk_link_supply", "hdiff_supply")
    link = vault["link_supply"].select("hk_link_supply", "hk_site", "hk_material", "hk_date")
    rows = (current.join(link, "hk_link_supply")
            .join(vault["hub_site"].select("hk_site", "bk_site"), "hk_site")
            .join(vault["hub_material"].select("hk_material", "bk_material"), "hk_material")
            .join(vault["hub_date"].select("hk_date", "bk_date"), "hk_date"))
    plan = F.col("daily_plan").cast("double")
    pct = F.when(plan != 0, F.col("actual_volume").cast("double") / plan * 100)
    return rows.select("bk_site", "bk_material", "bk_date", "unit", "actual_volume", "daily_plan",
                       pct.alias("fulfilment_pct"), F.col("loadts").alias("loaded_at"))


def journal_time_totals(vault) -> DataFrame:
    """Time each user spent on each journal, from the journal's latest block of time entries."""
    block = cur.latest_block(vault["msat_journal_time"], "hk_journal")
    totals = block.groupBy("hk_journal", "user_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("seconds").cast("decimal(30,6)").alias("total_seconds"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    hub = vault["hub_journal"].select("hk_journal", "bk_journal")
    return totals.join(hub, "hk_journal", "left").select(
        "hk_journal", "bk_journal", "user_id", "entries", "total_seconds", "first_period", "last_period")


def chainage_coverage(vault) -> DataFrame:
    """Road length and volume each work currently covers, from its latest block of chainage sections."""
    block = cur.latest_block(vault["msat_chainage"], "hk_work")
    length = F.when(F.col("station_from").isNotNull() & F.col("station_to").isNotNull(),
                    F.col("station_to") - F.col("station_from"))
    return block.groupBy("hk_work").agg(
        F.count(F.lit(1)).alias("sections"), F.countDistinct("row_id").alias("distinct_rows"),
        F.sum(length).cast("decimal(30,6)").alias("length_stations"),
        F.sum("volume").cast("decimal(30,6)").alias("total_volume"),
        F.min("station_from").alias("min_station"), F.max("station_to").alias("max_station"))


def material_consumption(vault, sites: DataFrame) -> DataFrame:
    """Monthly material use per site and material from current material lines of current valid works."""
    block = cur.latest_block(vault["msat_materials"], "hk_work").select(
        "hk_work", "resource_code", "unit", "material_volume")
    works = active_works(vault).select("hk_work", "activity_name", "doc_ts")
    rows = with_site(block.join(works, "hk_work"), sites).withColumn("month", F.trunc(F.to_date("doc_ts"), "month"))
    return rows.groupBy("site_id", "month", "resource_code", "unit").agg(
        F.max("site_name").alias("site_name"), F.count(F.lit(1)).alias("lines"),
        F.sum("material_volume").cast("decimal(30,6)").alias("total_volume"),
        F.countDistinct("hk_work").alias("works")).select(
        "site_id", "site_name", "month", "resource_code", "unit", "lines", "total_volume", "works")
