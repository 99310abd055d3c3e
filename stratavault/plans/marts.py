"""The four marts (journal, workload, norm against actual, downtime) and the measures they are built from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.functions.text import short_name
from stratavault.operators import current as cur
from stratavault.operators.measures import (first_by, idle_hours, join_null_safe, pct_gap, round_half_away,
                                            shared)
from stratavault.plans.business import (EQUIPMENT_CONTEXT, JOURNAL_CONTEXT, WORK_CONTEXT, active_equipment,
                                        active_works, current_valid_journals)

NORM_KEYS = ["hk_work", "equipment_id", "is_hired", "resource_name", "resource_code", "key_resource_id",
             "key_resource_name", "has_multiple_keys"]


@dataclass(frozen=True)
class DowntimeSettings:
    """Parameters of the downtime mart."""

    shift_hours: float = 10
    # equipment ids that stand for work crews (people), not machines
    excluded_units: tuple[str, ...] = ("-1", "75e64749-49da-11ef-a071-0bb9bda0b88e",
                                       "ef9fc693-c5ef-11ef-a071-0bb9bda0b88e")
    day_shift_prefix: str = "Дневная"    # "day"
    night_shift_prefix: str = "Ночная"   # "night"


# journal form version label -> norm rate version
RATE_VERSIONS = {"Версия 01.01.2022": 3, "Версия 01.10.2025": 4}


def active_sites(sites: DataFrame) -> DataFrame:
    """Active site rows by alias (one row per site and alias)."""
    return sites.where(F.col("is_active").eqNullSafe(True)).select(
        "site_id", F.col("code").alias("site_code"), F.col("name").alias("site_name"), "alias")


def with_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Inner join to every active site whose alias equals the activity name exactly (NULL never matches)."""
    s = active_sites(sites)
    return df.join(s, df["activity_name"] == s["alias"]).drop("alias")


# -- journal mart -------------------------------------------------------------------------------------------------

def mart_journal(vault, sites: DataFrame) -> DataFrame:
    """One row per valid journal and matching active site, with the shortened responsible name and the year."""
    j = current_valid_journals(vault["sat_journal"])
    j = with_site(j, sites)
    return j.select(
        "hk_journal", "form_version_name", "doc_ts", "territory_name",
        F.trim(F.col("territory_id")).alias("territory_id"), "department_name", "shift_name",
        F.year("doc_ts").cast("int").alias("year"), "activity_name",
        short_name(F.col("responsible_name")).alias("responsible_short"), "site_id", "site_name",
        F.col("loadts").alias("loaded_at"))


def site_lookup(vault, sites: DataFrame) -> DataFrame:
    """Each current journal activity with its matching active sites; unmatched activities get NULL sites."""
    acts = (current_valid_journals(vault["sat_journal"]).where(F.col("activity_name").isNotNull())
            .groupBy("activity_name").agg(F.count(F.lit(1)).alias("journals")))
    s = active_sites(sites)
    joined = acts.join(s, acts["activity_name"] == s["alias"], "left")
    return joined.select("activity_name", "site_id", "site_code", "site_name", "journals")


def responsible_short_name(vault) -> DataFrame:
    j = current_valid_journals(vault["sat_journal"])
    return j.select("hk_journal", "responsible_name", short_name(F.col("responsible_name")).alias("responsible_short"))


# -- workload mart ------------------------------------------------------------------------------------------------

def normed_type_flag(vault, works: DataFrame | None = None) -> DataFrame:
    """Per operation type of the active works: whether some work of that type has ever had norm rows."""
    works = works if works is not None else active_works(vault)
    typed = works.where(F.col("operation_type").isNotNull()).select("operation_type", "hk_work")
    normed = typed.join(vault["msat_norm"].select("hk_work").distinct(), "hk_work", "left_semi")
    flagged = normed.select("operation_type").distinct().withColumn("__yes", F.lit(True))
    return (typed.select("operation_type").distinct().join(flagged, "operation_type", "left")
            .select("operation_type", F.coalesce("__yes", F.lit(False)).alias("is_normed_type")))


def mart_workload(vault, sites: DataFrame, works: DataFrame | None = None,
                  flags: DataFrame | None = None, equipment: DataFrame | None = None) -> DataFrame:
    """Hours per work and equipment unit with journal, work and site context and the normed-type flag."""
    aw = works if works is not None else shared(active_works(vault))
    flags = flags if flags is not None else normed_type_flag(vault, aw)
    eq = equipment if equipment is not None else active_equipment(vault)
    eq = eq.where(F.col("bk_equipment") != "-1").withColumnRenamed("loadts", "__eq_ts")
    rows = with_site(aw.join(eq.drop("hk_link_work_equipment"), "hk_work"), sites)
    rows = rows.join(flags, "operation_type", "left")
    return rows.select(
        "hk_work", "hk_equipment", "bk_equipment", *JOURNAL_CONTEXT, *WORK_CONTEXT, *EQUIPMENT_CONTEXT,
        "site_name", F.coalesce(F.col("is_normed_type"), F.lit(False)).alias("is_normed_type"),
        F.greatest("loaded_at", "__eq_ts").alias("loaded_at"))


# -- norm against actual ------------------------------------------------------------------------------------------

def latest_norms(vault) -> DataFrame:
    """Hours of every row of each work's latest norm block."""
    return cur.latest_block(vault["msat_norm"], "hk_work").select(*NORM_KEYS, "norm_hours", "actual_hours", "loadts")


def norm_rows(vault, sites: DataFrame, rates: DataFrame, works: DataFrame | None = None,
              norms: DataFrame | None = None) -> DataFrame:
    """Steps 1-3 of the norm mart: grouped current norm rows of active works at active sites, with rates."""
    block = norms if norms is not None else latest_norms(vault)
    grouped = block.groupBy(*NORM_KEYS).agg(
        F.sum("norm_hours").alias("norm_hours"), F.sum("actual_hours").alias("actual_hours"),
        F.max("loadts").alias("__block_ts"))
    aw = works if works is not None else active_works(vault)
    rows = with_site(grouped.join(aw, "hk_work"), sites)
    version = F.lit(None).cast("int")
    for label, v in reversed(list(RATE_VERSIONS.items())):
        version = F.when(F.col("form_version_name") == label, F.lit(v)).otherwise(version)
    rows = rows.withColumn("rate_version", version)
    r = rates.select("operation_type", "resource_code", "rate_version", "productivity", "resource_count", "load", "unit",
                     "work_group")
    rows = rows.join(r, ["operation_type", "resource_code", "rate_version"], "left")
    return rows


def _key_row() -> F.Column:
    return F.col("key_resource_id").isNotNull() & (F.col("key_resource_id") == F.col("equipment_id"))


def _hours(value):
    """Sum of hours in the type the marts publish."""
    return F.sum(value).cast("decimal(30,6)")


def norm_measures(rows: DataFrame) -> DataFrame:
    """Per-work totals of the norm rows: deviation, key deviation, weight sum and the standard-resource flag."""
    key = _key_row()
    weight = F.when(key, F.col("productivity").cast("double") * F.col("actual_hours").cast("double"))
    totals = rows.withColumn("__w", weight).groupBy("hk_work").agg(
        _hours(F.col("norm_hours")).alias("total_norm"), _hours(F.col("actual_hours")).alias("total_actual"),
        _hours(F.when(key, F.col("norm_hours"))).alias("key_norm"),
        _hours(F.when(key, F.col("actual_hours"))).alias("key_actual"),
        F.sum("__w").alias("__wsum"),
        F.max(F.col("productivity").isNotNull() & (F.col("actual_hours") > 0)).alias("has_standard_resource"))
    return totals.select(
        "hk_work", "total_norm", "total_actual", pct_gap(F.col("total_actual"), F.col("total_norm")).alias(
            "deviation_pct"),
        "key_norm", "key_actual", pct_gap(F.col("key_actual"), F.col("key_norm")).alias("key_deviation_pct"),
        "__wsum", F.coalesce("has_standard_resource", F.lit(False)).alias("has_standard_resource"))


def with_allocation(rows: DataFrame, totals: DataFrame) -> DataFrame:
    weight = F.when(_key_row(), F.col("productivity").cast("double") * F.col("actual_hours").cast("double"))
    out = rows.join(totals, "hk_work", "left").withColumn("weight", weight)
    share = F.when(F.col("__wsum") != 0, F.col("volume").cast("double") * F.col("weight") / F.col("__wsum"))
    return out.withColumn("allocated_volume", round_half_away(share, 3))


def mart_norm_workload(vault, sites: DataFrame, rates: DataFrame, works: DataFrame | None = None,
                       norms: DataFrame | None = None) -> DataFrame:
    """Norm against actual labour per work and resource with rates, deviations and volume allocation."""
    rows = shared(norm_rows(vault, sites, rates, works, norms))
    out = with_allocation(rows, norm_measures(rows))
    return out.select(
        *NORM_KEYS, "norm_hours", "actual_hours", "hk_journal", *JOURNAL_CONTEXT, *WORK_CONTEXT, "site_name",
        "rate_version", "productivity", "resource_count", "load", "unit", "work_group", "deviation_pct",
        "key_deviation_pct", "allocated_volume", "has_standard_resource",
        F.greatest("loaded_at", "__block_ts").alias("loaded_at"))


def norm_deviation(vault, sites, rates) -> DataFrame:
    return norm_measures(norm_rows(vault, sites, rates)).select("hk_work", "total_norm", "total_actual",
                                                                "deviation_pct")


def key_resource_deviation(vault, sites, rates) -> DataFrame:
    return norm_measures(norm_rows(vault, sites, rates)).select("hk_work", "key_norm", "key_actual",
                                                                "key_deviation_pct")


def volume_allocation(vault, sites, rates) -> DataFrame:
    rows = shared(norm_rows(vault, sites, rates))
    return with_allocation(rows, norm_measures(rows)).select(*NORM_KEYS, "weight", "allocated_volume")


def standard_resource_flag(vault, sites, rates) -> DataFrame:
    return norm_measures(norm_rows(vault, sites, rates)).select("hk_work", "has_standard_resource")


# -- downtime -----------------------------------------------------------------------------------------------------

def unit_day_rows(vault, sites: DataFrame, settings: DowntimeSettings = DowntimeSettings(),
                  works: DataFrame | None = None, equipment: DataFrame | None = None) -> DataFrame:
    """Rows P: active equipment on active works at active sites, crews and the no-unit key left out, with day and
    shift."""
    aw = works if works is not None else active_works(vault, extra_work_cols=("unique_code",))
    eq = equipment if equipment is not None else active_equipment(vault)
    eq = eq.where(~F.col("bk_equipment").isin(*settings.excluded_units))
    rows = with_site(eq.withColumnRenamed("loadts", "__eq_ts").join(aw, "hk_work"), sites)
    shift = (F.when(F.col("shift_name").startswith(settings.day_shift_prefix), F.lit(1))
             .when(F.col("shift_name").startswith(settings.night_shift_prefix), F.lit(2)))
    return shared(rows.select(
        "site_id", "site_name", "resource_name", "resource_code", "bk_equipment", "hk_work", "hk_link_work_equipment",
        "unique_code", "hours", F.to_date("doc_ts").alias("day"), shift.cast("int").alias("shift"), "__eq_ts", "loaded_at"))


def unit_idle(rows: DataFrame, settings: DowntimeSettings = DowntimeSettings()) -> DataFrame:
    """Per unit, day and shift over all sites: worked hours and the idle part of the shift."""
    units = rows.groupBy("bk_equipment", "day", "shift").agg(F.sum("hours").alias("unit_hours"))
    return units.withColumn("idle_hours", idle_hours(F.col("unit_hours"), settings.shift_hours)
                            .cast("decimal(30,6)"))


def shift_idle_hours(vault, sites: DataFrame, settings: DowntimeSettings = DowntimeSettings()) -> DataFrame:
    rows = unit_day_rows(vault, sites, settings)
    per_site = rows.groupBy("site_id", "bk_equipment", "day", "shift").agg(F.sum("hours").alias("site_hours"))
    out = join_null_safe(per_site, unit_idle(rows, settings), ["bk_equipment", "day", "shift"])
    return out.select("site_id", "bk_equipment", "day", "shift", "site_hours", "unit_hours", "idle_hours")


def mart_downtime(vault, sites: DataFrame, settings: DowntimeSettings = DowntimeSettings(),
                  works: DataFrame | None = None, equipment: DataFrame | None = None,
                  norms: DataFrame | None = None) -> DataFrame:
    """Worked, idle and norm hours per site, resource, day and shift.

    A unit's idle time is charged in full to one row per site where it worked that shift (the first by the work's
    unique code, NULLs last, then work and link keys).
    """
    rows = unit_day_rows(vault, sites, settings, works, equipment)
    block = norms if norms is not None else latest_norms(vault)
    norms = block.groupBy("hk_work", "resource_code").agg(F.sum("norm_hours").alias("norm"))
    rows = rows.join(norms, ["hk_work", "resource_code"], "left")
    group = ["site_id", "site_name", "resource_name", "resource_code", "day", "shift"]
    unit_keys = ["site_id", "bk_equipment", "day", "shift"]
    charged = first_by(
        rows, unit_keys,
        [F.col("unique_code").isNull(), F.col("unique_code"), F.col("hk_work"), F.col("hk_link_work_equipment")],
        ["site_name", "resource_name", "resource_code"])
    charged = join_null_safe(charged, unit_idle(rows, settings).select("bk_equipment", "day", "shift", "idle_hours"),
                             ["bk_equipment", "day", "shift"])
    ts = F.greatest("__eq_ts", "loaded_at")
    contributions = rows.select(*group, F.col("hours").cast("decimal(30,6)").alias("hours"),
                                F.lit(0).cast("decimal(30,6)").alias("idle"),
                                F.col("norm").cast("decimal(30,6)").alias("norm"), ts.alias("ts"))
    contributions = contributions.unionByName(charged.select(
        *group, F.lit(None).cast("decimal(30,6)").alias("hours"), F.col("idle_hours").alias("idle"),
        F.lit(None).cast("decimal(30,6)").alias("norm"), F.lit(None).cast("timestamp").alias("ts")))
    out = contributions.groupBy(*group).agg(
        F.sum("hours").cast("decimal(30,6)").alias("worked_hours"),
        F.sum("idle").cast("decimal(30,6)").alias("idle_hours"),
        F.sum("norm").cast("decimal(30,6)").alias("norm_hours"), F.max("ts").alias("loaded_at"))
    return out.select(*group, "worked_hours", "idle_hours", "norm_hours", "loaded_at")


def unit_utilization_monthly(vault, sites: DataFrame, settings: DowntimeSettings = DowntimeSettings()) -> DataFrame:
    """Monthly worked and idle hours and shifts per unit across all sites."""
    rows = unit_day_rows(vault, sites, settings)
    month = F.trunc("day", "month")
    units = unit_idle(rows, settings).withColumn("month", month)
    per_unit = units.groupBy("bk_equipment", "month").agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("unit_hours").cast("decimal(30,6)").alias("worked_hours"),
        F.sum("idle_hours").cast("decimal(30,6)").alias("idle_hours"),
        F.count(F.when(F.col("unit_hours") > settings.shift_hours, 1)).alias("overtime_shifts"))
    site_count = (rows.select("bk_equipment", month.alias("month"), "site_id").distinct()
                  .groupBy("bk_equipment", "month").agg(F.count("site_id").alias("sites")))
    return join_null_safe(per_unit, site_count, ["bk_equipment", "month"], "left").select(
        "bk_equipment", "month", "shifts", "worked_hours", "idle_hours", "overtime_shifts",
        F.coalesce("sites", F.lit(0)).cast("long").alias("sites"))


MART_KEYS = {
    "mart_journal": ["hk_journal", "site_id"],
    "mart_workload": ["hk_work", "hk_equipment"],
    "mart_norm_workload": NORM_KEYS,
    "mart_downtime": ["site_id", "resource_name", "resource_code", "day", "shift"],
}


def build_marts(vault, sites: DataFrame, rates: DataFrame, names=tuple(MART_KEYS)) -> dict[str, DataFrame]:
    """The marts ``names`` over one vault.

    Active works, active equipment and the latest norms are written once where several of these marts read them.
    """
    def once(readers: set[str], view):
        return shared(view()) if len(readers & set(names)) > 1 else None

    works = once({"mart_workload", "mart_norm_workload", "mart_downtime"}, lambda: active_works(vault, extra_work_cols=("unique_code",)))
    equipment = once({"mart_workload", "mart_downtime"}, lambda: active_equipment(vault))
    norms = once({"mart_norm_workload", "mart_downtime"}, lambda: latest_norms(vault))
    builders = {
        "mart_journal": lambda: mart_journal(vault, sites),
        "mart_workload": lambda: mart_workload(vault, sites, works, equipment=equipment),
        "mart_norm_workload": lambda: mart_norm_workload(vault, sites, rates, works, norms),
        "mart_downtime": lambda: mart_downtime(vault, sites, works=works, equipment=equipment, norms=norms),
    }
    return {name: builders[name]() for name in names}
