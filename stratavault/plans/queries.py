"""Jobs over a folder of landing tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler calls. They read the landing feeds and lookups with their declared schemas,
stage them and run the vault, current-state, mart, report and check operators.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratavault.functions.hashing import business_key, hash_diff, hash_key
from stratavault.operators import current as cur
from stratavault.plans.mapping import read_mapping_csv
from stratavault.plans.vault import Vault, stage
from stratavault.plans.worksite import worksite_mapping
from stratavault.session import configure, new_work_dir
from stratavault.sources.landing import FEEDS, read_feeds, read_lookups, read_table
from stratavault.sources.tables import TableStore, new_run_id

MAPPING = worksite_mapping()


def _feeds(spark: SparkSession, data_dir: str, names=FEEDS) -> dict[str, DataFrame]:
    configure(spark)
    return read_feeds(spark, data_dir, names)


def _staged(spark: SparkSession, data_dir: str, names=FEEDS) -> dict[str, DataFrame]:
    return {n: stage(df, MAPPING.stages[n]) for n, df in _feeds(spark, data_dir, names).items()}


def _vault(spark: SparkSession, data_dir: str, names=FEEDS) -> Vault:
    return Vault.from_staged(_staged(spark, data_dir, names), MAPPING)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = MAPPING.tables[name]
    return _vault(spark, data_dir, spec.feeds)[name]


# -- staging and hashing ------------------------------------------------------------------------------------------

def _stage_query(feed: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return _staged(spark, data_dir, (feed,))[feed]
    run.__name__ = f"stage_{feed}"
    run.__doc__ = f"Stage {feed}: business keys, hash keys and hashdiffs added to each loadable landing row."
    return run


stage_journal = _stage_query("journal_feed")
stage_works = _stage_query("work_feed")
stage_equipment = _stage_query("equipment_feed")
stage_norm = _stage_query("norm_feed")
stage_materials = _stage_query("material_feed")
stage_chainage = _stage_query("chainage_feed")
stage_journal_time = _stage_query("journal_time_feed")
stage_supply = _stage_query("supply_feed")


def hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every journal id spelling of the journal and time-tracking feeds with its business key and hash key."""
    feeds = _feeds(spark, data_dir, ("journal_feed", "journal_time_feed"))
    raw = (feeds["journal_feed"].select(F.col("journal_id").alias("raw_id"))
           .unionByName(feeds["journal_time_feed"].select(F.col("journal_id").alias("raw_id"))).distinct())
    bk = business_key(F.col("raw_id"))
    return raw.select("raw_id", bk.alias("bk_journal"), hash_key([bk]).alias("hk_journal"))


def hash_diff_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashdiff of every equipment landing row, over its 14 attributes in hashdiff order."""
    feed = _feeds(spark, data_dir, ("equipment_feed",))["equipment_feed"]
    types = {f.name: f.dataType for f in feed.schema.fields}
    attrs = MAPPING.tables["sat_equipment"].attrs
    return feed.select("id", hash_diff([(F.col(a), types[a]) for a in attrs]).alias("hdiff"))


# -- vault loaders (initial load of one table) --------------------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, table: str, location: str | None) -> tuple[TableStore, str]:
    from stratavault.plans.runs import load_vault
    store, run_id = TableStore(spark, location or new_work_dir(spark, "vault")), new_run_id()
    load_vault(spark, _feeds(spark, data_dir, MAPPING.tables[table].feeds), MAPPING, store, run_id, tables=(table,))
    return store, run_id


def _load_query(table: str):
    def run(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
        store, run_id = _load(spark, data_dir, table, location)
        return store.read_run(table, run_id)
    run.__name__ = f"load_{table}"
    run.__doc__ = f"Load {table} into ``location`` (a fresh folder by default) and return the rows this run appended."
    return run


load_hub_journal = _load_query("hub_journal")
load_hub_work = _load_query("hub_work")
load_hub_equipment = _load_query("hub_equipment")
load_hub_site = _load_query("hub_site")
load_hub_material = _load_query("hub_material")
load_hub_date = _load_query("hub_date")
load_link_journal_work = _load_query("link_journal_work")
load_link_work_equipment = _load_query("link_work_equipment")
load_link_supply = _load_query("link_supply")
load_sat_journal = _load_query("sat_journal")
load_sat_work = _load_query("sat_work")
load_sat_equipment = _load_query("sat_equipment")
load_sat_supply = _load_query("sat_supply")
load_msat_chainage = _load_query("msat_chainage")
load_msat_materials = _load_query("msat_materials")
load_msat_norm = _load_query("msat_norm")
load_msat_journal_time = _load_query("msat_journal_time")
load_esat_journal_work = _load_query("esat_journal_work")
load_esat_work_equipment = _load_query("esat_work_equipment")


# -- current state ------------------------------------------------------------------------------------------------

def current_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored version of every work (deleted works included)."""
    return cur.latest(_table(spark, data_dir, "sat_work"), "hk_work", "hdiff_work")


def current_valid_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest posted, undeleted version of every journal."""
    from stratavault.plans.business import valid_journal
    return cur.latest(_table(spark, data_dir, "sat_journal"), "hk_journal", "hdiff_journal", valid_journal())


def current_norm_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of each work's latest norm block."""
    return cur.latest_block(_table(spark, data_dir, "msat_norm"), "hk_work")


def active_work_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-on-work links whose latest validity period is open."""
    esat = _table(spark, data_dir, "esat_work_equipment")
    return cur.active_links(esat, "hk_link_work_equipment").select(
        "hk_link_work_equipment", "hk_work", "hk_equipment", "start_date")


WORKS_AS_OF = dt.datetime(2025, 9, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def works_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = WORKS_AS_OF) -> DataFrame:
    """Each work's attributes as the vault knew them at ``moment``."""
    return cur.as_of(_table(spark, data_dir, "sat_work"), "hk_work", "hdiff_work", moment)


# -- business views -----------------------------------------------------------------------------------------------

_MART_FEEDS = ("journal_feed", "work_feed", "equipment_feed", "norm_feed")


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lk = read_lookups(spark, data_dir)
    return lk["sites"], lk["norm_rates"]


def active_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid works with their current valid journal: the shared base of the marts."""
    from stratavault.plans.business import active_works as build
    return build(_vault(spark, data_dir, ("journal_feed", "work_feed")))


def active_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attributes of each active unit-on-work link, with the unit's business key."""
    from stratavault.plans.business import active_equipment as build
    return build(_vault(spark, data_dir, ("equipment_feed",)))


CHANGED_SINCE = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def changed_works(spark: SparkSession, data_dir: str, since: dt.datetime = CHANGED_SINCE) -> DataFrame:
    """Works touched after ``since``, directly or through their journal, units or norm rows."""
    from stratavault.plans.business import changed_works as build
    return build(_vault(spark, data_dir, _MART_FEEDS), since)


# -- marts and measures -------------------------------------------------------------------------------------------

def _mart_query(name: str, feeds: tuple[str, ...], purpose: str):
    def run(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
        from stratavault.plans.runs import read_vault, store_marts
        configure(spark)
        store = TableStore(spark, location or new_work_dir(spark, "marts"))
        vault = read_vault(store, MAPPING)
        vault = vault if vault.runs else _vault(spark, data_dir, feeds)
        return store_marts(spark, store, (name,), vault, *_lookups(spark, data_dir))[name]
    run.__name__ = name
    run.__doc__ = f"""{purpose}

    The mart is written to the warehouse at ``location``, from the vault stored there, and its repeated keys beside it.
    Without a stored vault it is built from the landing tables, and without a location written to a fresh folder.
    """
    return run


mart_journal = _mart_query("mart_journal", ("journal_feed",), "Journal mart: one row per valid journal at an active site.")
mart_workload = _mart_query("mart_workload", _MART_FEEDS, "Workload mart: hours per work and unit with context and the normed-type flag.")
mart_norm_workload = _mart_query("mart_norm_workload", ("journal_feed", "work_feed", "norm_feed"),
                                 "Norm against actual labour per work and resource with rates and measures.")
mart_downtime = _mart_query("mart_downtime", _MART_FEEDS, "Worked, idle and norm hours per site, resource, day and shift.")


def _norm_measure(fn_name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        from stratavault.plans import marts
        sites, rates = _lookups(spark, data_dir)
        return getattr(marts, fn_name)(_vault(spark, data_dir, ("journal_feed", "work_feed", "norm_feed")),
                                       sites, rates)
    run.__name__ = fn_name
    run.__doc__ = f"{fn_name.replace('_', ' ').capitalize()} over the grouped current norm rows of active works."
    return run


norm_deviation = _norm_measure("norm_deviation")
key_resource_deviation = _norm_measure("key_resource_deviation")
volume_allocation = _norm_measure("volume_allocation")
standard_resource_flag = _norm_measure("standard_resource_flag")


def normed_type_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation types for which some active work has ever had norm rows."""
    from stratavault.plans import marts
    return marts.normed_type_flag(_vault(spark, data_dir, ("journal_feed", "work_feed", "norm_feed")))


def site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current journal activities matched to active sites by alias; unmatched activities reported."""
    from stratavault.plans import marts
    return marts.site_lookup(_vault(spark, data_dir, ("journal_feed",)), _lookups(spark, data_dir)[0])


def responsible_short_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current journal's responsible person as 'Last F. M.'."""
    from stratavault.plans import marts
    return marts.responsible_short_name(_vault(spark, data_dir, ("journal_feed",)))


def shift_idle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle part of a 10-hour shift per unit, day and shift, charged to every site the unit worked at."""
    from stratavault.plans import marts
    return marts.shift_idle_hours(_vault(spark, data_dir, ("journal_feed", "work_feed", "equipment_feed")),
                                  _lookups(spark, data_dir)[0])


def unit_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly worked and idle hours and shifts per unit across all sites."""
    from stratavault.plans import marts
    return marts.unit_utilization_monthly(
        _vault(spark, data_dir, ("journal_feed", "work_feed", "equipment_feed")), _lookups(spark, data_dir)[0])


# -- reports ------------------------------------------------------------------------------------------------------

def supply_plan_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily material supply against plan per site, material and date."""
    from stratavault.plans import reports
    return reports.supply_plan_fact(_vault(spark, data_dir, ("supply_feed",)))


def journal_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each user spent on each journal, from the journal's latest block of entries."""
    from stratavault.plans import reports
    return reports.journal_time_totals(_vault(spark, data_dir, ("journal_feed", "journal_time_feed")))


def chainage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road length and volume each work currently covers."""
    from stratavault.plans import reports
    return reports.chainage_coverage(_vault(spark, data_dir, ("chainage_feed",)))


def material_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly material use per site and material from current lines of current valid works."""
    from stratavault.plans import reports
    return reports.material_consumption(_vault(spark, data_dir, ("journal_feed", "work_feed", "material_feed")),
                                        _lookups(spark, data_dir)[0])


# -- checks -------------------------------------------------------------------------------------------------------


# -- landing checks -----------------------------------------------------------------------------------------------

def landing_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined landing rows (no load time), also written to a quarantine table; schemas are enforced."""
    from stratavault.session import new_work_dir
    from stratavault.sources.landing import quarantined
    from stratavault.sources.tables import TableStore, new_run_id
    bad = quarantined(_feeds(spark, data_dir))
    store = TableStore(spark, new_work_dir(spark, "landing"))
    run = new_run_id()
    store.append("quarantine", bad, run, sort_by=("feed", "id"))
    return store.read("quarantine")


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows an incremental load would skip, with the load time mark they fell under."""
    from stratavault.sources.landing import late_rows
    return late_rows(_feeds(spark, data_dir))


# -- writing jobs -------------------------------------------------------------------------------------------------

def vault_full_build(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Initial load of all nineteen vault tables into ``location`` (a fresh folder by default).

    Returns ``table_name, row_count`` (rows written). Rerunning on the written tables appends nothing.
    """
    from stratavault.plans.runs import load_vault
    from stratavault.plans.worksite import VAULT_TABLES
    from stratavault.session import new_work_dir
    from stratavault.sources.tables import TableStore
    store = TableStore(spark, location or new_work_dir(spark, "vault"))
    counts = load_vault(spark, _feeds(spark, data_dir), MAPPING, store)
    order = spark.createDataFrame([(t, i) for i, t in enumerate(VAULT_TABLES)], "table_name string, __o int")
    return (counts.join(order, "table_name").orderBy("__o")
            .select("table_name", F.col("appended").alias("row_count")))


def vault_from_mapping(spark: SparkSession, data_dir: str, mapping=None, kinds=("hub", "link"),
                       feeds=("work_feed", "equipment_feed"), location: str | None = None) -> DataFrame:
    """Load the tables a mapping declares, limited to some kinds and feeds.

    By default the hubs and links fed by the work and equipment feeds are loaded (the work hub from those two
    feeds only). A link is loaded only when all its parent hubs are loaded in the same run. Returns
    ``table_name, row_count`` with the distinct hash keys written per table.
    """
    from stratavault.plans.runs import load_vault
    from stratavault.session import new_work_dir
    from stratavault.sources.tables import TableStore
    from stratavault.plans.mapping import hub_hk
    mapping = mapping or MAPPING
    store = TableStore(spark, location or new_work_dir(spark, "vault"))
    chosen = mapping.tables_of(kinds, feeds)
    hubs = {hub_hk(s.name) for s in chosen if s.kind == "hub"}
    # a link loads only together with all of its parent hubs, so the run leaves no dangling keys
    names = [s.name for s in chosen if s.kind != "link" or set(s.parents) <= hubs]
    counts = load_vault(spark, _feeds(spark, data_dir, tuple(feeds)), mapping, store, kinds=kinds, feed_names=feeds,
                        tables=names)
    rows = []
    for r in counts.collect():
        key = mapping.tables[r["table_name"]].key
        rows.append((r["table_name"], store.read(r["table_name"]).select(key).distinct().count()))
    return spark.createDataFrame(rows, "table_name string, row_count long")


FUEL_MAPPING = str(Path(__file__).parent / "mappings" / "fuel_slips.csv")


def vault_from_csv_mapping(spark: SparkSession, data_dir: str, mapping_file: str = FUEL_MAPPING,
                           location: str | None = None) -> DataFrame:
    """Load the tables that a user's mapping file declares over feeds of their own; by default the fuel slips.

    Returns the fuel slips' history with the two business keys of each slip. A slip number counts only together with its
    depot. The hashdiff covers the delivered values, so a time corrected within the day is a new version.
    """
    from stratavault.plans.runs import load_vault
    configure(spark)
    feeds: dict[str, DataFrame] = {}

    def find_schema(feed: str):
        feeds[feed] = spark.read.parquet(f"{data_dir.rstrip('/')}/{feed}.parquet")
        return feeds[feed].schema

    mapping = read_mapping_csv(mapping_file, find_schema)
    store = TableStore(spark, location or new_work_dir(spark, "fuel-vault"))
    load_vault(spark, feeds, mapping, store)
    slips = store.read("hub_fuel_slip").select("hk_fuel_slip", "bk_depot", "bk_slip")
    return slips.join(store.read("sat_fuel_slip"), "hk_fuel_slip").select(
        "hk_fuel_slip", "bk_depot", "bk_slip", "loadts", "recsource", "hdiff_fuel_slip", "issue_date", "volume_ml", "grade", "card")


def mart_full_build(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build the vault, then the four marts from the stored vault; publish them and the freshness view."""
    from stratavault.plans.runs import build_and_publish_marts, load_vault, read_vault
    from stratavault.session import new_work_dir
    from stratavault.sources.tables import TableStore
    store = TableStore(spark, location or new_work_dir(spark, "warehouse"))
    load_vault(spark, _feeds(spark, data_dir), MAPPING, store)
    sites, rates = _lookups(spark, data_dir)
    report = build_and_publish_marts(spark, read_vault(store, MAPPING), sites, rates, store)
    return report.select("model_name", "row_count", "last_updated_at")


# -- additional views ---------------------------------------------------------------------------------------------

def effective_active_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active works counted only under journals whose journal-work period is still open.

    A work moved to another journal, or dropped from its journal's later deliveries, no longer appears under the
    old journal, so the work-keyed marts built on this view repeat far fewer keys.
    """
    from stratavault.plans.business import active_works as build
    return build(_vault(spark, data_dir, ("journal_feed", "work_feed")), effective_only=True)


def equipment_hours_anomalies(spark: SparkSession, data_dir: str, shift_hours: float = 10) -> DataFrame:
    """Current unit-on-work records whose hours cannot be a single shift's work: missing, negative or too long.

    One row per active link with a reason: ``missing_hours``, ``negative_hours`` or ``over_shift`` (more than
    ``shift_hours``), with the unit key and the hours as recorded.
    """
    from stratavault.plans.business import active_equipment as build
    eq = build(_vault(spark, data_dir, ("equipment_feed",)))
    reason = (F.when(F.col("hours").isNull(), F.lit("missing_hours"))
              .when(F.col("hours") < 0, F.lit("negative_hours"))
              .when(F.col("hours") > F.lit(shift_hours), F.lit("over_shift")))
    return (eq.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("hk_link_work_equipment", "hk_work", "bk_equipment", "resource_name", "hours", "reason",
                    "loadts"))


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attribute of which journal, work, unit-on-work or supply record changed when, from what to what."""
    from stratavault.plans import audits
    vault = _vault(spark, data_dir, ("journal_feed", "work_feed", "equipment_feed", "supply_feed"))
    return audits.attribute_change_log(vault, MAPPING, ("sat_journal", "sat_work", "sat_equipment", "sat_supply"))


def works_missing_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known work without a row in the workload mart, with the reason."""
    from stratavault.plans import audits
    return audits.works_missing_from_mart(_vault(spark, data_dir), _lookups(spark, data_dir)[0])


# -- scheduled runs and past states -------------------------------------------------------------------------------

QUARTERS = tuple(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for year, month in ((2025, 4), (2025, 7), (2025, 10), (2026, 1)))


def month_close_restatement(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """How worked hours per site and month changed after the month's close, from the stored vault at ``location``.

    Without a location the vault is loaded first.
    """
    from stratavault.plans.history import month_close_restatement as restated
    from stratavault.plans.runs import load_vault, read_vault
    store = TableStore(spark, location or new_work_dir(spark, "vault"))
    if location is None:
        feeds = _feeds(spark, data_dir, ("journal_feed", "work_feed", "equipment_feed"))
        load_vault(spark, feeds, MAPPING, store, feed_names=tuple(feeds))
    return restated(read_vault(store, MAPPING), _lookups(spark, data_dir)[0])
