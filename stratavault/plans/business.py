"""Business views shared by the marts: valid versions, active works, active equipment, changed works."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratavault.operators import current as cur

JOURNAL_CONTEXT = ["form_version_name", "doc_ts", "territory_name", "department_name", "shift_name",
                   "responsible_name", "activity_name"]
WORK_CONTEXT = ["identifier", "kv_number", "operation_type", "structure_name", "work_type_name", "volume"]
EQUIPMENT_CONTEXT = ["unlisted_plate", "quantity", "hours", "resource_name", "equipment_name", "contractor_name"]


def valid_journal() -> Column:
    """A journal version counts when posted and not deleted; NULL flags fail."""
    return F.col("is_posted").eqNullSafe(True) & F.col("is_deleted").eqNullSafe(False)


def valid_work() -> Column:
    """A work version counts when not deleted; a NULL flag fails."""
    return F.col("is_deleted").eqNullSafe(False)


def _current_valid(sat: DataFrame, key: str, hdiff: str, valid: Column, filter_after: bool) -> DataFrame:
    if filter_after:
        # the latest version must itself be valid: deleting or unposting hides the record
        return cur.latest(sat, key, hdiff).where(valid)
    # the latest valid version: a later invalid version brings back the last valid one
    return cur.latest(sat, key, hdiff, valid)


def current_valid_journals(sat_journal: DataFrame, filter_after: bool = False) -> DataFrame:
    return _current_valid(sat_journal, "hk_journal", "hdiff_journal", valid_journal(), filter_after)


def current_valid_works(sat_work: DataFrame, filter_after: bool = False) -> DataFrame:
    return _current_valid(sat_work, "hk_work", "hdiff_work", valid_work(), filter_after)


def active_works(vault, extra_work_cols: tuple[str, ...] = (), filter_after: bool = False,
                 effective_only: bool = False) -> DataFrame:
    """Current valid works with their current valid journal, one row per journal-work link.

    By default the journal-work effectivity periods are not consulted, so a work moved between journals appears
    under both; with ``effective_only`` only links whose latest period is open count. ``loaded_at`` is the greater
    of the two versions' load times.
    """
    journals = current_valid_journals(vault.reading("sat_journal", [*JOURNAL_CONTEXT, "is_posted", "is_deleted"]), filter_after).select(
        "hk_journal", F.col("loadts").alias("__jts"), *JOURNAL_CONTEXT)
    works = current_valid_works(vault.reading("sat_work", [*WORK_CONTEXT, *extra_work_cols, "is_deleted"]), filter_after).select(
        "hk_work", F.col("loadts").alias("__wts"), *WORK_CONTEXT, *extra_work_cols)
    links = vault["link_journal_work"]
    if effective_only:
        open_links = cur.active_links(vault["esat_journal_work"], "hk_link_journal_work")
        links = links.join(open_links.select("hk_link_journal_work"), "hk_link_journal_work", "left_semi")
    links = links.select("hk_journal", "hk_work")
    joined = links.join(journals, "hk_journal").join(works, "hk_work")
    return joined.select("hk_journal", "hk_work", *JOURNAL_CONTEXT, *WORK_CONTEXT, *extra_work_cols,
                         F.greatest("__jts", "__wts").alias("loaded_at"))


def active_equipment(vault) -> DataFrame:
    """Current attributes of each active unit-on-work link with the unit's business key ('-1' kept)."""
    active = cur.active_links(vault["esat_work_equipment"], "hk_link_work_equipment").select(
        "hk_link_work_equipment", "hk_work", "hk_equipment")
    attrs = [*EQUIPMENT_CONTEXT, "resource_code"]
    current = cur.latest(vault.reading("sat_equipment", attrs), "hk_link_work_equipment", "hdiff_equipment").select(
        "hk_link_work_equipment", *attrs, "loadts")
    units = vault["hub_equipment"].select("hk_equipment", "bk_equipment")
    joined = active.join(current, "hk_link_work_equipment").join(units, "hk_equipment")
    return joined.select("hk_link_work_equipment", "hk_work", "hk_equipment", "bk_equipment", "unlisted_plate",
                         "quantity", "hours", "resource_name", "resource_code", "equipment_name",
                         "contractor_name", "loadts")


def changed_works(vault, since) -> DataFrame:
    """Works touched after ``since``: directly, or through their journal, units or norm rows."""
    w = F.lit(since).cast("timestamp")
    after = F.col("loadts") > w
    period_after = after | (F.col("end_date") > w)
    links_jw = vault["link_journal_work"].select("hk_journal", "hk_work")
    links_we = vault["link_work_equipment"].select("hk_link_work_equipment", "hk_work")
    parts = [
        vault["sat_work"].where(after).select("hk_work"),
        vault["msat_norm"].where(after).select("hk_work"),
        vault["sat_equipment"].where(after).select("hk_link_work_equipment").join(links_we, "hk_link_work_equipment")
        .select("hk_work"),
        vault["esat_work_equipment"].where(period_after).select("hk_work"),
        vault["sat_journal"].where(after).select("hk_journal").join(links_jw, "hk_journal").select("hk_work"),
        vault["esat_journal_work"].where(period_after).select("hk_journal").join(links_jw, "hk_journal")
        .select("hk_work"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
