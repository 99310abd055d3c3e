"""The construction-site vault: nine hubs and links and ten satellites over eight landing feeds.

A shift journal lists works; a work uses equipment units and materials, covers chainage sections and has norm
(standard) labour rows; users log time on journals; a supply portal reports daily material supply per site.
"""

from __future__ import annotations

from stratavault.plans.mapping import Mapping, MappingEntry
from stratavault.sources.landing import schema_of

VAULT_TABLES = (
    "hub_journal", "hub_work", "hub_equipment", "hub_site", "hub_material", "hub_date",
    "link_journal_work", "link_work_equipment", "link_supply",
    "sat_journal", "sat_work", "sat_equipment", "sat_supply",
    "msat_chainage", "msat_materials", "msat_norm", "msat_journal_time",
    "esat_journal_work", "esat_work_equipment",
)


def _columns(feed: str, first: str, exclude: tuple[str, ...] = ()) -> list[str]:
    # landing columns from `first` to the end, in table (hashdiff) order
    names = [f.name for f in schema_of(feed).fields]
    return [n for n in names[names.index(first):] if n not in exclude]


def worksite_entries() -> list[MappingEntry]:
    e: list[MappingEntry] = []

    def hub(table: str, **feeds: str) -> None:
        e.extend(MappingEntry(table, "hub", feed, col, "bk") for feed, col in feeds.items())

    def link(table: str, feed: str, *parents: tuple[str, str]) -> None:
        e.extend(MappingEntry(table, "link", feed, col, "bk", hub_name) for col, hub_name in parents)

    def sat(table: str, feed: str, parent: str, attrs: list[str]) -> None:
        kind = table.split("_", 1)[0]
        e.extend(MappingEntry(table, kind, feed, a, "attr", parent) for a in attrs)

    def esat(table: str, feed: str, link_name: str, drive: tuple[str, str], depend: tuple[str, str]) -> None:
        e.append(MappingEntry(table, "esat", feed, drive[0], "bk", link_name))
        e.append(MappingEntry(table, "esat", feed, drive[0], "drive", drive[1]))
        e.append(MappingEntry(table, "esat", feed, depend[0], "depend", depend[1]))

    hub("hub_journal", journal_feed="journal_id", journal_time_feed="journal_id")
    hub("hub_work", work_feed="work_id", equipment_feed="work_id", norm_feed="work_id", material_feed="work_id",
        chainage_feed="work_id")
    hub("hub_equipment", equipment_feed="equipment_id")
    hub("hub_site", supply_feed="site_name")
    hub("hub_material", supply_feed="material_name")
    hub("hub_date", supply_feed="supply_date")
    link("link_journal_work", "work_feed", ("journal_id", "hub_journal"), ("work_id", "hub_work"))
    link("link_work_equipment", "equipment_feed", ("work_id", "hub_work"), ("equipment_id", "hub_equipment"))
    link("link_supply", "supply_feed", ("site_name", "hub_site"), ("material_name", "hub_material"),
         ("supply_date", "hub_date"))
    sat("sat_journal", "journal_feed", "hub_journal", _columns("journal_feed", "is_posted"))
    sat("sat_work", "work_feed", "hub_work", _columns("work_feed", "identifier"))
    sat("sat_equipment", "equipment_feed", "link_work_equipment",
        _columns("equipment_feed", "note", exclude=("equipment_id",)))
    sat("sat_supply", "supply_feed", "link_supply", _columns("supply_feed", "unit"))
    sat("msat_chainage", "chainage_feed", "hub_work", _columns("chainage_feed", "row_id"))
    sat("msat_materials", "material_feed", "hub_work", _columns("material_feed", "line_number"))
    sat("msat_norm", "norm_feed", "hub_work", _columns("norm_feed", "period"))
    sat("msat_journal_time", "journal_time_feed", "hub_journal", _columns("journal_time_feed", "period"))
    esat("esat_journal_work", "work_feed", "link_journal_work", ("journal_id", "hub_journal"),
         ("work_id", "hub_work"))
    esat("esat_work_equipment", "equipment_feed", "link_work_equipment", ("work_id", "hub_work"),
         ("equipment_id", "hub_equipment"))
    return e


def worksite_mapping() -> Mapping:
    return Mapping.from_entries(worksite_entries())
