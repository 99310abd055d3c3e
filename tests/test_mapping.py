"""Mapping validation and the concrete vault's stage layouts."""

import pytest

from stratavault.plans.mapping import Mapping, MappingEntry, MappingError
from stratavault.plans.worksite import VAULT_TABLES, worksite_entries, worksite_mapping


def test_worksite_mapping_declares_all_tables():
    m = worksite_mapping()
    assert set(m.tables) == set(VAULT_TABLES)
    assert m.tables["link_supply"].parents == ("hk_date", "hk_material", "hk_site")
    assert m.tables["hub_work"].feeds == ("work_feed", "equipment_feed", "norm_feed", "material_feed", "chainage_feed")
    assert len(m.tables["sat_journal"].attrs) == 27  # is_posted through activity_name


@pytest.mark.parametrize("bad", [
    MappingEntry("hub_x", "cube", "work_feed", "work_id", "bk"),
    MappingEntry("hub_x", "hub", "work_feed", "no_such_column", "bk"),
    MappingEntry("sat_x", "sat", "work_feed", "volume", "attr", "hub_missing"),
    MappingEntry("sat_work", "sat", "work_feed", "volume", "bk", "hub_work"),
])
def test_invalid_entries_are_rejected(bad):
    entries = [e for e in worksite_entries() if e.table != bad.table] + [bad]
    with pytest.raises(MappingError):
        Mapping.from_entries(entries)


def test_conflicting_stage_columns_are_rejected():
    entries = worksite_entries() + [MappingEntry("hub_other", "hub", "work_feed", "journal_id", "bk"),
                                    MappingEntry("link_x", "link", "work_feed", "work_id", "bk", "hub_journal"),
                                    MappingEntry("link_x", "link", "work_feed", "work_id", "bk", "hub_work")]
    with pytest.raises(MappingError):
        Mapping.from_entries(entries)
