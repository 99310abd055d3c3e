"""A vault over a feed that the user declares in a mapping file: keys of two columns, renamed and cast attributes."""

import datetime as dt
from decimal import Decimal

import pytest

from stratavault.plans.mapping import Mapping, MappingEntry, MappingError
from stratavault.plans.queries import vault_from_csv_mapping
from stratavault.sources.tables import TableStore

SCHEMA = ("id long, recsource string, loadts timestamp, depot_code string, slip_number string, equipment_id string, issued_at timestamp, "
          "millilitres long, fuel_grade int, card_number long, issuer_name string")
T1, T2, T3 = (dt.datetime(2025, 3, d) for d in (1, 2, 3))
NOON, EVENING = dt.datetime(2025, 2, 28, 12), dt.datetime(2025, 2, 28, 20)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Made-up slips: one number at two depots, a time corrected within the day, an unchanged redelivery, no load time."""
    rows = [(1, "fuel", T1, "D1", "7", "U1", NOON, 5000, 92, 11, "a"), (2, "fuel", T1, "D2", "7", "U2", NOON, 100, None, None, "b"),
            (3, "fuel", T2, " d1 ", "7", "u1", EVENING, 5000, 92, 11, "c"), (4, "fuel", T3, "D1", "7", "U1", EVENING, 5000, 92, 11, "d"),
            (5, "fuel", None, "D3", "9", "U3", NOON, 1, 1, 1, "e"), (6, "fuel", T3, None, "7", None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/fuel_feed.parquet")
    return folder


def test_fuel_slips_load_by_their_mapping(spark, landing, tmp_path):
    got = vault_from_csv_mapping(spark, landing, location=str(tmp_path))
    rows = sorted((r.bk_depot, r.bk_slip, r.loadts, r.issue_date, r.volume_ml, r.grade, r.card) for r in got.collect()
                  if r.bk_depot != "-1")
    day = dt.date(2025, 2, 28)
    assert rows == [("d1", "7", T1, day, Decimal(5000), "92", "11"), ("d1", "7", T2, day, Decimal(5000), "92", "11"),
                    ("d2", "7", T1, day, Decimal(100), None, None)]
    store = TableStore(spark, str(tmp_path))
    counts = {t: store.read(t).count() for t in ("hub_fuel_slip", "hub_equipment", "link_slip_equipment", "sat_fuel_slip")}
    assert counts == {"hub_fuel_slip": 3, "hub_equipment": 3, "link_slip_equipment": 3, "sat_fuel_slip": 4}
    vault_from_csv_mapping(spark, landing, location=str(tmp_path))     # offered again: nothing new
    assert {t: store.read(t).count() for t in counts} == counts


def test_links_must_name_every_key_column_of_a_hub(spark, landing):
    schemas = {"fuel_feed": spark.read.parquet(f"{landing}/fuel_feed.parquet").schema}
    slip = [MappingEntry("hub_slip", "hub", "fuel_feed", c, "bk", None, f"bk_{c}") for c in ("depot_code", "slip_number")]
    unit = [MappingEntry("hub_unit", "hub", "fuel_feed", "equipment_id", "bk")]
    link = [MappingEntry("link_x", "link", "fuel_feed", "slip_number", "bk", "hub_slip"),
            MappingEntry("link_x", "link", "fuel_feed", "equipment_id", "bk", "hub_unit")]
    with pytest.raises(MappingError, match="key columns"):
        Mapping.from_entries([*slip, *unit, *link], schemas)
    with pytest.raises(MappingError, match="need targets"):
        Mapping.from_entries([MappingEntry("hub_slip", "hub", "fuel_feed", c, "bk") for c in ("depot_code", "slip_number")], schemas)
