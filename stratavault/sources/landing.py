"""Declared schemas of the eight landing feeds and two lookups, and schema-enforcing readers.

A landing row is one delivered record: ``id`` grows in arrival order, ``loadts`` is the delivery time shared by all
rows of one document delivery. Nothing but ``id`` is unique; every column but ``id`` may be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _triple(name: str) -> str:
    # a nested reference delivered flat: id, code and display name
    return f"{name}_id string, {name}_code string, {name}_name string"


_SYSTEM = "id bigint, recsource string, loadts timestamp"
_DEC = "decimal(20,6)"

FEED_DDL: dict[str, str] = {
    "journal_feed": ", ".join([
        _SYSTEM, "message_id string, message_ts timestamp, is_posted boolean, journal_id string, is_deleted boolean",
        "doc_ts timestamp, doc_number string", _triple("territory"), _triple("department"), _triple("shift"),
        _triple("foreman"), "comment string", _triple("responsible"), _triple("form_version"), _triple("activity")]),
    "work_feed": ", ".join([
        _SYSTEM, f"journal_id string, work_id string, identifier string, unique_code string, volume {_DEC}",
        "note string, kv_number string, is_deleted boolean, operation_type string",
        _triple("structure"), _triple("work_type")]),
    "equipment_feed": ", ".join([
        _SYSTEM, f"work_id string, note string, unlisted_plate string, quantity int, hours {_DEC}",
        _triple("resource"), _triple("equipment"), "plate string, garage_number string", _triple("contractor")]),
    "norm_feed": ", ".join([
        _SYSTEM, f"work_id string, period timestamp, calculated_volume {_DEC}, norm_hours {_DEC}",
        f"actual_hours {_DEC}, is_hired boolean", _triple("key_resource"),
        "has_multiple_keys boolean, journal_id string, document_resource_id string",
        _triple("structure"), _triple("resource"), _triple("equipment")]),
    "material_feed": ", ".join([
        _SYSTEM, f"work_id string, line_number int, note string, material_volume {_DEC}, unit string",
        _triple("resource")]),
    "chainage_feed": ", ".join([
        _SYSTEM, f"work_id string, row_id string, station_from {_DEC}, station_to {_DEC}, offset_from {_DEC}",
        f"offset_to {_DEC}, volume {_DEC}", _triple("station_kind"), _triple("station_type"),
        _triple("station_group")]),
    "journal_time_feed": ", ".join([
        _SYSTEM, f"journal_id string, period timestamp, entry_id string, user_id string, user_name string, "
                 f"seconds {_DEC}"]),
    "supply_feed": ", ".join([
        _SYSTEM, f"site_name string, material_name string, supply_date date, unit string, actual_volume {_DEC}, "
                 f"daily_plan {_DEC}"]),
}

LOOKUP_DDL: dict[str, str] = {
    "sites": "site_id bigint, code string, name string, is_active boolean, alias string",
    "norm_rates": (f"operation_type string, resource_code string, rate_version int, productivity {_DEC}, "
                   f"resource_count {_DEC}, load {_DEC}, unit string, work_group string"),
}

FEEDS = tuple(FEED_DDL)


_SIMPLE = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType(),
           "timestamp": T.TimestampType(), "date": T.DateType()}


def _field(spec: str) -> T.StructField:
    name, type_name = spec.strip().split(" ", 1)
    if type_name.startswith("decimal("):
        precision, scale = type_name[len("decimal("):-1].split(",")
        return T.StructField(name, T.DecimalType(int(precision), int(scale)))
    return T.StructField(name, _SIMPLE[type_name])


def schema_of(name: str) -> T.StructType:
    """Declared schema of a landing feed or lookup (usable before any session exists)."""
    ddl = FEED_DDL.get(name) or LOOKUP_DDL.get(name)
    if ddl is None:
        raise KeyError(f"unknown landing table {name!r}")
    return T.StructType([_field(part) for part in ddl.split(", ")])


class SchemaMismatch(ValueError):
    """A landing file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               enforce: bool = True) -> DataFrame:
    """Read a landing feed or lookup with its declared schema.

    With ``enforce`` the file's own schema (metadata only) must match the declared one in names and types, so a
    changed upstream file fails the job instead of silently reading NULLs.
    """
    declared = schema_of(name)
    path = f"{location.rstrip('/')}/{name}.{fmt}" if not location.endswith(f".{fmt}") else location
    if enforce:
        found = spark.read.format(fmt).load(path).schema
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(f"{name}: declared {_shape(declared)} but file has {_shape(found)}")
    return spark.read.format(fmt).schema(declared).load(path)


def read_feeds(spark: SparkSession, location: str, feeds=FEEDS) -> dict[str, DataFrame]:
    return {name: read_table(spark, location, name) for name in feeds}


def read_lookups(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, location, name) for name in LOOKUP_DDL}


def loadable(feed: DataFrame) -> DataFrame:
    """Rows the vault can load: a load time is required."""
    return feed.where(F.col("loadts").isNotNull())


def quarantined(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per landing row that cannot be loaded: ``feed, id, reason`` (only reason: NULL load time)."""
    parts = [df.where(F.col("loadts").isNull())
             .select(F.lit(name).alias("feed"), F.col("id"), F.lit("null_loadts").alias("reason"))
             for name, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_rows(feeds: dict[str, DataFrame], id_bucket: int = 1_000_000) -> DataFrame:
    """Landing rows an incremental load skips: a smaller id already carried a strictly greater load time.

    Returns ``feed, id, loadts, high_mark`` where ``high_mark`` is the greatest load time among rows with a smaller
    id. The running maximum is computed per id range and bridged across ranges, so no feed is ordered in one task.
    """
    from functools import reduce

    from stratavault.operators.ordered import running_max_before

    parts = [df.where(F.col("loadts").isNotNull()).select(F.lit(name).alias("feed"), "id", "loadts")
             for name, df in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts)
    marked = running_max_before(rows, ["feed"], "id", "loadts", F.floor(F.col("id") / id_bucket), "high_mark")
    return marked.where(F.col("loadts") < F.col("high_mark")).select("feed", "id", "loadts", "high_mark")
