"""Staging and loading of a whole vault from a mapping, initially or incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratavault.functions.hashing import DEFAULT, HashConfig, business_key, hash_diff, hash_key
from stratavault.operators.blocks import load_msat
from stratavault.operators.effectivity import load_esat
from stratavault.operators.hubs import load_hub, load_link
from stratavault.operators.satellites import load_sat
from stratavault.plans.mapping import Mapping, TableSpec
from stratavault.sources.landing import loadable


def stage(feed: DataFrame, layout, config: HashConfig = DEFAULT) -> DataFrame:
    """Stage one landing feed: system columns, business keys, hash keys, hashdiffs and attributes.

    Rows without a load time are left out (they are quarantined by the landing check). Hashdiffs read the landing
    values before any cast, in mapping order. One narrow projection, so unused keys are pruned by Catalyst.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    bks = {bk: business_key(F.col(col), types[col], config) for _, parts in layout.keys for bk, col in parts}
    cols = [F.col("recsource"), F.col("loadts"), F.lit(config.collision_code).alias("hkcode")]
    cols += [key.alias(bk) for bk, key in bks.items()]
    cols += [hash_key([bks[bk] for bk, _ in parts], config).alias(hk) for hk, parts in layout.keys]
    for name, link_cols in layout.links:
        parts = [business_key(F.col(c), types[c], config) for c in link_cols]
        cols.append(hash_key(parts, config).alias(name))
    for name, attrs in layout.hdiffs:
        cols.append(hash_diff([(F.col(a), types[a]) for a in attrs], config).alias(name))
    cols += [(F.col(col).cast(to) if to else F.col(col)).alias(name) for name, col, to in layout.attrs]
    return loadable(feed).select(*cols)


def stage_all(feeds: dict[str, DataFrame], mapping: Mapping, config: HashConfig = DEFAULT) -> dict[str, DataFrame]:
    return {name: stage(feeds[name], mapping.stages[name], config) for name in mapping.stages if name in feeds}


def _with_hashes(df: DataFrame, spec: TableSpec, change) -> DataFrame:
    hashes = {spec.key, spec.hdiff, spec.drive, spec.depend, *spec.parents}
    return df.select(*(change(F.col(c)).alias(c) if c in hashes else F.col(c) for c in df.columns))


def load_table(spec: TableSpec, staged: dict[str, DataFrame], stored: DataFrame | None = None,
               config: HashConfig = DEFAULT) -> DataFrame:
    """Rows one loader appends to ``spec``'s table (all of them when ``stored`` is None or empty).

    Hashes are shuffled as 20 bytes, not as 40 hex digits, and ordered alike.
    """
    packed = {f: _with_hashes(staged[f], spec, F.unhex) for f in spec.feeds if f in staged}
    known = None if stored is None else _with_hashes(stored, spec, F.unhex)
    return _with_hashes(_table_rows(spec, packed, known, config), spec, lambda c: F.lower(F.hex(c)))


def _table_rows(spec: TableSpec, staged: dict[str, DataFrame], stored: DataFrame | None = None,
                config: HashConfig = DEFAULT, numbering: str = "spread") -> DataFrame:
    sources = [staged[f] for f in spec.feeds if f in staged]
    if not sources:
        raise ValueError(f"{spec.name}: none of its feeds {spec.feeds} is staged")
    if spec.kind == "hub":
        return load_hub(sources, spec.key, list(spec.bks), stored, config)
    if spec.kind == "link":
        return load_link(sources, spec.key, list(spec.parents), stored, config)
    if spec.kind == "sat":
        return load_sat(sources[0], spec.key, spec.hdiff, list(spec.attrs), stored)
    if spec.kind == "msat":
        return load_msat(sources[0], spec.key, spec.hdiff, list(spec.attrs), stored, numbering=numbering)
    return load_esat(sources[0], spec.key, spec.drive, spec.depend, stored).select(
        spec.key, spec.drive, spec.depend, "loadts", "start_date", "end_date")


def _order_only(df: DataFrame, name: str) -> Column:
    """A short stand-in for an attribute that nobody reads, which orders rows of one hashdiff as the attribute does.

    Such rows agree in all attributes but for spaces around texts and NULL written as the null token.
    """
    if not isinstance(df.schema[name].dataType, T.StringType):
        return F.lit(None).cast(df.schema[name].dataType)
    text, trimmed = F.col(name), F.trim(F.col(name))
    return (F.when(text.isNull(), "0").when(text < trimmed, F.concat(F.lit("1"), text)).when(text == trimmed, "2")
            .otherwise(F.concat(F.lit("3"), text)))


def sat_with(spec: TableSpec, staged: DataFrame, attrs: list[str], config: HashConfig = DEFAULT) -> DataFrame:
    """The initial load of a satellite with only the attributes ``attrs``, so that the others are not shuffled."""
    unread = [a for a in spec.attrs if a not in attrs]
    rows = staged.select(*(_order_only(staged, c).alias(c) if c in unread else F.col(c) for c in staged.columns))
    return _table_rows(spec, {spec.feeds[0]: rows}, None, config).drop(*unread)


class _LazyTables(dict):
    """Table name -> DataFrame, where a value may be a zero-argument builder run on first access."""

    def __getitem__(self, name):
        value = super().__getitem__(name)
        if callable(value):
            value = value()
            super().__setitem__(name, value)
        return value

    def copy(self):
        return _LazyTables({k: super(_LazyTables, self).__getitem__(k) for k in self.keys()})


class Vault:
    """Vault tables by name; each is a DataFrame computed from staged feeds on first use, or read from storage."""

    def __init__(self, tables, runs: dict[str, list[str]] | None = None, narrow=None):
        self.tables = _LazyTables(tables)
        self.runs = runs or {}    # stored tables: the load runs that these DataFrames hold
        self._narrow = narrow     # computed tables: builder of a satellite with some of its attributes

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def reading(self, name: str, attrs: list[str]) -> DataFrame:
        """A satellite for readers of the attributes ``attrs``; others may be missing."""
        return self._narrow(name, attrs) if self._narrow else self[name]

    @classmethod
    def from_staged(cls, staged: dict[str, DataFrame], mapping: Mapping, config: HashConfig = DEFAULT) -> "Vault":
        """The vault an initial load would write, as DataFrames planned on first access.

        Block rows are numbered with a per-block window here, which is dropped when a reader ignores ``sub_seq``.
        """
        def builder(spec):
            if spec.kind == "esat":    # its readers group by link, so packed hashes cost them no shuffle
                return lambda: load_table(spec, staged, None, config)
            return lambda: _table_rows(spec, staged, None, config, numbering="window")

        def narrow(name, attrs):
            spec = mapping.tables[name]
            return sat_with(spec, staged[spec.feeds[0]], attrs, config)
        return cls({spec.name: builder(spec) for spec in mapping.tables.values() if set(spec.feeds) & set(staged)}, narrow=narrow)

    @classmethod
    def from_feeds(cls, feeds: dict[str, DataFrame], mapping: Mapping, config: HashConfig = DEFAULT) -> "Vault":
        return cls.from_staged(stage_all(feeds, mapping, config), mapping, config)
