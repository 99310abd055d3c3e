"""Declarative column mapping: which landing columns feed which vault table, in which role.

One entry per (target table, landing column). Roles: ``bk`` (business key), ``attr`` (satellite attribute, in
hashdiff order), ``drive`` and ``depend`` (effectivity satellites). ``parent`` names the hub of a link's or an
effectivity satellite's key column, and the hub or link a satellite hangs off. Column names in the vault follow
the table names: hub ``hub_x`` gives ``bk_x``/``hk_x``, link ``link_y`` gives ``hk_link_y``, satellite ``sat_z``
(or ``msat_z``) gives ``hdiff_z``.

A hub may have a key of several columns, hashed in the order of its entries; links to it name these columns again in that
order. ``target`` gives a key or attribute another name in the vault, and ``type`` casts an attribute. Hashdiffs always read
the values as delivered.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import types as T

from stratavault.sources.landing import FEED_DDL, schema_of

KINDS = ("hub", "link", "sat", "msat", "esat")
ROLES = ("bk", "attr", "drive", "depend")
_TYPES = (T.StringType, T.BooleanType, T.IntegerType, T.LongType, T.DecimalType, T.TimestampType, T.DateType,
          T.DoubleType)


class MappingError(ValueError):
    """The mapping is inconsistent or refers to unknown feeds, columns, kinds or parents."""


@dataclass(frozen=True)
class MappingEntry:
    table: str
    kind: str
    feed: str
    column: str
    role: str
    parent: str | None = None
    target: str | None = None
    type: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    kind: str
    feeds: tuple[str, ...]
    key: str                                   # hash key column of the table (or of its parent for sats)
    bks: tuple[str, ...] = ()                  # hubs: business key columns
    parents: tuple[str, ...] = ()              # links: parent hash key columns, in name order
    hdiff: str | None = None                   # sat, msat
    attrs: tuple[str, ...] = ()                # sat, msat
    drive: str | None = None                   # esat
    depend: str | None = None                  # esat


@dataclass(frozen=True)
class FeedStage:
    """Stage layout of one feed: key expressions and hashdiffs it must carry."""

    feed: str
    keys: tuple[tuple[str, tuple[tuple[str, str], ...]], ...]   # (hash key column, ((business key column, landing column), ...))
    links: tuple[tuple[str, tuple[str, ...]], ...]   # (link hash key column, landing columns in mapping order)
    hdiffs: tuple[tuple[str, tuple[str, ...]], ...]  # (hashdiff column, landing columns in order)
    attrs: tuple[tuple[str, str, str | None], ...]   # (attribute, landing column, type to cast to)


def entity(table: str) -> str:
    return table.split("_", 1)[1]


def hub_hk(hub: str) -> str:
    return f"hk_{entity(hub)}"


def link_hk(link: str) -> str:
    return f"hk_{link}"


@dataclass
class Mapping:
    """A validated mapping: table specs in load order and one stage layout per feed."""

    entries: tuple[MappingEntry, ...]
    tables: dict[str, TableSpec] = field(default_factory=dict)
    stages: dict[str, FeedStage] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)

    @classmethod
    def from_entries(cls, entries, schemas: dict[str, T.StructType] | None = None) -> "Mapping":
        """Validate and compile a mapping; ``schemas`` declares feeds beyond the built-in ones."""
        m = cls(tuple(entries), schemas=schemas or {})
        m._compile()
        return m

    def _schema(self, feed: str) -> T.StructType:
        return self.schemas[feed] if feed in self.schemas else schema_of(feed)

    def feeds(self) -> list[str]:
        return list(self.stages)

    def tables_of(self, kinds=None, feeds=None) -> list[TableSpec]:
        out = []
        for spec in self.tables.values():
            if kinds is not None and spec.kind not in kinds:
                continue
            if feeds is not None and not set(spec.feeds) & set(feeds):
                continue
            out.append(spec)
        return out

    # -- compilation and validation --------------------------------------------------------------------------
    def _compile(self) -> None:
        by_table: dict[str, list[MappingEntry]] = {}
        for e in self.entries:
            if e.kind not in KINDS:
                raise MappingError(f"{e.table}: unknown kind {e.kind!r}")
            if e.role not in ROLES:
                raise MappingError(f"{e.table}: unknown role {e.role!r}")
            if e.feed not in FEED_DDL and e.feed not in self.schemas:
                raise MappingError(f"{e.table}: unknown feed {e.feed!r}")
            fields = {f.name: f.dataType for f in self._schema(e.feed).fields}
            if e.column not in fields:
                raise MappingError(f"{e.table}: feed {e.feed} has no column {e.column!r}")
            if not isinstance(fields[e.column], _TYPES):
                raise MappingError(f"{e.table}: unsupported type of {e.feed}.{e.column}")
            if e.table.split("_", 1)[0] != e.kind:
                raise MappingError(f"{e.table}: name must start with its kind {e.kind!r}")
            by_table.setdefault(e.table, []).append(e)
        order = {k: i for i, k in enumerate(KINDS)}
        for name in sorted(by_table, key=lambda t: order[by_table[t][0].kind]):
            rows = by_table[name]
            kinds = {r.kind for r in rows}
            if len(kinds) != 1:
                raise MappingError(f"{name}: conflicting kinds {sorted(kinds)}")
            self.tables[name] = getattr(self, f"_{rows[0].kind}")(name, rows)
        self._stage_layouts()

    def _need_parent(self, name: str, parent: str | None, kinds: tuple[str, ...]) -> str:
        if not parent or parent not in self.tables or self.tables[parent].kind not in kinds:
            raise MappingError(f"{name}: missing parent {parent!r} (expected a {' or '.join(kinds)})")
        return parent

    def _hub(self, name, rows):
        by_feed: dict[str, list[str]] = {}
        for r in rows:
            if r.role != "bk":
                raise MappingError(f"{name}: hubs take only bk rows")
            by_feed.setdefault(r.feed, []).append(r.target or "")
        several = len(next(iter(by_feed.values()))) > 1
        keys = {tuple(t or f"bk_{entity(name)}" for t in targets) for targets in by_feed.values()}
        if len(keys) != 1:
            raise MappingError(f"{name}: its feeds give different business keys {sorted(keys)}")
        bks = keys.pop()
        if several and len(set(bks)) < len(bks):
            raise MappingError(f"{name}: a feed gives two business keys of one name; keys of several columns need targets")
        return TableSpec(name, "hub", tuple(by_feed), hub_hk(name), bks=bks)

    def _link(self, name, rows):
        feeds = sorted({r.feed for r in rows})
        if len(feeds) != 1:
            raise MappingError(f"{name}: a link is fed by exactly one feed")
        parents = [self._need_parent(name, r.parent, ("hub",)) for r in rows if r.role == "bk"]
        if len(set(parents)) < 2:
            raise MappingError(f"{name}: a link needs two or more parent keys")
        for hub in set(parents):
            if parents.count(hub) != len(self.tables[hub].bks):
                raise MappingError(f"{name}: {hub} has {len(self.tables[hub].bks)} key columns, {parents.count(hub)} given")
        return TableSpec(name, "link", tuple(feeds), link_hk(name),
                         parents=tuple(sorted(hub_hk(p) for p in set(parents))))

    def _sat(self, name, rows, kind="sat"):
        feeds = sorted({r.feed for r in rows})
        if len(feeds) != 1:
            raise MappingError(f"{name}: a satellite is fed by exactly one feed")
        parents = {r.parent for r in rows if r.parent}
        if len(parents) != 1:
            raise MappingError(f"{name}: a satellite names exactly one parent")
        parent = self._need_parent(name, parents.pop(), ("hub", "link"))
        attrs = tuple(r.target or r.column for r in rows if r.role == "attr")
        if not attrs:
            raise MappingError(f"{name}: a satellite needs attributes")
        return TableSpec(name, kind, tuple(feeds), self.tables[parent].key, hdiff=f"hdiff_{entity(name)}",
                         attrs=attrs)

    def _msat(self, name, rows):
        return self._sat(name, rows, "msat")

    def _esat(self, name, rows):
        feeds = sorted({r.feed for r in rows})
        if len(feeds) != 1:
            raise MappingError(f"{name}: an effectivity satellite is fed by exactly one feed")
        links = {r.parent for r in rows if r.role == "bk"}
        drive = [r for r in rows if r.role == "drive"]
        depend = [r for r in rows if r.role == "depend"]
        if len(links) != 1 or not drive or not depend:
            raise MappingError(f"{name}: needs one link (bk row) and drive and depend rows")
        link = self._need_parent(name, links.pop(), ("link",))
        d = hub_hk(self._need_parent(name, drive[0].parent, ("hub",)))
        p = hub_hk(self._need_parent(name, depend[0].parent, ("hub",)))
        if {d, p} - set(self.tables[link].parents):
            raise MappingError(f"{name}: drive and depend must be parents of {link}")
        return TableSpec(name, "esat", tuple(feeds), self.tables[link].key, drive=d, depend=p)

    def _stage_layouts(self) -> None:
        feeds = []
        for e in self.entries:
            if e.feed not in feeds:
                feeds.append(e.feed)
        for feed in feeds:
            position = {f.name: i for i, f in enumerate(self._schema(feed).fields)}
            keys: dict[str, tuple[str, ...]] = {}
            mine = [e for e in self.entries if e.feed == feed]
            links, hdiffs, attrs = [], [], {}
            for e in mine:
                hub = e.table if e.kind == "hub" else e.parent
                if e.kind in ("hub", "link") and hub:
                    columns = tuple(o.column for o in mine if o.table == e.table and (e.kind == "hub" or o.parent == hub))
                    if keys.setdefault(hub, columns) != columns:
                        raise MappingError(f"{feed}: the key of {hub} is defined from {keys[hub]} and {columns}")
            for spec in self.tables.values():
                if feed not in spec.feeds:
                    continue
                rows = [e for e in mine if e.table == spec.name]
                if spec.kind == "link":
                    links.append((spec.key, tuple(e.column for e in rows if e.role == "bk")))
                elif spec.kind in ("sat", "msat"):
                    rows = [e for e in rows if e.role == "attr"]
                    hdiffs.append((spec.hdiff, tuple(e.column for e in rows)))
                    for e in rows:
                        made = (e.target or e.column, e.column, e.type)
                        if attrs.setdefault(made[0], made) != made:
                            raise MappingError(f"{feed}: attribute {made[0]} is defined as {attrs[made[0]][1:]} and {made[1:]}")
            ordered = sorted(keys.items(), key=lambda kv: position[kv[1][0]])
            self.stages[feed] = FeedStage(
                feed, tuple((hub_hk(hub), tuple(zip(self.tables[hub].bks, columns, strict=True))) for hub, columns in ordered),
                tuple(links), tuple(hdiffs), tuple(attrs.values()))


def read_mapping_csv(path: str, find_schema: Callable[[str], T.StructType] | None = None) -> Mapping:
    """Read a mapping file (a small driver-side config) with the columns ``table, kind, feed, column, role, parent`` and,
    where needed, ``target`` and ``type``. ``find_schema`` gives the schema of a feed that isn't built in."""
    with open(path, newline="", encoding="utf-8") as fh:
        rows = [MappingEntry(r["table"], r["kind"], r["feed"], r["column"], r["role"], r.get("parent") or None,
                             r.get("target") or None, r.get("type") or None) for r in csv.DictReader(fh)]
    own = {r.feed for r in rows} - set(FEED_DDL) if find_schema else ()
    return Mapping.from_entries(rows, {feed: find_schema(feed) for feed in own})
