"""Jobs that write: vault loads (initial or incremental) and mart builds, publishing and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratavault.functions.hashing import DEFAULT, HashConfig
from stratavault.operators.merge import sync_columns
from stratavault.operators.quality import freshness
from stratavault.operators.satellites import high_water_mark
from stratavault.plans.mapping import Mapping, TableSpec
from stratavault.plans.marts import MART_KEYS, build_marts
from stratavault.plans.vault import Vault, load_table, stage_all
from stratavault.sources.landing import quarantined
from stratavault.sources.tables import TableStore, new_run_id

KEY_KINDS = ("hub", "link")
MART_PARTITION = {"mart_downtime": "day"}
WITHDRAWN = "withdrawn_sources"


def run_in_phases(tasks: list[tuple[str, str, object]], threads: int = 4) -> dict[str, object]:
    """Run ``(name, kind, fn)`` tasks as concurrent Spark jobs, effectivity satellites after all other kinds.

    Loads of different tables are independent, so they share the cluster instead of queueing; the second phase
    keeps links written before the effectivity satellites that describe them.
    """
    from concurrent.futures import ThreadPoolExecutor
    results = {}
    for phase in (lambda k: k != "esat", lambda k: k == "esat"):
        batch = [(n, fn) for n, k, fn in tasks if phase(k)]
        if not batch:
            continue
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(batch)))) as pool:
            futures = {n: pool.submit(fn) for n, fn in batch}
            for n, fut in futures.items():
                results[n] = fut.result()
    return results


def withdrawn_sources(store: TableStore) -> list[str]:
    """Source systems whose rows must not be loaded into this store any more."""
    stored = store.read_version(WITHDRAWN)
    return [] if stored is None else [r[0] for r in stored.collect()]


def without_withdrawn(rows: DataFrame, sources: list[str]) -> DataFrame:
    return rows.where(~F.coalesce(F.col("recsource").isin(*sources), F.lit(False))) if sources else rows


def quarantine(store: TableStore, rows: DataFrame, run_id: str) -> None:
    """Add rows (``feed, id, reason``) to the quarantine table, each landing row once however often it is offered."""
    known = store.read_others("quarantine", run_id)
    store.append("quarantine", rows if known is None else rows.join(known, ["feed", "id"], "left_anti"), run_id, sort_by=("feed", "id"))


class DuplicateKeys(ValueError):
    """A mart or merge delta holds the same key twice."""


def load_vault(spark: SparkSession, feeds: dict[str, DataFrame], mapping: Mapping, store: TableStore,
               run_id: str | None = None, kinds=None, feed_names=None, tables=None,
               config: HashConfig = DEFAULT, threads: int = 4) -> DataFrame:
    """Append to every selected vault table what the offered landing rows add, and report ``appended`` per table.

    A missing or empty table gets an initial load; otherwise each loader applies its incremental rule (anti-join for
    hubs and links, strict high-water mark for satellites), and history already loaded is not staged again. Tables are written
    in dependency order (hubs, links, satellites, multi-active and effectivity satellites), each as one action.
    Rows without a load time are written to the ``quarantine`` table instead. ``tables`` limits the run to some
    tables.
    """
    run_id = run_id or new_run_id()
    withdrawn = withdrawn_sources(store)
    feeds = {name: without_withdrawn(df, withdrawn) for name, df in feeds.items()}
    selected = [f for f in mapping.feeds() if f in feeds and (feed_names is None or f in feed_names)]
    quarantine(store, quarantined({f: feeds[f] for f in selected}), run_id)
    specs = [s for s in mapping.tables_of(kinds, selected) if tables is None or s.name in tables]
    stored = {s.name: store.read_others(s.name, run_id) for s in specs}
    staged = stage_all({f: feeds[f] for f in selected}, mapping, config)
    history = new_history(staged, specs, stored, threads)

    def task(spec):
        rows = staged if spec.kind in KEY_KINDS else history
        return lambda: store.append(spec.name, load_table(spec, rows, stored[spec.name], config), run_id)

    done = run_in_phases([(s.name, s.kind, task(s)) for s in specs], threads)
    return spark.createDataFrame([(s.name, done[s.name]) for s in specs], "table_name string, appended long")


def _mark(spec: TableSpec, stored: DataFrame | None):
    """Load time up to which a satellite has its rows."""
    return high_water_mark(stored.where("end_date is null") if stored is not None and spec.kind == "esat" else stored)


def new_history(staged: dict[str, DataFrame], specs: list[TableSpec], stored: dict[str, DataFrame | None],
                threads: int = 4) -> dict[str, DataFrame]:
    """What satellites read of each staged feed: only rows above the lowest of their marks.

    Hubs and links read all rows, since late ones may bring new keys. No staged rows are written: each table reads its own
    columns of the landing feed, where a hash key costs less than storing it, and a hashdiff has a single reader.
    """
    def mark(spec):
        return lambda: _mark(spec, stored[spec.name])

    marks = run_in_phases([(s.name, "mark", mark(s)) for s in specs if s.kind not in KEY_KINDS], threads)
    history = dict(staged)
    for feed, df in staged.items():
        found = [marks[s.name] for s in specs if feed in s.feeds and s.name in marks]
        if found and None not in found:
            history[feed] = df.where(F.col("loadts") > F.lit(min(found)))
    return history


def read_vault(store: TableStore, mapping: Mapping) -> Vault:
    """The stored vault, with the load runs it holds (listed first, so later runs are never taken as read)."""
    runs = {name: store.runs(name) for name in mapping.tables if store.exists(name)}
    return Vault({name: store.read(name) for name in runs}, runs)


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row (NULL key parts group together)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when two rows share a key."""
    dup = repeated_keys(df, keys).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"{what}: key {keys} repeated, e.g. {dup[0].asDict()}")


def write_mart(store: TableStore, name: str, rows: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Write a mart as a new version and return it as stored.

    Keys that repeat are written beside it (``<mart>_repeated_keys``) for follow-up: a work linked to two valid journals
    repeats its keys in the work-keyed marts. With ``strict_keys`` a repeated key fails the job before anything is written.
    """
    if strict_keys:
        check_unique(rows, MART_KEYS[name], name)
    written = store.write_version(name, rows, MART_PARTITION.get(name))
    store.write_version(f"{name}_repeated_keys", repeated_keys(written, MART_KEYS[name]))
    written.createOrReplaceTempView(name)
    return written


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], store: TableStore, checked_at=None,
                  strict_keys: bool = False) -> DataFrame:
    """Write each mart as a new version, then publish the freshness view over them."""
    report = freshness({name: write_mart(store, name, df, strict_keys) for name, df in marts.items()}, checked_at)
    report.createOrReplaceTempView("freshness_report")
    return report


def follow_schema(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Rewrite a stored mart with the columns of ``schema``; new columns are NULL until the mart is refreshed or rebuilt."""
    return store.write_version(name, sync_columns(store.read_version(name), schema), MART_PARTITION.get(name))


def build_and_publish_marts(spark: SparkSession, vault: Vault, sites: DataFrame, rates: DataFrame,
                            store: TableStore, checked_at=None, strict_keys: bool = False) -> DataFrame:
    report = publish_marts(spark, build_marts(vault, sites, rates), store, checked_at, strict_keys)
    inputs = _inputs(vault, {"sites": sites, "norm_rates": rates})
    for mart in MART_KEYS:
        save_inputs(spark, store, mart, inputs)
    return report


def _inputs(vault: Vault | None, lookups: dict[str, DataFrame]) -> set[tuple[str, str]]:
    """What a mart is built from: each vault table with its load runs, and each lookup with its fingerprint."""
    from stratavault.plans.refresh import lookup_fingerprint
    runs = vault.runs.items() if vault else ()
    return ({(table, run) for table, ids in runs for run in ids}
            | {(name, "-".join(map(str, lookup_fingerprint(df)))) for name, df in lookups.items()})


def store_marts(spark: SparkSession, store: TableStore, names: tuple[str, ...], vault: Vault, sites: DataFrame,
                rates: DataFrame) -> dict[str, DataFrame]:
    """Build marts and write them; built from a stored vault, they can be refreshed from there later."""
    written = {name: write_mart(store, name, df) for name, df in build_marts(vault, sites, rates, names).items()}
    if vault.runs:
        inputs = _inputs(vault, {"sites": sites, "norm_rates": rates})
        for name in names:
            save_inputs(spark, store, name, inputs)
    return written


def save_inputs(spark: SparkSession, store: TableStore, mart: str, inputs: set[tuple[str, str]]) -> None:
    """Remember what ``mart`` was built from, so that its next refresh finds what is new in each input."""
    store.write_version(f"{mart}_inputs", spark.createDataFrame(sorted(inputs), "input string, version string").coalesce(1))


def saved_inputs(store: TableStore, mart: str) -> set[tuple[str, str]]:
    saved = store.read_version(f"{mart}_inputs")
    return set() if saved is None else {(r["input"], r["version"]) for r in saved.collect()}


def must_rebuild(seen: set[tuple[str, str]], now: set[tuple[str, str]], lookups) -> bool:
    """A lookup changed, or runs that the mart was built from are gone (a repaired or compacted table)."""
    return not seen <= now or any(name in lookups for name, _ in now - seen)


def refresh_marts(spark: SparkSession, store: TableStore, vault: Vault, sites: DataFrame, rates: DataFrame,
                  names=tuple(MART_KEYS)) -> dict[str, DataFrame]:
    """Refresh stored marts from the current stored vault: changed scope only, or a rebuild when a lookup changed.

    Each mart remembers the load runs of every vault table and the lookups it was built from. Rows of later runs are
    its changes, whatever their load times, so a feed that arrives behind the others is not missed, and marts may be
    refreshed in separate runs. Each refreshed mart is written as a new version and readers are switched to it; the
    freshness view is published again over the new versions.
    """
    from stratavault.plans.refresh import changed_work_scope, recomputed_days, refresh_mart
    lookups = {"sites": sites, "norm_rates": rates}
    now = _inputs(vault, lookups)
    saved = {name: frozenset(saved_inputs(store, name)) for name in names}
    rebuilt = build_marts(vault, sites, rates, tuple(n for n, seen in saved.items() if not seen or must_rebuild(seen, now, lookups)))
    changes = {}
    for name, seen in saved.items():
        if seen != now and name not in rebuilt:
            if seen not in changes:    # marts refreshed together have the same changes
                changes[seen] = Vault({t: store.read_except(t, {run for table, run in seen if table == t}) for t in vault.runs})
            if name != "mart_journal":
                changed_work_scope(vault, changes[seen])

    def task(name, seen):
        def go():
            if seen == now:
                return store.read_version(name)
            if name in rebuilt:
                out = store.write_version(name, rebuilt[name], MART_PARTITION.get(name))
            elif name == "mart_downtime":
                changed, days = recomputed_days(store.read_version(name), vault, sites, changes[seen])
                out = store.write_partitions(name, changed, days, "day")
            else:
                new = refresh_mart(name, store.read_version(name), vault, sites, rates, changes=changes[seen])
                out = store.write_version(name, new, MART_PARTITION.get(name))
            save_inputs(spark, store, name, now)
            return out
        return go

    # each mart alone has too few tasks at a time to keep a cluster busy
    out = run_in_phases([(name, "mart", task(name, seen)) for name, seen in saved.items()])
    for name, mart in out.items():
        mart.createOrReplaceTempView(name)
    freshness({n: store.read_version(n) for n in MART_KEYS if store.exists(n)}).createOrReplaceTempView(
        "freshness_report")
    return out
