"""Incremental mart refresh: recompute only the changed scope of a mart and merge it into the stored rows.

The scope is the journal for the journal mart, the work for the workload and norm marts and the day for the
downtime mart. A key is in scope when any vault row it depends on is new since the mart's last refresh. The work and
journal marts semi-join their inputs to the scope before any ranking, so they rank only the history of changed keys.
When a lookup changed, the mart is rebuilt.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.operators.measures import shared
from stratavault.operators.merge import replace_scope, sync_columns
from stratavault.plans import marts as M
from stratavault.plans.business import active_works
from stratavault.plans.vault import Vault

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def mart_mark(stored: DataFrame | None):
    """Greatest stored ``loaded_at`` (the epoch for an empty or missing mart)."""
    if stored is None:
        return EPOCH
    mark = stored.agg(F.max("loaded_at")).first()[0]
    return mark if mark is not None else EPOCH


def loaded_after(vault: Vault, mark) -> Vault:
    """Rows of each vault table with a load time (or, for periods, an end) after ``mark``."""
    def rows(name):
        after = F.col("loadts") > F.lit(mark).cast("timestamp")
        if name.startswith("esat_"):
            after = after | (F.col("end_date") > F.lit(mark).cast("timestamp"))
        return lambda: vault[name].where(after)
    return Vault({name: rows(name) for name in vault.tables})


def changed_work_scope(vault: Vault, changes: Vault) -> DataFrame:
    """Works with a changed row in their satellites, blocks, periods or links, or in those of their journal or units.

    They are written once and kept with ``changes``, as many joins of several marts read them.
    """
    if "changed_works" in changes:
        return changes["changed_works"]
    journals = (changes["sat_journal"].select("hk_journal").unionByName(changes["esat_journal_work"].select("hk_journal"))
                .distinct())
    units = changes["sat_equipment"].select("hk_link_work_equipment").distinct()
    parts = [changes[t].select("hk_work") for t in ("sat_work", "msat_norm", "esat_work_equipment", "link_journal_work",
                                                    "link_work_equipment")]
    parts += [vault["link_journal_work"].join(journals, "hk_journal", "left_semi").select("hk_work"),
              vault["link_work_equipment"].join(units, "hk_link_work_equipment", "left_semi").select("hk_work")]
    changes.tables["changed_works"] = shared(reduce(DataFrame.unionByName, parts).distinct())
    return changes["changed_works"]


def restrict_to_works(vault: Vault, works: DataFrame) -> Vault:
    """The vault tables a work-keyed mart reads, limited to the given works (and their journals and links)."""
    links_jw = vault["link_journal_work"].join(works, "hk_work", "left_semi")
    journals = links_jw.select("hk_journal").distinct()
    tables = vault.tables.copy()
    tables["link_journal_work"] = links_jw
    tables["sat_work"] = vault["sat_work"].join(works, "hk_work", "left_semi")
    tables["sat_journal"] = vault["sat_journal"].join(journals, "hk_journal", "left_semi")
    tables["esat_work_equipment"] = vault["esat_work_equipment"].join(works, "hk_work", "left_semi")
    links_we = vault["link_work_equipment"].join(works, "hk_work", "left_semi")
    tables["sat_equipment"] = vault["sat_equipment"].join(
        links_we.select("hk_link_work_equipment"), "hk_link_work_equipment", "left_semi")
    tables["msat_norm"] = vault["msat_norm"].join(works, "hk_work", "left_semi")
    return Vault(tables)


def refresh_mart(name: str, stored: DataFrame | None, vault: Vault, sites: DataFrame, rates: DataFrame,
                 lookups_changed: bool = False, changes: Vault | None = None) -> DataFrame:
    """The whole mart after refreshing ``stored`` from ``vault``; equals a rebuild from the same vault.

    ``changes`` holds the vault rows that are new to the mart. Without it they are the rows loaded after the mart's
    greatest ``loaded_at``, which is right only if all feeds arrive in the order of their load times.
    """
    builders = {
        "mart_journal": lambda v: M.mart_journal(v, sites),
        "mart_workload": lambda v: M.mart_workload(v, sites),
        "mart_norm_workload": lambda v: M.mart_norm_workload(v, sites, rates),
        "mart_downtime": lambda v: M.mart_downtime(v, sites),
    }
    if stored is None or lookups_changed:
        return builders[name](vault)
    changes = changes or loaded_after(vault, mart_mark(stored))
    if name == "mart_journal":
        scope = changes["sat_journal"].select("hk_journal").distinct()
        tables = vault.tables.copy()
        tables["sat_journal"] = vault["sat_journal"].join(scope, "hk_journal", "left_semi")
        recomputed = M.mart_journal(Vault(tables), sites)
    elif name in ("mart_workload", "mart_norm_workload"):
        scope = changed_work_scope(vault, changes)
        if name == "mart_workload":
            # several steps below read the works' types and the flags
            works = shared(active_works(vault).select("hk_work", "operation_type"))
            flags = shared(M.normed_type_flag(vault, works))
            old = stored.select("operation_type", F.col("is_normed_type").alias("__old")).distinct()
            flipped = (old.join(flags, "operation_type", "full")
                       .where(~F.coalesce(F.col("__old"), F.lit(False))
                              .eqNullSafe(F.coalesce(F.col("is_normed_type"), F.lit(False))))
                       .select("operation_type"))
            flipped_works = (stored.join(flipped, "operation_type", "left_semi").select("hk_work")
                             .unionByName(works.join(flipped, "operation_type", "left_semi").select("hk_work")))
            scope = shared(scope.unionByName(flipped_works).distinct())
            recomputed = M.mart_workload(restrict_to_works(vault, scope), sites, flags=flags)
        else:
            recomputed = M.mart_norm_workload(restrict_to_works(vault, scope), sites, rates)
    elif name == "mart_downtime":
        recomputed, scope = recomputed_days(stored, vault, sites, changes)
    else:
        raise KeyError(name)
    stored = sync_columns(stored, recomputed.schema)
    return replace_scope(stored, recomputed, scope)


def recomputed_days(stored: DataFrame, vault: Vault, sites: DataFrame, changes: Vault) -> tuple[DataFrame, DataFrame]:
    """Rows of the downtime mart for every day that a change touches, and these days.

    A day is touched when a journal with a changed work was dated on it at any time. The days are written once, as both
    the rows and the partitions to replace depend on them.
    """
    works = changed_work_scope(vault, changes)
    journals = vault["link_journal_work"].join(works, "hk_work", "left_semi").select("hk_journal")
    days = (vault["sat_journal"].join(journals, "hk_journal", "left_semi")
            .select(F.to_date("doc_ts").alias("day")).distinct().checkpoint())
    aw = active_works(vault, extra_work_cols=("unique_code",))
    aw = aw.join(days.withColumnRenamed("day", "__day"), F.to_date("doc_ts").eqNullSafe(F.col("__day")), "left_semi")
    return M.mart_downtime(vault, sites, works=aw), days


def lookup_fingerprint(df: DataFrame) -> tuple:
    """Order-independent fingerprint of a small lookup (row count and sums of row hashes)."""
    from stratavault.operators.ordered import multiset_digest
    text = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns])
    row = df.select(F.sha1(text).alias("__h")).agg(*multiset_digest("__h")).first()
    return tuple(row)
