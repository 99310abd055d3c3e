"""Order-dependent steps that stay parallel when one key holds a large share of the rows.

A plain ``lag`` over ``partitionBy(key)`` sends every row of a key to one task. Here rows are windowed per
``(key, bucket)`` where the bucket is a coarse, order-preserving function of the ordering column (for example the
hour of the load time). Only the first row of a bucket needs a value from outside it, and that value comes from a
small table with one row per ``(key, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B = "__bucket"

#: Rows of one key that a single task may take.
LARGE_KEY = 1_000_000
_KEY_CLASSES = 1 << 16


def split_large_keys(df: DataFrame, key: str, limit: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of keys that may have more than ``limit`` rows (None where no key has).

    Keys are counted in classes of their hash, which takes one small aggregation; all keys of a large class go to the second part.
    Ordinary keys can be ordered after a single shuffle, large ones need steps that spread a key over tasks.
    """
    of = F.pmod(F.xxhash64(key), F.lit(_KEY_CLASSES))
    counts = df.groupBy(of.alias("class")).agg(F.count(F.lit(1)).alias("n"))
    large = [r["class"] for r in counts.where(F.col("n") > (LARGE_KEY if limit is None else limit)).collect()]
    if not large:
        return df, None
    return df.where(~of.isin(large)), df.where(of.isin(large))


def neighbour(df: DataFrame, keys: list[str], order: str, values: list[str], bucket: Column,
              direction: str = "previous", prefix: str = "prev_") -> DataFrame:
    """Attach the ``values`` of the previous (or next) row of the same key, by ``order``.

    ``order`` must be unique within a key and ``bucket`` must not decrease as ``order`` grows. The first (last) row
    of a key gets NULLs. Adds columns ``prefix + value`` and ``prefix + order``.
    """
    forward = direction == "previous"
    payload = F.struct(*[F.col(c).alias(c) for c in [order, *values]])
    ordered = F.col(order).asc() if forward else F.col(order).desc()
    d = df.withColumn(_B, bucket).withColumn("__payload", payload)
    d = d.withColumn("__near", F.lag("__payload").over(Window.partitionBy(*keys, _B).orderBy(ordered)))
    pick = F.max_by if forward else F.min_by
    edges = d.groupBy(*keys, _B).agg(pick("__payload", F.col(order)).alias("__edge"))
    bucket_order = F.col(_B).asc() if forward else F.col(_B).desc()
    edges = edges.withColumn("__bridge", F.lag("__edge").over(Window.partitionBy(*keys).orderBy(bucket_order)))
    d = d.join(edges.select(*keys, _B, "__bridge"), [*keys, _B], "left")
    found = F.coalesce(F.col("__near"), F.col("__bridge"))
    out = d.select(*df.columns, *[found.getField(c).alias(prefix + c) for c in [order, *values]])
    return out


def neighbour_in_task(df: DataFrame, key: str, order: str, values: list[str], direction: str = "previous",
                      prefix: str = "prev_") -> DataFrame:
    """``neighbour`` for ordinary keys (see ``split_large_keys``): rows partitioned by ``key`` are not shuffled again."""
    near = F.lag if direction == "previous" else F.lead
    found = near(F.struct(order, *values)).over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("__near", found).select(*df.columns, *(F.col(f"__near.{c}").alias(prefix + c) for c in [order, *values]))


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column,
                       out: str) -> DataFrame:
    """Greatest ``value`` among rows of the same key with a smaller ``order`` (NULLs ignored), in two levels."""
    d = df.withColumn(_B, bucket)
    w_in = (Window.partitionBy(*keys, _B).orderBy(F.col(order).asc())
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("__in", F.max(value).over(w_in))
    per_bucket = d.groupBy(*keys, _B).agg(F.max(value).alias("__bmax"))
    w_out = (Window.partitionBy(*keys).orderBy(F.col(_B).asc())
             .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.withColumn("__before", F.max("__bmax").over(w_out))
    d = d.join(per_bucket.select(*keys, _B, "__before"), [*keys, _B], "left")
    return d.select(*df.columns, F.greatest(F.col("__in"), F.col("__before")).alias(out))


def hex_digits(df: DataFrame, hash_col: str) -> Column:
    """The hex digits of a hash column that holds them as text or as bytes."""
    return F.hex(hash_col) if isinstance(df.schema[hash_col].dataType, T.BinaryType) else F.col(hash_col)


def _digest_parts(digits: Column | str) -> list[Column]:
    def part(start: int, length: int) -> Column:
        return F.sum(F.conv(F.substring(digits, start, length), 16, 10).cast("decimal(38,0)"))
    return [F.count(F.lit(1)), part(1, 15), part(16, 15), part(31, 10)]


def multiset_digest(digits: Column | str) -> list[Column]:
    """Aggregates that summarise a multiset of SHA-1 hex strings independently of row order.

    The row count and the exact sums of three slices of each digest (15 + 15 + 10 hex digits, summed as
    ``decimal(38,0)``) are compared instead of a sorted list, so a block of any size is summarised by partial
    aggregation and never collected into one row. Two different multisets agree only if all three sums collide.
    """
    return [part.alias(name) for part, name in zip(_digest_parts(digits), DIGEST_COLUMNS, strict=True)]


DIGEST_COLUMNS = ["__n", "__s1", "__s2", "__s3"]


def changed_blocks(rows: DataFrame, key: str, hash_col: str, before: DataFrame | None = None) -> DataFrame:
    """All rows of the blocks (rows of one key and load time) whose multiset of hashes differs from the key's block before.

    ``before`` holds ``key`` and the ``DIGEST_COLUMNS`` of the block that comes before a key's first one here. Every step keeps
    the partitioning by ``key``, so rows partitioned by it are not shuffled again; a key is handled by one task.
    """
    block = Window.partitionBy(key, "loadts")
    parts = zip(_digest_parts(hex_digits(rows, hash_col)), DIGEST_COLUMNS, strict=True)
    digest = F.struct(*(part.over(block).alias(name) for part, name in parts))
    last = F.lag(F.struct("loadts", "__digest")).over(Window.partitionBy(key).orderBy("loadts", hash_col))
    d = rows.withColumn("__digest", digest).withColumn("__last", last)
    previous = F.col("__last.__digest")
    if before is not None:
        d = d.join(before.select(key, F.struct(*DIGEST_COLUMNS).alias("__before")), key, "left")
        previous = F.coalesce(previous, F.col("__before"))
    # only the first row of a block has a row of another load time before it
    first = F.col("__last").isNull() | (F.col("__last.loadts") < F.col("loadts"))
    differs = F.max(F.when(first, ~F.col("__digest").eqNullSafe(previous))).over(block)
    return d.withColumn("__differs", differs).where("__differs").select(*rows.columns)


def load_bucket(ts: str, unit: str = "hour") -> Column:
    """Coarse bucket of a load time for two-level ordering."""
    return F.date_trunc(unit, F.col(ts))


def weighted_offset(df: DataFrame, groups: list[str], order: list[Column], weight: str, bucket: Column,
                    out: str) -> DataFrame:
    """Sum of ``weight`` over the rows of the same group that come before each row by ``order``.

    ``bucket`` must not decrease along ``order`` (for example a prefix of the first ordering column). Rows are
    windowed per (group, bucket); bucket totals bridge the buckets, so a huge group is spread over its buckets.
    """
    d = df.withColumn(_B, bucket)
    w_in = Window.partitionBy(*groups, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__in", F.coalesce(F.sum(weight).over(w_in), F.lit(0)))
    totals = d.groupBy(*groups, _B).agg(F.sum(weight).alias("__bt"))
    w_out = Window.partitionBy(*groups).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__before", F.coalesce(F.sum("__bt").over(w_out), F.lit(0)))
    d = d.join(totals.select(*groups, _B, "__before"), [*groups, _B], "left")
    return d.select(*df.columns, (F.col("__before") + F.col("__in")).alias(out))


def expand_copies(df: DataFrame, count: str, start: str, out: str, chunk: int = 100_000) -> DataFrame:
    """Turn a row standing for ``count`` identical copies into ``count`` rows numbered ``start + 1`` onwards.

    Copy groups larger than ``chunk`` are cut into chunks that are spread over tasks before expanding, so one
    group of copies never expands inside a single task.
    """
    small = df.where(F.col(count) <= chunk)
    small = small.withColumn(out, F.explode(F.sequence(F.col(start) + 1, F.col(start) + F.col(count))))
    big = df.where(F.col(count) > chunk)
    big = big.withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / chunk))))
    big = big.repartition("__chunk", *[c for c in df.columns if c not in (count, start)][:3])
    lo = F.col(start) + F.col("__chunk") * chunk + 1
    hi = F.least(F.col(start) + (F.col("__chunk") + 1) * chunk, F.col(start) + F.col(count))
    big = big.withColumn(out, F.explode(F.sequence(lo, hi))).drop("__chunk")
    return small.unionByName(big).drop(count, start)
