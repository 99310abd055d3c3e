"""Business keys, hash keys and hashdiffs.

A business key is the value as text, NULL replaced by a sentinel, surrounding U+0020 spaces removed and
lower-cased. A hash key is the lower-case hex SHA-1 of a collision code followed by ``|`` and each business key.
A hashdiff is the SHA-1 of the trimmed canonical text of each attribute joined by ``|``, NULL written as a token.
Separators are not escaped, so NULL and the sentinel give the same key; this keeps keys compatible with
existing vaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class HashConfig:
    """Hash settings shared by all key and hashdiff expressions."""

    separator: str = "|"
    null_key: str = "-1"          # text of a missing business key
    null_token: str = "N\\A"      # text of a missing attribute: N, backslash, A
    collision_code: str = "default"
    hash_length: int = 40         # hex characters of a SHA-1 digest


DEFAULT = HashConfig()


def zero_key(config: HashConfig = DEFAULT) -> str:
    """The all-zero hash key used by placeholder (ghost) rows."""
    return "0" * config.hash_length


def _session_time_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone", "UTC") if spark else "UTC"


def _strip_fraction_zeros(text: Column) -> Column:
    # '3.500000' -> '3.5', '2.000000' -> '2'
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def canonical_text(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value used for keys and hashdiffs.

    Strings are unchanged; booleans are ``true``/``false``; integers are decimal; decimals are plain with trailing
    fractional zeros (and then a bare point) removed; timestamps are UTC ``YYYY-MM-DD HH:MM:SS[.fraction]+00``;
    dates are ``YYYY-MM-DD``.
    """
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.DecimalType,)):
        return _strip_fraction_zeros(col.cast("string"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return _strip_fraction_zeros(col.cast(T.DecimalType(38, 12)).cast("string"))
    if isinstance(dtype, T.TimestampType):
        tz = _session_time_zone()
        utc = col.cast("timestamp_ntz")
        if tz.upper() not in ("UTC", "Z", "+00:00", "ETC/UTC", "GMT"):
            utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), utc)
        return F.concat(utc.cast("string"), F.lit("+00"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.concat(col.cast("string"), F.lit("+00"))
    return col.cast("string")


def _trim_spaces(col: Column) -> Column:
    # Spark's trim removes only U+0020, the rule for keys and hashdiffs.
    return F.trim(col)


def business_key(col: Column, dtype: T.DataType = T.StringType(), config: HashConfig = DEFAULT) -> Column:
    """Normalised business key: text, NULL as the sentinel, spaces trimmed, lower-cased."""
    return F.lower(_trim_spaces(F.coalesce(canonical_text(col, dtype), F.lit(config.null_key))))


def hash_key(keys: list[Column], config: HashConfig = DEFAULT) -> Column:
    """SHA-1 hash key over already normalised business keys, in the given order."""
    return F.sha1(F.concat_ws(config.separator, F.lit(config.collision_code), *keys))


def attribute_text(col: Column, dtype: T.DataType, config: HashConfig = DEFAULT) -> Column:
    """An attribute as hashdiffs see it: trimmed text, NULL as the null token."""
    return F.coalesce(_trim_spaces(canonical_text(col, dtype)), F.lit(config.null_token))


def hash_diff(attrs: list[tuple[Column, T.DataType]], config: HashConfig = DEFAULT) -> Column:
    """SHA-1 hashdiff over attributes in the given order; case is kept, NULL becomes the null token."""
    return F.sha1(F.concat_ws(config.separator, *(attribute_text(c, t, config) for c, t in attrs)))
