"""Known hash vectors for business keys, hash keys and hashdiffs, and the canonical text form."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratavault.functions.hashing import business_key, canonical_text, hash_diff, hash_key


@pytest.mark.parametrize("value, text, digest", [
    (" ABC ", "abc", "09842edc1d97e57d6812004f72f3bf5130109a4d"),
    (None, "-1", "c1ae2e71d02174141e1b2ca44d2e4e528a5e3d9c"),
    ("-1", "-1", "c1ae2e71d02174141e1b2ca44d2e4e528a5e3d9c"),
    ("ЩЕБЕНЬ", "щебень", "bd9aed8d3f25abc1cf67790648a16e2b7e7c38fc"),
])
def test_hub_key(spark, value, text, digest):
    df = spark.createDataFrame([(value,)], "x string")
    bk = business_key(F.col("x"))
    row = df.select(bk.alias("bk"), hash_key([bk]).alias("hk")).first()
    assert (row.bk, row.hk) == (text, digest)


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),)], "d date")
    bk = business_key(F.col("d"), T.DateType())
    assert df.select(hash_key([bk])).first()[0] == "168d449318e05da4635d8a4b8422d6897ea916ed"


def test_link_key_depends_on_parent_order(spark):
    df = spark.createDataFrame([("J1", "W1")], "j string, w string")
    j, w = business_key(F.col("j")), business_key(F.col("w"))
    row = df.select(hash_key([j, w]), hash_key([w, j])).first()
    assert tuple(row) == ("6163867623868d60454ad016fcfe2752ea74ce0f", "471713a439efc19b6a1226c27809e117eed9b537")


def test_hashdiff_null_and_blank(spark):
    df = spark.createDataFrame([(None, " ")], "a string, b string")
    row = df.select(hash_diff([(F.col("a"), T.StringType())]), hash_diff([(F.col("b"), T.StringType())])).first()
    assert tuple(row) == ("042c129b1108c1c0e826079e5cd54a0c4bf7b590", "da39a3ee5e6b4b0d3255bfef95601890afd80709")


def test_hashdiff_keeps_case(spark):
    df = spark.createDataFrame([("Abc", "abc")], "a string, b string")
    row = df.select(hash_diff([(F.col("a"), T.StringType())]), hash_diff([(F.col("b"), T.StringType())])).first()
    assert row[0] != row[1]


def test_canonical_text_forms(spark):
    schema = "d decimal(20,6), e decimal(20,6), z decimal(20,6), t timestamp, b boolean, i int, day date"
    df = spark.createDataFrame([(decimal.Decimal("3.5"), decimal.Decimal("2"), decimal.Decimal("0"),
                                 dt.datetime(2025, 1, 1, 10, 0, 0, 120000), True, 7, dt.date(2025, 3, 4))], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.select(*[canonical_text(F.col(c), types[c]).alias(c) for c in df.columns]).first()
    assert tuple(row) == ("3.5", "2", "0", "2025-01-01 10:00:00.12+00", "true", "7", "2025-03-04")


def test_whole_second_timestamp_has_no_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 0, 0),)], "t timestamp")
    assert df.select(canonical_text(F.col("t"), T.TimestampType())).first()[0] == "2025-01-01 10:00:00+00"
