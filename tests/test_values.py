"""Value rules on single values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewfleet.feeds import CLEANING, INFO, PRODUCT, RINSE
from brewfleet.functions import values as V


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,keep,expected", [
    ('"a\'b"', False, "ab"), ('"a\'b"', True, "a'b"), (" \t x\r\n", False, "x"),
    ("  12  ", False, "12"), ("", False, ""),
])
def test_clean_text(spark, raw, keep, expected):
    assert one(spark, lambda c: V.clean_text(c, keep), raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("3.9", 3), ("-3.9", -3), ("1e2", 100), ("1d", None), ("nan", None), ("inf", None), ("", None),
    (".5", 0), ("5.", 5), ("2147483647.9", 2147483647), ("2147483648", None), ("1,5", None),
    ("abc", None), ("+7", 7),
])
def test_truncated_int(spark, raw, expected):
    assert one(spark, V.truncated_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [("TRUE", 1), ("false", 0), ("2.7", 2), ("yes", None)])
def test_boolean_or_int(spark, raw, expected):
    assert one(spark, V.boolean_or_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [("+7", 7), ("3.0", None), ("-12", -12), (" 1", None),
                                          ("99999999999", None)])
def test_strict_int(spark, raw, expected):
    assert one(spark, V.strict_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [("1.236", 1.24), ("0.125", 0.12), ("2.675", 2.68),
                                          ("1,5", None), ("inf", None), ("1e2", 100.0), ("-0.005", -0.0)])
def test_rounded_2(spark, raw, expected):
    assert one(spark, V.rounded_2, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2024-1-5 3:4:5", dt.datetime(2024, 1, 5, 3, 4, 5)),
    ("01/05/2024 03:04:05", dt.datetime(2024, 1, 5, 3, 4, 5)),
    ("2024-02-30 00:00:00", None), ("2024-01-05", None), ("2024-01-05 10:00:00.5", None),
    ("2024-01-05T10:00:00", None), ("30/01/2024 10:00:00", None), ("2024-01-05 24:00:00", None),
    ("2024-01-05 10:00:60", None), ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
])
def test_parse_timestamp(spark, raw, expected):
    assert one(spark, V.parse_timestamp, raw) == expected


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on 2024-03-10; zone-free parsing keeps it.
        assert one(spark, V.parse_timestamp, "2024-03-10 02:30:00") == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("raw,expected", [
    ("70;72.9", (70, 72)), ("70", (None, None)), ("70;", (None, None)), ("70;x", (None, None)),
    ("1;2;3", (None, None)), (" 5 ; 6 ", (5, 6)), ("40000;1", (None, 1)),
])
def test_pair_parts(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    n, a, b = V.pair_split(F.col("v"))
    x, y = V.pair_parts(n, a, b)
    r = df.select(x.alias("a"), y.alias("b")).first()
    assert (r["a"], r["b"]) == expected


def test_record_hash_matches_python(spark):
    import hashlib

    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    got = df.select(V.record_hash(["x", "y", "z"]).alias("h")).first()["h"]
    assert got == hashlib.md5(b"a;;b").hexdigest()


@pytest.mark.parametrize("spec,raw,passes", [
    (INFO, "-1", True), (PRODUCT, "-1", False), (RINSE, "-1", False), (CLEANING, "-1", False),
    (PRODUCT, "7.0", True), (PRODUCT, "true", True), (CLEANING, "7.0", False), (INFO, "true", False),
    (CLEANING, "'7'", True), (INFO, "'7'", True), (RINSE, "'7'", False), (PRODUCT, "'7'", False),
    (PRODUCT, "32768", False), (RINSE, " 12 ", True), (RINSE, '"12"', False), (CLEANING, '"12"', True),
])
def test_machine_rules(spark, spec, raw, passes):
    df = spark.createDataFrame([(raw,)], "machine_id string")
    assert (df.select(spec.machine_id().alias("m")).first()["m"] is not None) == passes


def test_plain_values_agree_with_the_full_rules(spark):
    # Made-up texts; those marked True are plain and must be read without cleaning.
    numbers = [("12", True), ("-3", True), ("0", True), ("007", False), ("-0", False), ("+7", False), ("12.0", False),
               (" 12", False), ("2147483648", False), ("", False), (None, False)]
    decimals = [("8.125", True), ("8.135", True), ("2.675", True), ("20", True), ("0.005", True), ("-1.5", False),
                ("1e2", False), ("8.", False), ("1234567890", False), (None, False)]
    times = [("2024-01-05 10:00:05", True), ("2024-1-5 10:00:05", False), ("01/05/2024 10:00:05", False),
             ("2024-02-30 10:00:05", False), ("2024-01-05 10:00:05.5", False), ("0001-01-01 00:00:00", True)]
    for texts, plain, full in ((numbers, V.plain_int, V.truncated_int), (decimals, V.plain_rounded_2, V.rounded_2),
                               (times, V.plain_timestamp, V.parse_timestamp)):
        rows = spark.createDataFrame(texts, "v string, is_plain boolean").select(
            "*", plain(F.col("v")).alias("plain"), full(F.col("v")).alias("full")).collect()
        assert [r["v"] for r in rows if (r["plain"] is not None) != r["is_plain"]] == []
        assert [r["v"] for r in rows if r["is_plain"] and r["plain"] != r["full"]] == []
