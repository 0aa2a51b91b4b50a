"""Surrogate keys and UTC calendar parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.functions.keys import md5_key, murmur_key, open_key
from encore.functions.time import calendar_parts, event_time, utc_day


def test_parity_keys_match_golden_values(spark):
    df = spark.createDataFrame([("7", "0")], "a string, b string")
    row = df.select(
        murmur_key(F.col("a"), F.col("b")).alias("event"),
        murmur_key(F.lit(2021), F.lit(1), F.lit(1)).alias("date"),
        murmur_key(F.lit(None).cast("string")).alias("empty"),
        md5_key(F.col("a"), F.col("b")).alias("md5"),
        open_key(F.col("a"), F.col("b")).alias("open")).first()
    assert row.event == 2075558124
    assert row.date == -69660396
    assert row.empty == 142593372
    assert row.md5 == "131bd3e56e4c2d0ec1d0c0f0679fa1e5"
    assert 0 <= row.open < 2 ** 60


def test_open_keys_keep_ambiguous_parts_apart(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), (None, "c"), ("", "c"), ("c", None)],
                               "x string, y string")
    keys = df.select(open_key(F.col("x"), F.col("y")).alias("k"),
                     murmur_key(F.col("x"), F.col("y")).alias("m")).collect()
    assert len({r.k for r in keys}) == 5
    assert keys[0].m == keys[1].m  # the joined-text keys collide by design


def test_open_keys_treat_negative_zero_as_zero(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([(0.0,), (-0.0,)], "d double")
    keys = {r.k for r in df.select(open_key(F.col("d"), types=(T.DoubleType(),)).alias("k")).collect()}
    assert len(keys) == 1


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    ms = 1609459199999  # 2020-12-31 23:59:59.999 UTC
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ms,), (-1,)], "ts long")
        rows = df.select(*[c.alias(n) for n, c in calendar_parts("ts").items()],
                         utc_day("ts").cast("string").alias("day_text"),
                         F.unix_timestamp(event_time("ts")).alias("sec")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(rows[0][:6]) == (2020, 12, 31, 23, 59, 59)
    assert rows[0].day_text == "2020-12-31" and rows[0].sec == 1609459199
    # Times before 1970 floor toward the past.
    assert tuple(rows[1][:6]) == (1969, 12, 31, 23, 59, 59) and rows[1].sec == -1
