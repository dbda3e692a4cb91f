"""Scalar formats and conversions, checked in a session whose time zone is not UTC."""

from __future__ import annotations

from pyspark.sql import functions as F

from isobar import functions as fx


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_coordinates(spark):
    df = spark.createDataFrame([(-28.0, 153.43), (None, 1.0), (None, None), (1e7, 1e-4)], "lat double, lon double")
    got = [r["c"] for r in df.select(fx.coordinates("lat", "lon").alias("c")).collect()]
    assert got == ["-28.0,153.43", "1.0", "", "10000000.0,0.0001"]


def test_celsius_and_signed_text(spark):
    df = spark.createDataFrame([(294.96,), (273.15,), (268.15,), (None,), (273.155,)], "k double")
    out = df.select(
        fx.celsius("k").alias("c"),
        fx.signed(fx.celsius("k")).alias("s"),
        fx.signed(fx.celsius("k"), double_minus=True).alias("s2"),
    ).collect()
    assert [r["c"] for r in out] == [21.81, 0.0, -5.0, None, 0.0]
    assert [r["s"] for r in out] == ["+21.81", "0.0", "-5.0", None, "0.0"]
    assert [r["s2"] for r in out] == ["+21.81", "0.0", "--5.0", None, "0.0"]


def test_zero_is_never_negative(spark):
    df = spark.createDataFrame([(273.149,), (-0.0,)], "k double")
    out = df.select(fx.celsius("k").alias("c"), fx.signed(F.col("k")).alias("s")).collect()
    assert str(out[0]["c"]) == "0.0"
    assert out[1]["s"] == "0.0"


def test_wind_degrees_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (152.003,), (None,)], "w double")
    assert [r["w"] for r in df.select(fx.wind_degrees("w").alias("w")).collect()] == [0.12, 0.14, 152.0, None]


def test_times_are_utc_whatever_the_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    ts = F.timestamp_seconds(F.lit(1512887390))
    assert _one(spark, fx.iso_timestamp(ts)) == "2017-12-10T06:29:50Z"
    assert _one(spark, fx.run_id(ts)) == "20171210T062950Z"
    assert _one(spark, fx.iso_timestamp(fx.never_updated())) == "1900-01-01T00:00:00Z"
    assert _one(spark, F.unix_seconds(fx.parse_iso_timestamp(F.lit("2017-12-10T06:29:50Z")))) == 1512887390
    assert _one(spark, F.unix_seconds(fx.parse_run_id(F.lit("20171210T062950Z")))) == 1512887390
    assert _one(spark, fx.parse_iso_timestamp(F.lit("yesterday"))) is None
    assert str(_one(spark, fx.utc_date(F.lit(1512887390)))) == "2017-12-10"


def test_parse_signed(spark):
    df = spark.createDataFrame([("+21.81",), ("--5.0",), ("-5.0",), ("0.0",), ("n/a",), ("",), ("null",), (None,)], "t string")
    got = [r["v"] for r in df.select(fx.parse_signed("t").alias("v")).collect()]
    assert got == [21.81, -5.0, -5.0, 0.0, None, None, None, None]


def test_city_id(spark):
    df = spark.createDataFrame([(7.0,), (7.9,), (-7.9,), (None,), (2058430.0,)], "id double")
    assert [r["v"] for r in df.select(fx.city_id("id").alias("v")).collect()] == ["7", "7", "-7", None, "2058430"]
