"""Scalar functions on hand-worked cases, including odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketmood.functions import numeric, text, time
from tests.helpers import UTC


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_extract_hashtags(spark):
    f = text.extract_hashtags(F.col("v"))
    assert one(spark, f, "Buy #AAPL, # #a #a x#y") == ["#AAPL,", "#", "#a", "#a"]
    assert one(spark, f, "up\n#AAPL") == []
    assert one(spark, f, "a  #b") == ["#b"]
    assert one(spark, f, "") == []
    assert one(spark, f, None) is None
    assert one(spark, text.join_tags(f), "x #a #b") == "#a #b"


def test_text_length_counts_utf16_units(spark):
    assert one(spark, text.text_length(F.col("v")), "a😀") == 3
    assert one(spark, text.text_length(F.col("v")), "") == 0


def test_only_words(spark):
    f = text.only_words(F.col("v"))
    assert one(spark, f, "Buy AAPL now! #fb 10") == "Buy AAPL 10"
    assert one(spark, f, "abc\n def") == "def"
    assert one(spark, f, "café x y") == ""
    assert one(spark, f, "") == ""


def test_parse_and_format_timestamps(spark):
    got = one(spark, time.parse_timestamp(F.col("v")), "2018-11-20T09:31:05.000-0600")
    assert got.replace(tzinfo=None) == dt.datetime(2018, 11, 20, 15, 31, 5)
    assert one(spark, time.parse_timestamp(F.col("v")), "not a time") is None
    back = one(spark, time.format_timestamp(time.parse_timestamp(F.col("v"))), "2018-11-20T09:31:05.000-0600")
    assert back == "2018-11-20T15:31:05.000+0000"


def test_tick_timestamp_uses_exchange_zone(spark):
    df = spark.createDataFrame(
        [("20181120", "09", "30"), ("20260302", "09", "30"), ("20260323", "09", "30"), ("20260323", "9", "30"),
         ("20261340", "09", "30")],
        "d string, h string, m string",
    )
    got = [r["t"] for r in df.select(time.tick_timestamp("d", "h", "m", F.lit("America/New_York")).alias("t")).collect()]
    assert [g.replace(tzinfo=None) if g else None for g in got] == [
        dt.datetime(2018, 11, 20, 14, 30), dt.datetime(2026, 3, 2, 14, 30), dt.datetime(2026, 3, 23, 13, 30), None, None
    ]


def test_time_bucket(spark):
    rows = [(dt.datetime(2026, 3, 2, 9, 29, 59, tzinfo=UTC),), (dt.datetime(2026, 3, 2, 9, 30, tzinfo=UTC),),
            (dt.datetime(2026, 3, 2, 9, 59, 59, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "t timestamp").select(time.time_bucket("t").alias("b"))
    assert [r["b"].strftime("%H:%M:%S") for r in df.collect()] == ["09:00:00", "09:30:00", "09:30:00"]


def test_to_double(spark):
    f = numeric.to_double(F.col("v"))
    assert [one(spark, f, v) for v in ["2.5", "NaN", None, "2", "1e5", "Infinity", "abc", "1.5d", ""]] == [
        2.5, None, None, 2.0, 100000.0, None, None, None, None
    ]


def test_bin_right_closed(spark):
    f = numeric.bin_right_closed(F.col("v"), (0, 1, 2, 3, 4, 5))
    assert [one(spark, f, v, "v double") for v in [0.0, 1.0, 1.01, 4.0, None, 5.0]] == [None, 0, 1, 3, None, 4]


def test_plain_decimal(spark):
    f = numeric.plain_decimal(F.col("v"))
    got = [one(spark, f, v, "v double") for v in [1e-4, 2.0, 1.7333333333333334, 1e20, None, 0.25]]
    assert got == ["0.0001", "2.0", "1.7333333333333334", "100000000000000000000.0", None, "0.25"]


def test_plain_decimals_read_back_as_the_same_number(spark):
    values = [1.234567890123456e-16, -1.5e-7, 12345678.9, -1.25e17, 5e-324, 1.7976931348623157e308, 1e7, -0.0]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(numeric.plain_decimal("v").alias("t")).collect()
    assert [float(r["t"]) for r in got] == values and not any("E" in r["t"] for r in got)
    assert [r["t"] for r in got][:4] == ["0.0000000000000001234567890123456", "-0.00000015", "12345678.9", "-125000000000000000.0"]


def test_small_helpers(spark):
    df = spark.createDataFrame([(None, ["#A", "#b"], dt.datetime(2026, 3, 1, 12, tzinfo=UTC), dt.datetime(2026, 3, 3, 11, tzinfo=UTC))],
                               "s string, tags array<string>, a timestamp, b timestamp")
    row = df.select(text.string_or_empty("s"), text.normalize_tags("tags"), time.account_age_days("a", "b")).first()
    assert tuple(row) == ("", ["#a", "#b"], 1)
