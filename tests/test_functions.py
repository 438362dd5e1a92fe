"""Scalar expressions: rates, periods, suffixes, keys, shard days and time parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closeout.config import Period, ReportConfig
from closeout.functions import dates, text
from closeout.operators.summary import fraud_rate


def test_fraud_rate_epsilon(spark):
    pairs = [(0, 0, 0.0), (1, 1, 99.99), (2, 2, 100.0), (2, 3, 66.66), (1, 3, 33.33), (7, 100, 7.0)]
    df = spark.createDataFrame([(n, t) for n, t, _ in pairs], "n long, t long")
    got = [r.p for r in df.select(fraud_rate("n", "t").alias("p")).collect()]
    assert got == [p for _, _, p in pairs]


def test_fraud_rate_matches_integer_arithmetic(spark):
    """round4 then x100 equals exact integer rounding for every n <= total <= 300."""
    df = spark.range(0, 301 * 301).selectExpr("id div 301 AS t", "id % 301 AS n").where("n <= t")
    exact = F.floor((F.col("n") * 10000 * 10000 * 2 + (F.col("t") * 10000 + 1)) /
                    ((F.col("t") * 10000 + 1) * 2)) / 100.0
    bad = df.where(fraud_rate("n", "t") != exact).count()
    assert bad == 0


def test_periods():
    assert Period.month_before("2025-01-06") == Period(dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert Period.month_before("2024-12-31") == Period(dt.date(2024, 11, 1), dt.date(2024, 11, 30))
    assert Period.month_before("2024-03-01").end == dt.date(2024, 2, 29)
    assert ReportConfig.for_month_before("2025-01-06").periods[0].end_exclusive == dt.date(2025, 1, 1)
    with pytest.raises(ValueError):
        Period("2024-02-01", "2024-01-31")


def test_previous_month_expression(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 6),), (dt.date(2024, 12, 31),), (dt.date(2024, 3, 1),)], "d date")
    got = [(r.s, r.e) for r in df.select(dates.previous_month_start("d").alias("s"),
                                         dates.previous_month_end("d").alias("e")).collect()]
    assert got == [(dt.date(2024, 12, 1), dt.date(2024, 12, 31)), (dt.date(2024, 11, 1), dt.date(2024, 11, 30)),
                   (dt.date(2024, 2, 1), dt.date(2024, 2, 29))]


def test_suffix_is_literal(spark):
    values = ["net_int", "NET9_INT", "affiliates_int ", "print", "xint", "", None, "_int"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = [r.i for r in df.select(text.ends_with_literal("m", "_int").alias("i")).collect()]
    assert got == [True, False, False, False, False, False, None, True]


def test_backfill_only_fills_null(spark):
    df = spark.createDataFrame([(None, "a_int"), ("", "a_int"), (None, "print"), ("P", "a_int"), (None, None)],
                               "p string, m string")
    got = [r.f for r in df.select(text.backfilled_partner("p", "m").alias("f")).collect()]
    assert got == ["a_int", "", None, "P", None]


def test_dedup_key_is_null_with_null_part(spark):
    df = spark.createDataFrame([("u", "ftd1"), (None, "ftd1"), ("u", None)], "a string, b string")
    assert [r.k for r in df.select(text.dedup_key("a", "b").alias("k")).collect()] == ["uftd1", None, None]


def test_null_tokens_exact(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("Organic",), ("",), ("#N/A N/A",), ("x",)], "v string")
    got = [r.c for r in df.select(text.clear_null_tokens("v").alias("c")).collect()]
    assert got == [None, " NA", "Organic", None, None, "x"]


def test_shard_day(spark):
    df = spark.createDataFrame([("20241205",), ("intraday_20241205",), ("2024120",), ("x_20241301",), ("abc",)],
                               "s string")
    got = [r.d for r in df.select(dates.shard_day("s").alias("d")).collect()]
    assert got == [dt.date(2024, 12, 5), dt.date(2024, 12, 5), None, None, None]


def test_window_deadline_keeps_time(spark):
    t = dt.datetime(2024, 3, 25, 1, 30, 0, 123456)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    got = df.select(dates.window_deadline("t", 30).alias("d")).first().d
    assert got == t + dt.timedelta(days=30)


def test_parse_flag_time(spark):
    ok = spark.createDataFrame([("2024-12-01 10:11:12",), (None,)], "t string")
    got = [r.p for r in ok.select(dates.parse_flag_time("t").alias("p")).collect()]
    assert got == [dt.datetime(2024, 12, 1, 10, 11, 12), None]
    bad = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception):
        bad.select(dates.parse_flag_time("t")).collect()


def test_normalized_name(spark):
    df = spark.createDataFrame([("Lumen Ads ",), ("LUMEN ADS",), (" Lumen Ads",)], "p string")
    got = {r.n for r in df.select(text.normalized_name("p").alias("n")).collect()}
    assert got == {"lumen ads"}
