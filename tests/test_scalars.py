"""Column helpers: money rounding, written dates, number guards and footnotes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetide.functions import scalars as S


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,want", [
    ("12.345", Decimal("12.35")), ("-12.345", Decimal("-12.35")), ("1.005", Decimal("1.01")),
    ("7", Decimal("7.00")), ("n.d.", None), ("1.234,50", None), ("1e5", None), ("", None),
])
def test_round_money(spark, text, want):
    assert one(spark, S.round_money, text) == want


def test_money_overflow(spark):
    assert one(spark, lambda c: S.money_overflows(S.round_money(c)), "99999999.994") is False
    assert one(spark, lambda c: S.money_overflows(S.round_money(c)), "99999999.995") is True


@pytest.mark.parametrize("text,want", [
    ("2024-03-01T22:00:00-05:00", dt.date(2024, 3, 1)),
    ("2024-03-01T05:00:00Z", dt.date(2024, 3, 1)),
    ("2024-03-01", dt.date(2024, 3, 1)),
    ("2024-02-31", None),
    ("01/03/2024", None),
])
def test_written_date(spark, text, want):
    assert one(spark, S.written_date, text) == want


def test_footnote_and_suffix(spark):
    assert one(spark, S.strip_footnote, " Papa * **") == " Papa"
    assert one(spark, S.strip_repeat_suffix, "Cali.1") == "Cali"
    assert one(spark, S.strip_repeat_suffix, "Cali.12") == "Cali.12"


def test_hour_start_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 10, 59, 59)
    assert one(spark, S.hour_start, ts, "timestamp") == dt.datetime(2024, 3, 1, 10, 0)


def test_results_do_not_depend_on_the_session_zone(spark, sf0001):
    from pricetide.plans import feed, market

    def snapshot():
        bars = market.trade_bars(spark, sf0001).selectExpr("symbol", "unix_micros(open_time) AS t", "close")
        dates = feed.scan_price_feed(spark, sf0001).selectExpr("batch_id", "capture_date", "reject_reason")
        return sorted(map(tuple, bars.collect())), sorted(map(tuple, dates.collect()), key=str)

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_money_is_rounded_once(spark):
    texts = ["12.344999999999999", "12.345", "-0.005", "7", "1e3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [str(r[0]) for r in df.orderBy("i").select(S.round_money("t")).collect()]
    assert got == ["12.34", "12.35", "-0.01", "7.00", "None", "None"]
