"""Trend indicators: hand-computed cases, a sequential brute force, and chunk boundaries."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricetide.operators import indicators as I


def bars_frame(spark, closes, symbol="X", start=dt.datetime(2024, 1, 1), step_hours=1):
    rows = [
        (symbol, start + dt.timedelta(hours=i * step_hours), float(c), float(c), float(c), float(c), 1.0)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(
        rows, "symbol string, open_time timestamp, open double, high double, low double, close double, volume double"
    )


def sequential(closes):
    """Expected values computed row by row, the textbook way."""
    n = len(closes)
    out = []
    g = l_ = None
    for i in range(n):
        sma10 = sum(closes[i - 9:i + 1]) / 10 if i >= 9 else None
        sma30 = sum(closes[i - 29:i + 1]) / 30 if i >= 29 else None
        rsi = None
        if i == 14:
            gains = [max(closes[k] - closes[k - 1], 0) for k in range(1, 15)]
            losses = [max(closes[k - 1] - closes[k], 0) for k in range(1, 15)]
            g, l_ = sum(gains) / 14, sum(losses) / 14
        elif i > 14:
            d = closes[i] - closes[i - 1]
            g = (13 * g + max(d, 0)) / 14
            l_ = (13 * l_ + max(-d, 0)) / 14
        if i >= 14:
            rsi = 0.0 if g + l_ < 1e-8 else 100 * g / (g + l_)
        target = 1 if i + 1 < n and closes[i + 1] > closes[i] else 0
        out.append((sma10, sma30, rsi, target))
    return out


def collect_sorted(df):
    return [r.asDict() for r in df.orderBy("open_time").collect()]


def test_rising_series_gives_two_rows(spark):
    rows = collect_sorted(I.trend_features(bars_frame(spark, range(1, 32))))
    assert len(rows) == 2
    last = rows[-1]
    assert last["SMA_10"] == pytest.approx(26.5)
    assert last["SMA_30"] == pytest.approx(16.5)
    assert last["RSI"] == pytest.approx(100.0)
    assert [r["target"] for r in rows] == [1, 0]


@pytest.mark.parametrize("closes", [list(range(31, 0, -1)), [5.0] * 31])
def test_falling_and_flat_series_give_rsi_zero(spark, closes):
    rows = collect_sorted(I.trend_features(bars_frame(spark, closes)))
    assert [r["RSI"] for r in rows] == [0.0, 0.0]
    assert [r["target"] for r in rows] == [0, 0]


def test_wilder_recurrence_values(spark):
    closes = [100.0]
    for k in range(40):
        closes.append(closes[-1] + (2 if k % 2 == 0 else -1))
    rows = collect_sorted(I.indicator_table(bars_frame(spark, closes)))
    assert all(r["RSI"] is None for r in rows[:14])
    assert [round(r["RSI"], 6) for r in rows[14:17]] == [66.666667, 69.767442, 66.439523]


def test_short_series_has_no_feature_rows(spark):
    assert I.trend_features(bars_frame(spark, range(29))).count() == 0


def test_missing_hours_are_skipped_over(spark):
    closes = [float((i * 7) % 11) for i in range(40)]
    gappy = bars_frame(spark, closes, step_hours=3)
    got = collect_sorted(I.indicator_table(gappy))
    want = sequential(closes)
    for r, (s10, s30, rsi, tgt) in zip(got, want):
        assert r["target"] == tgt
        assert (r["SMA_10"] is None) == (s10 is None)


def test_chunked_engine_matches_sequential_across_chunk_boundaries(spark, monkeypatch):
    # Small chunks force many chunk edges, halos and carried RSI state.
    monkeypatch.setattr(I, "CHUNK_ROWS", 37)
    closes = [100 + 10 * math.sin(i / 5.0) + (i % 7) * 0.3 for i in range(400)]
    closes[120:160] = [closes[119]] * 40  # a long flat run
    frame = bars_frame(spark, closes).unionByName(bars_frame(spark, closes[:50], symbol="Y"))
    got = {(r["symbol"], r["_pos"]): r for r in I.indicator_table(frame, block=F.floor(
        F.unix_micros("open_time") / (3_600_000_000 * 16))).collect()}
    for sym, series in (("X", closes), ("Y", closes[:50])):
        for i, (s10, s30, rsi, tgt) in enumerate(sequential(series)):
            r = got[(sym, i)]
            assert r["target"] == tgt
            for name, want in (("SMA_10", s10), ("SMA_30", s30), ("RSI", rsi)):
                if want is None:
                    assert r[name] is None, (sym, i, name)
                else:
                    assert r[name] == pytest.approx(want, rel=1e-9, abs=1e-9), (sym, i, name)


def test_split_sizes(spark):
    rows = I.chronological_split(bars_frame(spark, range(40))).orderBy("open_time").collect()
    assert [r["split"] for r in rows] == ["train"] * 8 + ["test"] * 3


def test_trade_bars_from_a_start_instant(spark):
    from pricetide.operators.bars import trade_bars
    # Made-up trades: a copy delivered twice, a NULL quantity and one before the start.
    rows = [
        (1, "X", dt.datetime(2024, 1, 1, 9, 59), 10.0, 1.0, False, dt.datetime(2024, 1, 1, 10)),
        (2, "X", dt.datetime(2024, 1, 1, 10, 5), 11.0, 2.0, False, dt.datetime(2024, 1, 1, 10, 6)),
        (2, "X", dt.datetime(2024, 1, 1, 10, 5), 11.0, 2.0, False, dt.datetime(2024, 1, 2, 10, 6)),
        (3, "X", dt.datetime(2024, 1, 1, 10, 30), 9.0, None, True, dt.datetime(2024, 1, 1, 10, 31)),
    ]
    from pricetide.sources.tables import TRADES
    bars = trade_bars(spark.createDataFrame(rows, TRADES), since=dt.datetime(2024, 1, 1, 10)).collect()
    assert len(bars) == 1
    b = bars[0]
    assert (b.open, b.high, b.low, b.close, b.volume, b.n_trades) == (11.0, 11.0, 9.0, 9.0, 2.0, 2)
