"""Prediction requests: validation statuses and per-request features against a brute force."""

from __future__ import annotations

import json

import pytest

from pricetide.plans.scoring import last_feature_rows
from pricetide.operators.requests import scan_requests, validate_requests
from test_indicators import sequential


def bars(n, start=100.0):
    return [{"open_time": 1706288400000 + 3600000 * i, "open": start + i % 5, "high": start + 6,
             "low": start - 1, "close": start + (i * 37 % 11), "volume": 1.5} for i in range(n)]


def frame(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")


def test_statuses(spark):
    bad_number = bars(31)
    bad_number[3]["close"] = "n/a"
    float_time = bars(31)
    float_time[0]["open_time"] = 1.5
    bodies = [
        json.dumps({"data": bars(31)}),
        json.dumps({"data": bars(30)}),
        json.dumps({"data": bad_number}),
        json.dumps({"data": float_time}),
        json.dumps({"other": bars(31)}),
        "",
        '{"data": [',
        json.dumps({"data": bars(31) + [5]}),
        json.dumps({"data": [dict(b, extra=1) for b in bars(40)]}),
    ]
    got = {r.request_id: (r.status, r.n_bars) for r in validate_requests(frame(spark, bodies)).collect()}
    assert got == {0: ("ok", 31), 1: ("too_few_bars", 30), 2: ("bad_bar", 31), 3: ("bad_bar", 31),
                   4: ("bad_json", None), 5: ("bad_json", None), 6: ("bad_json", None), 7: ("bad_bar", 32),
                   8: ("ok", 40)}


def test_scan_keeps_array_order(spark):
    data = bars(5)
    data.reverse()
    rows = scan_requests(frame(spark, [json.dumps({"data": data})])).orderBy("pos").collect()
    assert [r.close for r in rows] == [b["close"] for b in data]


@pytest.mark.parametrize("n", [31, 45])
def test_last_feature_row_matches_brute_force(spark, n):
    data = bars(n)
    row = last_feature_rows(frame(spark, [json.dumps({"data": data})])).collect()
    closes = [b["close"] for b in data]
    s10, s30, rsi, _ = sequential(closes)[-1]
    assert len(row) == 1
    assert row[0].SMA_10 == pytest.approx(s10) and row[0].SMA_30 == pytest.approx(s30)
    assert row[0].RSI == pytest.approx(rsi)


def test_bodies_that_only_lenient_readers_accept_are_refused(spark):
    """Made-up bodies: text or bare words for numbers, single quotes, and text after the object."""
    good = json.dumps({"data": bars(31)})
    not_a_number, endless = bars(31), bars(31)
    not_a_number[3]["close"], endless[3]["close"] = "NaN", "Infinity"
    bare = good.replace('"volume": 1.5', '"volume": NaN', 1)
    bodies = [json.dumps({"data": not_a_number}), json.dumps({"data": endless}), bare, good.replace('"', "'"), good + " x", good]
    got = {r.request_id: r.status for r in validate_requests(frame(spark, bodies)).collect()}
    assert got[0] == got[1] == "bad_bar"
    assert got[2] in ("bad_bar", "bad_json") and got[3] == got[4] == "bad_json" and got[5] == "ok"
    closes = {(r.request_id, r.pos): r.close for r in scan_requests(frame(spark, bodies[:2])).collect()}
    assert closes[0, 3] is None and closes[1, 3] is None


def test_quoted_bars_are_refused_and_quotes_elsewhere_are_not(spark):
    """Made-up bodies: bars sent as texts, and a note that only looks like one."""
    data = bars(32)
    quoted = json.dumps({"data": [json.dumps(b) for b in data]})
    one = json.dumps({"data": [*data[:31], " " + json.dumps(data[31])]})
    note = json.dumps({"note": "{", "data": [dict(b, note='{"open": 1}') for b in data]})
    requests = frame(spark, [quoted, one, note])
    assert {r.request_id: r.status for r in validate_requests(requests).collect()} == {0: "bad_bar", 1: "bad_bar", 2: "ok"}
    closes = {(r.request_id, r.pos): r.close for r in scan_requests(requests).collect()}
    assert all(closes[0, k] is None and closes[2, k] == b["close"] for k, b in enumerate(data))
    assert closes[1, 30] == data[30]["close"] and closes[1, 31] is None
    assert [r.request_id for r in last_feature_rows(requests).collect()] == [2]


def test_times_beyond_the_calendar_are_null_and_stop_nothing(spark):
    nanoseconds = [dict(b, open_time=b["open_time"] * 1_000_000) for b in bars(31)]
    microseconds = [dict(b, open_time=b["open_time"] * 1_000) for b in bars(31)]
    requests = frame(spark, [json.dumps({"data": d}) for d in (nanoseconds, microseconds, bars(31))])
    assert {r.status for r in validate_requests(requests).collect()} == {"ok"}
    times = {r.request_id: r.open_time for r in last_feature_rows(requests).collect()}
    assert times[0] is None and times[1] is None and times[2] is not None
