"""Backtest and drift against plain Python, price history against repeated upserts."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricetide.operators import drift
from pricetide.operators import indicators as I
from pricetide.operators import price_history as Ph
from pricetide.plans import market, monitoring, scoring
from pricetide.sources import tables as Tb


def test_walk_forward_learns_from_the_past_and_counts_every_hour(spark, sf001):
    features = market.build_trend_features(spark, sf001).orderBy("symbol", "open_time").collect()
    hours = {t: k for k, t in enumerate(sorted({r.open_time for r in features}))}
    block = {t: 6 * k // len(hours) for t, k in hours.items()}
    gains, learnt = defaultdict(list), defaultdict(int)
    for row, after in zip(features, [*features[1:], None]):
        last = after is None or after.symbol != row.symbol
        gains[block[row.open_time], row.symbol].append(1.0 if last or not row.close else after.close / row.close)
        for fold in range(1, 6):
            learnt[fold] += not last and block[after.open_time] < fold
    found = {(r.fold, r.symbol): r for r in monitoring.walk_forward_backtest(spark, sf001).collect()}
    assert set(found) == {k for k in gains if k[0] and learnt[k[0]]}
    for (fold, symbol), r in found.items():
        assert (r.n_train, r.n_test) == (learnt[fold], len(gains[fold, symbol]))
        assert r.hold_growth == pytest.approx(math.prod(gains[fold, symbol]))
        assert 0 <= r.accuracy <= 1 and r.signal_growth > 0


def gap(served, training):
    a, b = sorted(served), sorted(training)
    return max(
        abs(side(a, x) / len(a) - side(b, x) / len(b)) for x in {*a, *b} for side in (bisect_left, bisect_right)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    months = {r.request_id: r.received_at.replace(day=1).date() for r in Tb.read_table(spark, folder, "score_requests").collect()}
    served, training = scoring.request_feature_rows(spark, folder).collect(), market.build_trend_features(spark, folder).collect()
    found = {(r.month, r.feature): r for r in monitoring.scoring_feature_drift(spark, folder).collect()}
    assert set(found) == {(months[r.request_id], f) for r in served for f in I.FEATURE_ORDER}
    for (month, feature), r in found.items():
        own, all_ = [x[feature] for x in served if months[x.request_id] == month], [x[feature] for x in training]
        assert r.n_served == len(own) and r.served_mean == pytest.approx(sum(own) / len(own))
        assert r.training_mean == pytest.approx(sum(all_) / len(all_))
        assert r.ks == pytest.approx(gap(own, all_), abs=1e-12)


def test_drift_of_repeated_missing_and_separate_values(spark, monkeypatch):
    monkeypatch.setattr(drift, "RANGES", 4)
    training = spark.createDataFrame([(float(k % 10), None if k % 3 else 1.0) for k in range(100)], "a double, b double")
    served = spark.createDataFrame([("x", 3.0, 1.0), ("x", 3.0, None), ("y", 50.0, 0.0), (None, 1.0, 1.0)], "month string, a double, b double")
    found = {(r.month, r.feature): (r.n_served, round(r.ks, 9)) for r in drift.feature_drift(served, training, ["a", "b"], "month").collect()}
    assert found == {("x", "a"): (2, 0.6), ("x", "b"): (1, 0.0), ("y", "a"): (1, 1.0), ("y", "b"): (1, 1.0)}
    without = drift.feature_drift(served, training.limit(0), ["a"], "month").collect()
    assert {(r.month, r.training_mean, r.ks) for r in without} == {("x", None, None), ("y", None, None)}


def test_history_gives_the_table_of_any_batch_and_grows_by_batches(spark, sf001):
    prices = Ph.delivered_prices(Tb.read_table(spark, sf001, "feed_records"))
    history, rows = Ph.price_history(prices), prices.orderBy("batch_id").collect()
    batches = sorted({r.batch_id for r in rows})
    for batch in (batches[0] - 1, batches[len(batches) // 2], batches[-1]):
        table = {(r.product_code, r.city_name, r.capture_date): (r.product_name, r.average_price) for r in rows if r.batch_id <= batch}
        held = Ph.prices_as_of(history, batch).collect()
        assert len(held) == len(table)
        assert {(r.product_code, r.city_name, r.capture_date): (r.product_name, r.average_price) for r in held} == table
    half = F.col("batch_id") <= batches[len(batches) // 2]
    grown = Ph.extend_history(Ph.price_history(prices.where(half)), prices.where(~half))
    assert sorted(map(str, grown.collect())) == sorted(map(str, history.select(grown.columns).collect()))
