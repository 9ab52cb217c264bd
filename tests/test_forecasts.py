"""Price forecasts: against plain Python on made-up prices, and against repeating the last price."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from pricetide.operators.forecasts import forecast_prices
from pricetide.plans import prices

DAY = dt.date(2024, 3, 1)
SCHEMA = "product_code int, city_name string, capture_date date, average_price decimal(10,2)"


def _made_up(seed):
    random.seed(seed)
    days = {(p, c, DAY + dt.timedelta(random.randrange(40))) for p in (1, 2) for c in "abcd" for _ in range(9)}
    rows = {key: Decimal(random.randrange(5000, 9000)) / 100 for key in sorted(days)}
    return rows | {(1, "a", DAY + dt.timedelta(20)): Decimal(0), (3, "a", DAY): Decimal(5), (4, "a", DAY): Decimal(5), (4, "a", DAY + dt.timedelta(30)): Decimal(7)}


def _predicted(rows, product, city, day):
    def level(at):
        near = [math.log(v) for (p, _, d), v in rows.items() if p == product and 1 <= (at - d).days <= 7 and v > 0]
        return sum(near) / len(near) if near else None

    own = sorted((d, v) for (p, c, d), v in rows.items() if (p, c) == (product, city) and d < day)
    if level(day) is None:
        return float(own[-1][1])
    distances = [math.log(v) - level(d) for d, v in own if v > 0 and level(d) is not None]
    return math.exp(level(day) + sum(distances) / (len(distances) + 2))


def test_forecasts_equal_their_definition(spark):
    rows = _made_up(3)
    found = forecast_prices(spark.createDataFrame([(*k, v) for k, v in rows.items()] + [(1, "e", DAY, None)], SCHEMA)).collect()
    newest = max(d for *_, d in rows)
    assert {(r.product_code, r.city_name) for r in found} == {(p, c) for p in (1, 2) for c in "abcd"} | {(4, "a")}
    for r in found:
        own = sorted((d, v) for (p, c, d), v in rows.items() if (p, c) == (r.product_code, r.city_name))
        held_out = range(len(own) - math.ceil(len(own) / 5), len(own))
        errors = [abs(_predicted(rows, r.product_code, r.city_name, own[k][0]) - float(own[k][1])) for k in held_out]
        naive = [abs(float(own[k - 1][1] - own[k][1])) for k in held_out]
        assert (r.n_prices, r.last_date, r.last_price, r.forecast_date) == (len(own), *own[-1], newest + dt.timedelta(1))
        assert r.forecast == pytest.approx(_predicted(rows, r.product_code, r.city_name, r.forecast_date))
        assert (r.mae, r.naive_mae) == (pytest.approx(sum(errors) / len(errors)), pytest.approx(sum(naive) / len(naive)))


def test_forecasts_beat_the_last_price(spark, sf001):
    found = prices.forecast_city_prices(spark, sf001).collect()
    weights = [math.ceil(r.n_prices / 5) for r in found]
    assert sum(w * r.mae for w, r in zip(weights, found)) < 0.9 * sum(w * r.naive_mae for w, r in zip(weights, found))
