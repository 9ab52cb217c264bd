"""Price comparisons and position outcomes on small made-up tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from pricetide.operators import city_prices as C
from pricetide.operators.positions import position_outcomes

FEED = "id long, product_code int, product_name string, city_name string, capture_date date, average_price decimal(10,2), created_at timestamp"
DAY = dt.date(2024, 3, 1)
NOW = dt.datetime(2024, 3, 1)


def _row(id_, price, code=1, name="Papa", city="Lima", day=0, created=0):
    return (id_, code, name, city, DAY + dt.timedelta(days=day), None if price is None else Decimal(str(price)), NOW + dt.timedelta(created))


@pytest.mark.parametrize("days,least,factor", [(3, 5, 2), (15, 1, 3), (0, 2, 2)])
def test_suspicious_prices_equal_the_median_of_all_others(spark, days, least, factor):
    random.seed(days)
    rows = [_row(k, random.choice([0, 1, 1, 2, 2, 2, 4, 4.01, 8, 900]), code=random.choice([1, 1, 2]), day=random.randrange(12)) for k in range(150)]
    expected = {}
    for row in rows:
        peers = [o[5] for o in rows if o[1] == row[1] and o[0] != row[0] and abs((o[4] - row[4]).days) <= days]
        typical = statistics.median(peers) if peers else None
        if len(peers) >= least and (row[5] > factor * typical or factor * row[5] < typical):
            expected[row[0]] = (len(peers), float(typical))
    rows += [_row(900, None), _row(901, 5, code=None)]
    found = C.find_suspicious_prices(spark.createDataFrame(rows, FEED), days, least, factor).collect()
    assert {r.id: (r.n_peers, r.typical_price) for r in found} == expected and expected


def test_the_newest_known_price_of_each_table_counts(spark):
    feed = spark.createDataFrame([
        _row(1, 10, name=" PAPA Ñ", created=1), _row(2, 11, name="papa ñ", created=2), _row(3, None, name="Papa ñ ", created=3),
        _row(4, 12, name="papa ñ", created=2), _row(5, None, name="yuca"), _row(6, 9, city=None),
    ], FEED)
    bulletins = spark.createDataFrame(
        [(1, "Papa Ñ", "LIMA", DAY, Decimal(7)), (2, "papa ñ", "lima", DAY, Decimal(8)), (3, "ajo", "lima", None, Decimal(8))],
        "id long, product_name string, city_name string, report_date date, price decimal(10,2)",
    )
    assert {tuple(r) for r in C.combine_prices(feed, bulletins).collect()} == {
        ("papa ñ", "lima", DAY, Decimal(12), Decimal(8), Decimal(4)), ("yuca", "lima", DAY, None, None, None),
    }


def test_index_compares_each_product_with_itself(spark):
    rows = [
        _row(1, 10), _row(2, 100, code=2), _row(3, 20, day=62), _row(4, 50, code=2, day=62), _row(5, 1, code=3, day=62),
        _row(6, 5, code=4, day=92), _row(7, 10, code=4, day=122), _row(8, 0, code=5, day=122), _row(9, 8, code=None, day=200),
    ]
    for factor in (1, 7):
        scaled = [(*r[:5], r[5] * factor if r[1] == 2 else r[5], r[6]) for r in rows]
        found = C.price_index(spark.createDataFrame(scaled, FEED)).orderBy("month").collect()
        assert [(r.month.month, r.n_products) for r in found] == [(3, 0), (5, 2), (6, 0), (7, 1)]
        assert [r.price_index for r in found] == pytest.approx([100, 100, 100, 200])
        assert [r.change for r in found] == [None, pytest.approx(1), None, pytest.approx(2)]


def test_positions_end_at_the_first_price_that_reaches_a_limit(spark):
    hour = dt.timedelta(hours=1)
    trades = [
        ("A", 1, NOW, 100.0), ("A", 2, NOW + 2 * hour, 101.0), ("A", 3, NOW + 2 * hour, 102.0), ("A", 3, NOW + 2 * hour, 102.0),
        ("A", 4, NOW + 2.5 * hour, 90.0), ("B", 5, NOW, 50.0), ("B", 6, NOW + 3 * hour, 50.5), ("B", 7, NOW + 4 * hour, 10.0),
        ("C", 8, NOW + 4 * hour, 1.0), ("D", 9, NOW, 1.0),
    ]
    found = position_outcomes(spark.createDataFrame(trades, "symbol string, trade_id long, trade_time timestamp, price double"), hours=3)
    assert {(r.symbol, (r.open_time - NOW) / hour): (r.outcome, r.exit_price) for r in found.collect()} == {
        ("A", 0): ("target", 102.0), ("A", 2): ("open", None), ("B", 0): ("timeout", 50.5), ("B", 3): ("stop", 10.0),
        ("B", 4): ("open", None), ("C", 4): ("open", None), ("D", 0): ("timeout", None),
    }
