"""Jobs over city prices: one view of both price tables, a price index, prices that look wrong, and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import city_prices as C
from pricetide.operators import price_history as Ph
from pricetide.operators.forecasts import forecast_prices
from pricetide.sources.tables import read_table


def combined_city_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price service and wholesale bulletins side by side, per product, city and day."""
    return C.combine_prices(read_table(spark, folder, "feed_prices"), read_table(spark, folder, "wholesale_prices"))


def city_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Food inflation per city: a chained monthly index over the products priced in both months."""
    return C.price_index(read_table(spark, folder, "feed_prices"))


def suspicious_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored prices that are probably typing or unit errors, with the product's usual price around that date."""
    return C.find_suspicious_prices(read_table(spark, folder, "feed_prices"))


def forecast_city_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Tomorrow's price of every product in every city, with the error of such forecasts so far."""
    history = Ph.price_history(Ph.delivered_prices(read_table(spark, folder, "feed_records")))
    return forecast_prices(history.where("to_batch is null"))


# Expected results, as DuckDB SQL over the raw tables.

COMBINED_CITY_PRICES_SQL = """
WITH feed AS (
  SELECT lower(trim(product_name)) AS product, lower(trim(city_name)) AS city, capture_date AS price_date,
         last(average_price ORDER BY created_at, id) FILTER (WHERE average_price IS NOT NULL) AS feed_price
  FROM feed_prices WHERE product_name IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL GROUP BY ALL
),
bulletin AS (
  SELECT lower(trim(product_name)) AS product, lower(trim(city_name)) AS city, report_date AS price_date,
         arg_max(price, id) AS bulletin_price
  FROM wholesale_prices WHERE product_name IS NOT NULL AND city_name IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
)
SELECT product, city, price_date, feed_price, bulletin_price, feed_price - bulletin_price AS difference
FROM feed FULL JOIN bulletin USING (product, city, price_date)
"""

CITY_PRICE_INDEX_SQL = """
WITH monthly AS (
  SELECT lower(trim(city_name)) AS city, date_trunc('month', capture_date)::DATE AS month, product_code,
         avg(average_price::DOUBLE) AS price
  FROM feed_prices WHERE product_code IS NOT NULL AND average_price > 0 AND city_name IS NOT NULL AND capture_date IS NOT NULL
  GROUP BY ALL
),
months AS (
  SELECT city, month, lag(month) OVER (PARTITION BY city ORDER BY month) AS before FROM (SELECT DISTINCT city, month FROM monthly)
),
changes AS (
  SELECT m.city, m.month, count(o.price) AS n_products, exp(avg(ln(n.price / o.price))) AS change
  FROM months m JOIN monthly n USING (city, month)
  LEFT JOIN monthly o ON o.city = m.city AND o.month = m.before AND o.product_code = n.product_code
  GROUP BY ALL
)
SELECT city, month, n_products, change,
       100 * product(coalesce(change, 1)) OVER (PARTITION BY city ORDER BY month) AS price_index
FROM changes
"""

SUSPICIOUS_PRICES_SQL = """
WITH peers AS (
  SELECT p.id, count(*) AS n_peers, median(o.average_price::DOUBLE) AS typical_price
  FROM feed_prices p JOIN feed_prices o
    ON o.product_code = p.product_code AND o.id <> p.id AND abs(o.capture_date - p.capture_date) <= 15
  WHERE p.average_price IS NOT NULL AND o.average_price IS NOT NULL
  GROUP BY p.id
)
SELECT id, product_code, product_name, city_name, capture_date, average_price, n_peers, typical_price
FROM feed_prices JOIN peers USING (id)
WHERE n_peers >= 5 AND (average_price::DOUBLE > 2 * typical_price OR average_price::DOUBLE < typical_price / 2)
"""
