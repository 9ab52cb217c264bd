"""Next-day forecasts of city prices from the recent level of a product and a city's usual distance from it.

Prices of one product move together across cities, and single prices are noisy.
The mean over all cities of the last days is therefore a better start than a
city's own last price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialise

LEVEL_DAYS = 7
#: A city's distance from the level counts as if it had so many more prices right at the level.
LEVEL_PRICES = 2
SERIES = ["product_code", "city_name"]


def predict_prices(prices: DataFrame, level_days: int = LEVEL_DAYS, level_prices: int = LEVEL_PRICES) -> DataFrame:
    """``prices`` with ``previous``, the last price before, and ``predicted``, both from earlier dates only.

    Levels and distances are means of logarithms, so prices of 0 or less don't
    count there.  Without prices of the product in the days before, the previous
    price is the prediction.  A row with a NULL price is predicted and teaches nothing.
    """
    logs = prices.withColumn("_log", F.when(F.col("average_price") > 0, F.ln(F.col("average_price").cast("double"))))
    by_day = logs.groupBy("product_code", "capture_date").agg(F.sum("_log").alias("sum"), F.count("_log").alias("n"))
    before = Window.partitionBy("product_code").orderBy(F.unix_date("capture_date")).rangeBetween(-level_days, -1)
    levels = by_day.select("product_code", "capture_date", F.try_divide(F.sum("sum").over(before), F.sum("n").over(before)).alias("_level"))

    distance = F.col("_log") - F.col("_level")
    earlier = Window.partitionBy(*SERIES).orderBy("capture_date").rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(distance).over(earlier) / (F.count(distance).over(earlier) + level_prices), F.lit(0.0))
    previous = F.last("average_price", ignorenulls=True).over(earlier)
    return logs.join(levels, ["product_code", "capture_date"]).select(
        *prices.columns, previous.alias("previous"), F.coalesce(F.exp(F.col("_level") + own), previous.cast("double")).alias("predicted"),
    )


def forecast_prices(prices: DataFrame) -> DataFrame:
    """One row for each product and city with two prices or more: the forecast for the day after the newest price of all.

    ``mae`` is the mean error of predictions made in the same way for the last fifth
    of the series, ``naive_mae`` that of repeating the price before.  ``prices`` has
    one row for each product, city and date.
    """
    prices = materialise(prices.select(*SERIES, "capture_date", "average_price").dropna())
    next_day = F.date_add(prices.select(F.max("capture_date")).scalar(), 1)
    asked = prices.groupBy(*SERIES).agg(F.count("*").alias("n")).where("n > 1").select(
        *SERIES, next_day.alias("capture_date"), F.lit(None).cast("decimal(10,2)").alias("average_price")
    )
    series = Window.partitionBy(*SERIES)
    rows = predict_prices(prices.unionByName(asked)).withColumns({
        "n": F.count("average_price").over(series), "place": F.row_number().over(series.orderBy("capture_date")),
    })
    held_out, price = F.col("average_price").isNotNull() & (F.col("place") > F.col("n") - F.ceil(F.col("n") / 5)), F.col("average_price")
    known_date = F.when(price.isNotNull(), F.col("capture_date"))
    return rows.where("n > 1").groupBy(*SERIES).agg(
        F.count("average_price").alias("n_prices"), F.max(known_date).alias("last_date"), F.max_by(price, known_date).alias("last_price"),
        F.max("capture_date").alias("forecast_date"), F.max_by("predicted", "capture_date").alias("forecast"),
        F.avg(F.when(held_out, F.abs(F.col("predicted") - price.cast("double")))).alias("mae"),
        F.avg(F.when(held_out, F.abs(F.col("previous") - price).cast("double"))).alias("naive_mae"),
    )
