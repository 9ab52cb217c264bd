"""Every value that a city price ever had, with the feed batches between which it held.

A row holds from the batch that brought its values to the batch that replaced
them.  Only changes are rows, so the history grows with corrections, not with
every delivery of an unchanged price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.feed import KEY, normalise, valid_rows

_VALUES = ["product_name", "average_price"]
COLUMNS = [*KEY, "from_batch", "to_batch", *_VALUES, "valid_from", "valid_to"]


def delivered_prices(records: DataFrame) -> DataFrame:
    """Rows with a complete key of all batches that apply, with the time their batch came."""
    times = records.groupBy("batch_id").agg(F.max("received_at").alias("received_at"))
    rows = valid_rows(normalise(records)).dropna(subset=KEY)
    return rows.join(times, "batch_id").select("batch_id", "received_at", *KEY, *_VALUES)


def price_history(prices: DataFrame) -> DataFrame:
    """The history of prices as delivered, one row for each change of price or name; NULL is a value."""
    order, values = Window.partitionBy(*KEY).orderBy("batch_id"), F.struct(*_VALUES)
    before = F.lag(values).over(order)
    changes = prices.withColumn("_before", before).where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return changes.select(
        *KEY, F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(order).alias("to_batch"), *_VALUES,
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"),
    )


def extend_history(history: DataFrame, prices: DataFrame) -> DataFrame:
    """``history`` after later batches; only the current rows of the keys they bring are compared."""
    current, keys = F.col("to_batch").isNull(), prices.select(*KEY).distinct()
    reopened = history.where(current).join(keys, KEY, "left_semi").select(
        F.col("from_batch").alias("batch_id"), F.col("valid_from").alias("received_at"), *KEY, *_VALUES
    )
    untouched = history.where(current).join(keys, KEY, "left_anti")
    return history.where(~current).select(COLUMNS).union(untouched.select(COLUMNS)).union(price_history(reopened.unionByName(prices)))


def prices_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """The keyed price table as all batches up to this one left it."""
    held = (F.col("from_batch") <= batch_id) & (F.col("to_batch").isNull() | (F.col("to_batch") > batch_id))
    return history.where(held).select(*KEY, *_VALUES, F.col("valid_from").alias("updated_at"))
