"""How positions bought at the close of a bar end: at a profit target, at a stop, or out of time.

Hourly highs and lows tell in which hour a position ends, so only that hour's
trades are looked at again.  There are as many positions as bars, and each ends
once; on average a trade is compared with one position, however long they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.scalars import hour_start
from pricetide.session import materialise

GAIN, LOSS, HOURS = 0.02, 0.02, 24


def position_outcomes(trades: DataFrame, gain: float = GAIN, loss: float = LOSS, hours: int = HOURS) -> DataFrame:
    """One row for each hourly bar: outcome, time and price of a position opened at its close.

    The position is watched from the end of the bar for ``hours`` hours.  The first
    trade at or above the close times 1 + ``gain`` (``target``) or at or below the
    close times 1 - ``loss`` (``stop``) ends it, in the order of time and trade id.
    Else it is ``timeout`` with the last trade watched, if any, or ``open`` if the
    trades do not reach to the end of its hours.  Copies of a trade change nothing.
    """
    trades = trades.select("symbol", "trade_id", "trade_time", "price").withColumn("hour", hour_start("trade_time"))
    order = F.struct("trade_time", "trade_id")
    bars = materialise(trades.groupBy("symbol", "hour").agg(
        F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", order).alias("close"), F.max("trade_time").alias("last"),
    ))
    upper, lower = F.col("close") * F.lit(1 + gain), F.col("close") * F.lit(1 - loss)
    # A symbol has at most 8,784 bars a year.
    number = F.unix_seconds("hour") / 3600
    later = Window.partitionBy("symbol").orderBy(number.cast("long")).rangeBetween(1, hours)
    watched = F.array_sort(F.collect_list(F.struct("hour", "high", "low", "last", "close")).over(later))
    positions = bars.select("symbol", "hour", "close", upper.alias("upper"), lower.alias("lower"), watched.alias("watched"))
    ends = F.filter("watched", lambda bar: (bar["high"] >= F.col("upper")) | (bar["low"] <= F.col("lower")))
    until = F.timestamp_seconds(F.unix_seconds("hour") + 3600 * (hours + 1))
    positions = materialise(positions.select(
        "symbol", F.col("hour").alias("open_time"), F.col("close").alias("entry_price"), "upper", "lower",
        F.get(ends, F.lit(0))["hour"].alias("hour"), F.try_element_at("watched", F.lit(-1)).alias("final"), until.alias("until"),
    ))

    ended = positions.where("hour is not null").drop("final", "until").join(trades, ["symbol", "hour"])
    ended = ended.where("price >= upper or price <= lower").groupBy("symbol", "open_time", "entry_price", "upper").agg(
        F.min_by(F.struct("trade_time", "price"), order).alias("exit")
    ).select(
        "symbol", "open_time", "entry_price", F.when(F.col("exit.price") >= F.col("upper"), "target").otherwise("stop").alias("outcome"),
        F.col("exit.trade_time").alias("exit_time"), F.col("exit.price").alias("exit_price"),
    )
    over = F.col("until") <= bars.select(F.max("last")).scalar()
    rest = positions.where("hour is null").select(
        "symbol", "open_time", "entry_price", F.when(over, "timeout").otherwise("open").alias("outcome"),
        F.when(over, F.col("final.last")).alias("exit_time"), F.when(over, F.col("final.close")).alias("exit_price"),
    )
    return ended.unionByName(rest)
