"""Hourly bars: from raw exchange trades, and from repeated kline downloads.

Both are plain grouped aggregations with map-side partial aggregation, so
repeated deliveries and repeated downloads collapse before the shuffle and a
hot symbol spreads over its many hours instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.scalars import decimal_text_to_double, epoch_ms_to_timestamp, hour_start

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def trade_bars(trades: DataFrame, hours: int = 1, since: dt.datetime | None = None) -> DataFrame:
    """Hourly OHLCV bars per symbol from trades, each trade_id counted once.

    Copies of a trade differ only in ``received_at``; the hour is set by
    ``trade_time``, so late deliveries land in their own hour.  Open and close
    follow ``(trade_time, trade_id)``; volume sums non-NULL quantities (0 when
    none); ``n_trades`` counts distinct trades.

    Two aggregations: the first removes repeated deliveries keyed by
    ``(symbol, bar, trade_id)`` (balanced whatever the skew), the second folds
    the surviving trades into bars with partial aggregation before its shuffle.
    ``hours`` sets the bar length (bars start at multiples of it since the epoch);
    ``since`` keeps trades from that instant on (the filter reaches the scan).
    """
    if since is not None:
        trades = trades.where(F.col("trade_time") >= F.lit(since).cast("timestamp"))
    once = (
        trades.select("symbol", "trade_id", "trade_time", "price", "quantity")
        .withColumn("open_time", hour_start("trade_time", hours))
        .groupBy("symbol", "open_time", "trade_id")
        .agg(
            F.any_value("trade_time").alias("trade_time"),
            F.any_value("price").alias("price"),
            F.max("quantity").alias("quantity"),
        )
    )
    order = F.struct("trade_time", "trade_id")
    return once.groupBy("symbol", "open_time").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def latest_klines(klines: DataFrame) -> DataFrame:
    """One raw kline per (symbol, open_time): the row of the latest download.

    Rows of one download are identical copies, so the latest ``fetched_at``
    decides; an unfinished last bar of an earlier download gives way.
    """
    fields = [c for c in klines.columns if c not in ("symbol", "open_time")]
    return (
        klines.groupBy("symbol", "open_time")
        .agg(F.max_by(F.struct(*fields), "fetched_at").alias("k"))
        .select("symbol", "open_time", "k.*")
    )


def ingest_bars(klines: DataFrame, keep_download_fields: bool = False) -> DataFrame:
    """The current hourly bar snapshot: six typed fields per (symbol, open_time).

    With ``keep_download_fields`` the chosen row's ``close_time`` and
    ``fetched_at`` are kept too (for freshness checks).
    """
    latest = latest_klines(
        klines.select("symbol", "open_time", *BAR_COLUMNS, "close_time", "fetched_at")
    )
    cols = [
        "symbol",
        epoch_ms_to_timestamp("open_time").alias("open_time"),
        *[decimal_text_to_double(c).alias(c) for c in BAR_COLUMNS],
    ]
    if keep_download_fields:
        cols += [epoch_ms_to_timestamp("close_time").alias("close_time"), "fetched_at"]
    return latest.select(*cols)


def latest_bar_per_symbol(klines: DataFrame) -> DataFrame:
    """Each symbol's newest bar and whether it was finished when downloaded."""
    bars = ingest_bars(klines, keep_download_fields=True)
    newest = bars.groupBy("symbol").agg(
        F.max_by(F.struct("open_time", "close", "close_time", "fetched_at"), "open_time").alias("b")
    )
    return newest.select(
        "symbol",
        "b.open_time",
        "b.close",
        "b.close_time",
        "b.fetched_at",
        (F.col("b.fetched_at") > F.col("b.close_time")).alias("finished"),
    )


def kline_download_revisions(klines: DataFrame) -> DataFrame:
    """Bars whose values differ between downloads (e.g. an unfinished bar later completed)."""
    value_cols = [c for c in klines.columns if c not in ("symbol", "open_time", "fetched_at")]
    fingerprint = F.to_json(F.struct(*value_cols))
    grouped = klines.groupBy("symbol", "open_time").agg(
        F.min(fingerprint).alias("lo"),
        F.max(fingerprint).alias("hi"),
        F.count_distinct("fetched_at").alias("versions"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("last_close"),
    )
    return grouped.where(F.col("lo") != F.col("hi")).select(
        "symbol",
        epoch_ms_to_timestamp("open_time").alias("open_time"),
        "versions",
        decimal_text_to_double("first_close").alias("first_close"),
        decimal_text_to_double("last_close").alias("last_close"),
    )


def scan_klines(klines: DataFrame) -> DataFrame:
    """Every downloaded kline record typed: times as timestamps, decimal texts as doubles."""
    text_numbers = [
        "open", "high", "low", "close", "volume", "quote_asset_volume",
        "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
    ]
    typed = {c: decimal_text_to_double(c) for c in text_numbers}
    return klines.select(
        "symbol",
        epoch_ms_to_timestamp("open_time").alias("open_time"),
        *[typed[c].alias(c) for c in ["open", "high", "low", "close", "volume"]],
        epoch_ms_to_timestamp("close_time").alias("close_time"),
        typed["quote_asset_volume"].alias("quote_asset_volume"),
        F.col("number_of_trades").cast("bigint").alias("number_of_trades"),
        typed["taker_buy_base_asset_volume"].alias("taker_buy_base_asset_volume"),
        typed["taker_buy_quote_asset_volume"].alias("taker_buy_quote_asset_volume"),
        "fetched_at",
    )


LATE_AFTER_HOURS = 1  # a trade first delivered this long after it happened counts as late


def delivery_lateness(trades: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per symbol and UTC trade day: trades, late first deliveries and the worst delay in hours.

    A trade's delay is its first delivery time minus its trade time; repeated
    deliveries do not count again.  Trades are reduced per trade_id with
    partial aggregation before the per-day fold.
    """
    first = trades.groupBy("symbol", "trade_id").agg(
        F.min("trade_time").alias("trade_time"), F.min("received_at").alias("first_received")
    )
    delay_h = (F.unix_micros("first_received") - F.unix_micros("trade_time")) / 3_600_000_000
    day = F.timestamp_micros(F.unix_micros("trade_time") - F.pmod(F.unix_micros("trade_time"), F.lit(86_400_000_000)))
    return first.select("symbol", day.alias("trade_day"), delay_h.alias("_delay")).groupBy("symbol", "trade_day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(F.col("_delay") >= late_after_hours).alias("late_trades"),
        F.max("_delay").alias("max_delay_hours"),
    )


def volume_profile(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of day: the average share of the day's volume traded in that hour.

    Days whose total volume is 0 are left out.  Each (symbol, day) holds at
    most 24 bars, so the day totals are a bounded window.
    """
    micros = F.unix_micros("open_time")
    day = F.floor(micros / 86_400_000_000)
    hour = (F.pmod(micros, F.lit(86_400_000_000)) / 3_600_000_000).cast("int")
    daily = bars.select("symbol", day.alias("_day"), hour.alias("hour_of_day"), "volume")
    total = F.sum("volume").over(Window.partitionBy("symbol", "_day"))
    shares = daily.select("symbol", "_day", "hour_of_day", (F.col("volume") / total).alias("_share")).where(
        F.col("_share").isNotNull() & ~F.isnan("_share")
    )
    return shares.groupBy("symbol", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("_share").alias("avg_volume_share")
    )
