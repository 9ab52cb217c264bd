"""Market-data jobs: hourly bars, trend indicators and their hand-off files.

Each public function takes a SparkSession and the folder holding the input
tables and returns a lazy DataFrame.  Where a job writes files (snapshots,
hand-offs), it writes under a fresh folder in the session's shared work area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import bars as B
from pricetide.operators import indicators as I
from pricetide.operators import positions as Po
from pricetide.session import work_dir
from pricetide.sources import snapshots as S
from pricetide.sources.tables import read_table


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.ingest_bars(read_table(spark, folder, "klines"))


def _indicators(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Some indicators of every bar; only closing prices are read for them."""
    table = I.indicator_table(_bars(spark, folder).select("symbol", "open_time", "close"))
    return table.select("symbol", "open_time", "close", *names)


def trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from raw trades, each trade counted once."""
    return B.trade_bars(read_table(spark, folder, "trades"))


def trade_trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trend features and next-bar labels for every symbol, from bars built out of trades."""
    bars = B.trade_bars(read_table(spark, folder, "trades")).drop("n_trades")
    return I.trend_features(bars)


def sma_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """10- and 30-bar simple moving averages of the close for every bar."""
    return _indicators(spark, folder, "SMA_10", "SMA_30")


def rsi_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Wilder's 14-bar RSI over the whole history of every symbol."""
    return _indicators(spark, folder, "RSI")


def next_hour_labels(spark: SparkSession, folder: str) -> DataFrame:
    """1 when the next bar of the same symbol closes strictly higher, else 0."""
    return _indicators(spark, folder, "target")


def build_trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """SMA 10, SMA 30, Wilder RSI 14 and next-bar label per symbol, warm-up rows dropped."""
    return I.trend_features(_bars(spark, folder))


def chronological_split(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """Each symbol's feature rows split by time; the last fifth is the test set."""
    return I.chronological_split(_bars(spark, folder), test_size).select(
        "symbol", "open_time", "split"
    )


def assemble_trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows as the model's input vector in the fixed training order."""
    return I.assemble_features(I.trend_features(_bars(spark, folder)))


def trade_delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and trade day: trades, late first deliveries (1 hour or more) and the worst delay."""
    return B.delivery_lateness(read_table(spark, folder, "trades"))


def position_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How a position bought at each bar's close would have ended: target, stop, timeout or still open."""
    return Po.position_outcomes(read_table(spark, folder, "trades"))


def kline_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC hour of day, the average share of the day's volume (when each market trades)."""
    return B.volume_profile(_bars(spark, folder))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing hours between consecutive downloaded bars of each symbol (outages)."""
    return I.series_gaps(_bars(spark, folder))


def latest_bar_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest bar and whether it was finished when downloaded."""
    return B.latest_bar_per_symbol(read_table(spark, folder, "klines"))


def kline_download_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose values changed between downloads."""
    return B.kline_download_revisions(read_table(spark, folder, "klines"))


def scan_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Every downloaded kline typed, copies included."""
    return B.scan_klines(read_table(spark, folder, "klines"))


def ingest_bars_job(spark: SparkSession, klines_folder: str, out_path: str,
                    now: dt.datetime | None = None) -> DataFrame:
    """Klines to the current bar snapshot, written as a headed CSV folder at ``out_path``.

    The snapshot replaces any previous one whole, so a rerun gives the same
    rows.  ``now`` is the run time; the snapshot itself carries no run stamp.
    """
    bars = _bars(spark, klines_folder)
    S.write_csv(bars, out_path)
    return bars


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The current hourly bar snapshot per symbol (also written as CSV)."""
    return ingest_bars_job(spark, folder, work_dir(spark, "bar-snapshot"))


def read_bar_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The bar snapshot written as headed CSV, read back with a declared schema."""
    path = work_dir(spark, "bar-snapshot")
    ingest_bars_job(spark, folder, path)
    return S.read_csv(spark, path, S.BAR_SNAPSHOT)


def features_json_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """The trend feature table written as JSON lines and read back without loss."""
    path = work_dir(spark, "features-json")
    S.write_json_lines(I.trend_features(_bars(spark, folder)), path)
    return S.read_json_lines(spark, path, S.TREND_FEATURES)


# Expected results of the deterministic market jobs, as DuckDB SQL over the raw tables.

HOURLY_BARS_FROM_TRADES_SQL = """
WITH once AS (
  SELECT symbol, trade_id, any_value(trade_time) AS trade_time,
         any_value(price) AS price, max(quantity) AS quantity
  FROM trades GROUP BY symbol, trade_id
)
SELECT symbol,
       to_timestamp(floor(epoch(trade_time) / 3600) * 3600) AS open_time,
       arg_min(price, (epoch_us(trade_time), trade_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (epoch_us(trade_time), trade_id)) AS close,
       coalesce(sum(quantity), 0)::DOUBLE AS volume,
       count(*)::BIGINT AS n_trades
FROM once GROUP BY 1, 2
"""

POSITION_OUTCOMES_SQL = """
WITH once AS (
  SELECT DISTINCT symbol, trade_id, trade_time, price FROM trades
),
positions AS (
  SELECT symbol, to_timestamp(floor(epoch(trade_time) / 3600) * 3600) AS open_time,
         arg_max(price, (epoch_us(trade_time), trade_id)) AS entry_price
  FROM once GROUP BY 1, 2
),
watched AS (
  SELECT p.*, t.trade_id, t.trade_time, t.price,
         CASE WHEN t.price >= entry_price * 1.02::DOUBLE THEN 'target' WHEN t.price <= entry_price * 0.98::DOUBLE THEN 'stop' END AS ends
  FROM positions p LEFT JOIN once t
    ON t.symbol = p.symbol AND t.trade_time >= open_time + INTERVAL 1 HOUR AND t.trade_time < open_time + INTERVAL 25 HOUR
),
found AS (
  SELECT symbol, open_time, entry_price,
         first({'outcome': ends, 'at': trade_time, 'price': price} ORDER BY trade_time, trade_id) FILTER (WHERE ends IS NOT NULL) AS hit,
         last({'at': trade_time, 'price': price} ORDER BY trade_time, trade_id) AS final,
         open_time + INTERVAL 25 HOUR > (SELECT max(trade_time) FROM trades) AS unfinished
  FROM watched GROUP BY ALL
)
SELECT symbol, open_time, entry_price,
       coalesce(hit.outcome, CASE WHEN unfinished THEN 'open' ELSE 'timeout' END) AS outcome,
       CASE WHEN hit IS NOT NULL THEN hit.at WHEN NOT unfinished THEN final.at END AS exit_time,
       CASE WHEN hit IS NOT NULL THEN hit.price WHEN NOT unfinished THEN final.price END AS exit_price
FROM found
"""

_BARS_CTE = """
bars AS (
  SELECT symbol, make_timestamptz(open_time * 1000) AS open_time,
         arg_max(open, fetched_at)::DOUBLE AS open, arg_max(high, fetched_at)::DOUBLE AS high,
         arg_max(low, fetched_at)::DOUBLE AS low, arg_max(close, fetched_at)::DOUBLE AS close,
         arg_max(volume, fetched_at)::DOUBLE AS volume
  FROM klines GROUP BY symbol, klines.open_time
)"""

# Wilder RSI as a recursive walk over each series, the sequential definition.
_INDICATORS_CTE = _BARS_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time) - 1 AS pos,
         greatest(close - lag(close) OVER (PARTITION BY symbol ORDER BY open_time), 0) AS gain,
         greatest(lag(close) OVER (PARTITION BY symbol ORDER BY open_time) - close, 0) AS loss
  FROM bars
),
seeded AS (
  SELECT *, avg(gain) OVER w14 AS g0, avg(loss) OVER w14 AS l0
  FROM numbered WINDOW w14 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
walk(symbol, pos, g, l) AS (
  SELECT symbol, pos, g0, l0 FROM seeded WHERE pos = 14
  UNION ALL
  SELECT s.symbol, s.pos, (13 * w.g + s.gain) / 14, (13 * w.l + s.loss) / 14
  FROM walk w JOIN seeded s ON s.symbol = w.symbol AND s.pos = w.pos + 1
),
indicators AS (
  SELECT n.symbol, n.open_time, n.open, n.high, n.low, n.close, n.volume, n.pos,
         CASE WHEN n.pos >= 9 THEN avg(n.close) OVER (PARTITION BY n.symbol ORDER BY n.pos
              ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS SMA_10,
         CASE WHEN n.pos >= 29 THEN avg(n.close) OVER (PARTITION BY n.symbol ORDER BY n.pos
              ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS SMA_30,
         CASE WHEN w.g + w.l < 1e-8 THEN 0.0 ELSE 100 * w.g / (w.g + w.l) END AS RSI,
         coalesce((lead(n.close) OVER (PARTITION BY n.symbol ORDER BY n.pos) > n.close)::INT, 0) AS target
  FROM numbered n LEFT JOIN walk w ON w.symbol = n.symbol AND w.pos = n.pos
)"""

SMA_SQL = "WITH" + _BARS_CTE + """
SELECT symbol, open_time, close,
       CASE WHEN count(*) OVER w10 = 10 THEN avg(close) OVER w10 END AS SMA_10,
       CASE WHEN count(*) OVER w30 = 30 THEN avg(close) OVER w30 END AS SMA_30
FROM bars
WINDOW w10 AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

RSI_SQL = "WITH RECURSIVE" + _INDICATORS_CTE + """
SELECT symbol, open_time, close, RSI FROM indicators
"""

NEXT_BAR_LABEL_SQL = "WITH" + _BARS_CTE + """
SELECT symbol, open_time, close,
       coalesce((lead(close) OVER (PARTITION BY symbol ORDER BY open_time) > close)::INT, 0) AS target
FROM bars
"""

TREND_FEATURES_SQL = "WITH RECURSIVE" + _INDICATORS_CTE + """
SELECT symbol, open_time, open, high, low, close, volume, SMA_10, SMA_30, RSI, target
FROM indicators WHERE pos >= 29
"""

CHRONOLOGICAL_SPLIT_SQL = "WITH RECURSIVE" + _INDICATORS_CTE + """,
rows_ AS (
  SELECT symbol, open_time, pos - 29 AS k, count(*) OVER (PARTITION BY symbol) AS n
  FROM indicators WHERE pos >= 29
)
SELECT symbol, open_time, CASE WHEN k >= n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM rows_
"""

TRADE_DELIVERY_LATENESS_SQL = """
WITH first AS (
  SELECT symbol, trade_id, min(trade_time) AS trade_time, min(received_at) AS first_received
  FROM trades GROUP BY symbol, trade_id
)
SELECT symbol, to_timestamp(floor(epoch(trade_time) / 86400) * 86400) AS trade_day, count(*) AS n_trades,
       count(*) FILTER (WHERE (epoch_us(first_received) - epoch_us(trade_time)) / 3600000000.0 >= 1) AS late_trades,
       max((epoch_us(first_received) - epoch_us(trade_time)) / 3600000000.0) AS max_delay_hours
FROM first GROUP BY 1, 2
"""

KLINE_VOLUME_PROFILE_SQL = "WITH" + _BARS_CTE + """,
shares AS (
  SELECT symbol, floor((epoch(open_time) % 86400) / 3600) AS hour_of_day,
         volume / sum(volume) OVER (PARTITION BY symbol, floor(epoch(open_time) / 86400)) AS share
  FROM bars
)
SELECT symbol, hour_of_day::INT AS hour_of_day, count(*) AS n_days, avg(share) AS avg_volume_share
FROM shares WHERE share IS NOT NULL AND NOT isnan(share) GROUP BY symbol, hour_of_day
"""

BAR_GAPS_SQL = "WITH" + _BARS_CTE + """,
stepped AS (
  SELECT symbol, open_time, lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS prev FROM bars
)
SELECT symbol, prev + INTERVAL 1 HOUR AS gap_start, open_time - INTERVAL 1 HOUR AS gap_end,
       (epoch(open_time - prev) / 3600)::BIGINT - 1 AS missing_bars
FROM stepped WHERE (epoch(open_time - prev) / 3600)::BIGINT - 1 > 0
"""

LATEST_BAR_SQL = """
WITH latest AS (
  SELECT symbol, open_time, arg_max(close, fetched_at) AS close,
         arg_max(close_time, fetched_at) AS close_time, max(fetched_at) AS fetched_at
  FROM klines GROUP BY symbol, open_time
)
SELECT symbol, make_timestamptz(arg_max(open_time, open_time) * 1000) AS open_time,
       arg_max(close, open_time)::DOUBLE AS close,
       make_timestamptz(arg_max(close_time, open_time) * 1000) AS close_time,
       arg_max(fetched_at, open_time) AS fetched_at,
       arg_max(fetched_at, open_time) > make_timestamptz(arg_max(close_time, open_time) * 1000) AS finished
FROM latest GROUP BY symbol
"""

KLINE_REVISIONS_SQL = """
SELECT symbol, make_timestamptz(open_time * 1000) AS open_time,
       count(DISTINCT fetched_at) AS versions,
       arg_min(close, fetched_at)::DOUBLE AS first_close,
       arg_max(close, fetched_at)::DOUBLE AS last_close
FROM klines GROUP BY symbol, open_time
HAVING count(DISTINCT (open, high, low, close, volume, close_time, quote_asset_volume,
       number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore)) > 1
"""

BAR_SNAPSHOT_SQL = "WITH" + _BARS_CTE + " SELECT * FROM bars"

SCAN_KLINES_SQL = """
SELECT symbol, make_timestamptz(open_time * 1000) AS open_time,
       TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
       TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
       TRY_CAST(volume AS DOUBLE) AS volume,
       make_timestamptz(close_time * 1000) AS close_time,
       TRY_CAST(quote_asset_volume AS DOUBLE) AS quote_asset_volume,
       number_of_trades::BIGINT AS number_of_trades,
       TRY_CAST(taker_buy_base_asset_volume AS DOUBLE) AS taker_buy_base_asset_volume,
       TRY_CAST(taker_buy_quote_asset_volume AS DOUBLE) AS taker_buy_quote_asset_volume,
       fetched_at
FROM klines
"""

TRADE_TREND_FEATURES_SQL = TREND_FEATURES_SQL.replace(
    _BARS_CTE,
    """
bars AS (
  SELECT symbol, open_time, open, high, low, close, volume FROM ("""
    + HOURLY_BARS_FROM_TRADES_SQL.replace("WITH once AS", "WITH once2 AS").replace("FROM once ", "FROM once2 ")
    + """)
)""",
)
