"""Declared schemas of the raw input tables and a reader that applies them.

Every source is read with an explicit schema; nothing is inferred, so a
changed upstream file fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRADES = _struct(
    ("trade_id", _L), ("symbol", _S), ("trade_time", _TS), ("price", _D),
    ("quantity", _D), ("buyer_is_maker", _B), ("received_at", _TS),
)

# The exchange's twelve positional kline fields, named, plus our download time.
KLINES = _struct(
    ("symbol", _S), ("open_time", _L), ("open", _S), ("high", _S), ("low", _S),
    ("close", _S), ("volume", _S), ("close_time", _L), ("quote_asset_volume", _S),
    ("number_of_trades", _L), ("taker_buy_base_asset_volume", _S),
    ("taker_buy_quote_asset_volume", _S), ("ignore", _S), ("fetched_at", _TS),
)

# Source field names of the price service are kept as received.
FEED_RECORDS = _struct(
    ("batch_id", _L), ("received_at", _TS), ("codProducto", _I), ("producto", _S),
    ("ciudad", _S), ("fechaCaptura", _S), ("precioPromedio", _S),
)

FEED_PRICES = _struct(
    ("id", _L), ("product_code", _I), ("product_name", _S), ("city_name", _S),
    ("capture_date", T.DateType()), ("average_price", T.DecimalType(10, 2)),
    ("created_at", _TS),
)

FEED_STAGING = _struct(
    ("product_code", _I), ("product_name", _S), ("city_name", _S),
    ("capture_date", T.DateType()), ("average_price", _D),
)

LANDING_FILES = _struct(("file_name", _S), ("size_bytes", _L), ("modified_at", _TS))

BULLETIN_CELLS = _struct(("file_name", _S), ("row_idx", _I), ("col_idx", _I), ("value", _S))

INGESTION_LOG = _struct(
    ("id", _L), ("file_name", _S), ("status", _S), ("processed_at", _TS),
    ("finished_at", _TS), ("row_count", _I), ("error_message", _S),
)

WHOLESALE_PRICES = _struct(
    ("id", _L), ("product_name", _S), ("city_name", _S), ("report_date", T.DateType()),
    ("price", T.DecimalType(10, 2)), ("variation", _D), ("source_file", _S),
)

SCORE_REQUESTS = _struct(("request_id", _L), ("received_at", _TS), ("body", _S))

RUNS = _struct(
    ("run_id", _S), ("experiment", _S), ("run_name", _S), ("parent_run_id", _S),
    ("start_time", _TS), ("end_time", _TS), ("status", _S),
    ("params", T.MapType(_S, _S)), ("metrics", T.MapType(_S, _D)),
    ("tags", T.MapType(_S, _S)), ("model_path", _S),
)

# The thirteen wine measurements, in their customary order.
LAB_FEATURES = [
    "alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols",
    "flavanoids", "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue",
    "od280_od315_of_diluted_wines", "proline",
]

LAB_SAMPLES = _struct(
    ("sample_id", _L), ("lot_id", _L), *[(c, _D) for c in LAB_FEATURES], ("target", _I)
)

SCHEMAS: dict[str, T.StructType] = {
    "trades": TRADES,
    "klines": KLINES,
    "feed_records": FEED_RECORDS,
    "feed_prices": FEED_PRICES,
    "landing_files": LANDING_FILES,
    "bulletin_cells": BULLETIN_CELLS,
    "ingestion_log": INGESTION_LOG,
    "wholesale_prices": WHOLESALE_PRICES,
    "score_requests": SCORE_REQUESTS,
    "runs": RUNS,
    "lab_samples": LAB_SAMPLES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (inferred only for unknown tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None,
               where: str | None = None) -> DataFrame:
    """Chosen columns of a stored table under a predicate; both reach the Parquet scan."""
    df = read_table(spark, folder, name)
    if where:
        df = df.where(where)
    return df.select(*columns) if columns else df
