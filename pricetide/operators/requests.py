"""Prediction requests: JSON bodies of hourly bars, validated and exploded in array order.

A body is ``{"data": [{"open_time": ms, "open": .., "high": .., "low": ..,
"close": .., "volume": ..}, ...]}``.  Parsing uses Spark's JSON reader with a
declared schema, so a bad field becomes NULL (never a failed task) and text in
a number field is never converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.scalars import epoch_ms_to_timestamp

MIN_BARS = 31  # fewest bars a request needs (30 warm-up bars plus the one scored)
BAR_FIELDS = ["open_time", "open", "high", "low", "close", "volume"]
BODY_SCHEMA = "array<struct<data: array<string>>>"
BAR_SCHEMA = "struct<open_time: bigint, open: double, high: double, low: double, close: double, volume: double>"
# Only a text can start so: no other value follows a quotation mark.
QUOTED_OBJECT = r'"\s*\{'
# Standard JSON only: no NaN or Infinity, as text or bare, and no single quotes.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _elements(requests: DataFrame) -> DataFrame:
    """The bars of each body as texts; NULL unless the body is one JSON object and nothing more."""
    # Read as the only element of an array, a body with anything after its object is seen to be wrong.
    read = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), BODY_SCHEMA, STRICT)
    return requests.select("request_id", "body", read.alias("_j")).select(
        "request_id", "body", F.when(F.size("_j") == 1, F.get("_j", F.lit(0))["data"]).alias("_data")
    ).select("request_id", F.when(F.col("body").rlike(QUOTED_OBJECT), _objects_only()).otherwise(F.col("_data")).alias("_data"))


def _objects_only():
    """The elements, with NULL for those that are no objects: read as text, a quoted bar looks like a bar."""
    objects = F.transform(
        F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>"),
        lambda el: F.try_variant_get(el, "$", "map<string,variant>").isNotNull(),
    )
    return F.transform("_data", lambda el, i: F.when(F.coalesce(F.get(objects, i), F.lit(True)), el))


def scan_requests(requests: DataFrame) -> DataFrame:
    """One typed row per bar of every parseable request, ``pos`` from 0 in array order."""
    exploded = _elements(requests).where(F.col("_data").isNotNull()).select(
        "request_id", F.posexplode("_data").alias("pos", "_el")
    )
    bar = F.from_json("_el", BAR_SCHEMA, STRICT)
    return exploded.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        epoch_ms_to_timestamp(bar["open_time"]).alias("open_time"),
        *[bar[c].alias(c) for c in BAR_FIELDS[1:]],
    )


def _status(data: str = "_data"):
    bars = F.transform(data, lambda el: F.from_json(el, BAR_SCHEMA, STRICT))
    complete = F.forall(
        bars, lambda b: b.isNotNull() & F.coalesce(
            b["open_time"].isNotNull() & b["open"].isNotNull() & b["high"].isNotNull()
            & b["low"].isNotNull() & b["close"].isNotNull() & b["volume"].isNotNull(), F.lit(False))
    )
    return (
        F.when(F.col(data).isNull(), F.lit("bad_json"))
        .when(~complete, F.lit("bad_bar"))
        .when(F.size(data) < MIN_BARS, F.lit("too_few_bars"))
        .otherwise(F.lit("ok"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Status per request: bad_json, bad_bar, too_few_bars or ok, and the array length."""
    parsed = _elements(requests)
    n = F.when(F.col("_data").isNotNull(), F.size("_data")).cast("int")
    return parsed.select("request_id", n.alias("n_bars"), _status().alias("status"))


def valid_request_bars(requests: DataFrame) -> DataFrame:
    """Bars of requests whose status is ok, parsed once and exploded in array order (no join)."""
    ok = _elements(requests).where(_status() == "ok")
    exploded = ok.select("request_id", F.posexplode("_data").alias("pos", "_el"))
    bar = F.from_json("_el", BAR_SCHEMA, STRICT)
    return exploded.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        epoch_ms_to_timestamp(bar["open_time"]).alias("open_time"),
        *[bar[c].alias(c) for c in BAR_FIELDS[1:]],
    )
