"""Batch scoring of prediction requests with the production-candidate trend model.

All requests are scored in one plan: bodies are validated and exploded in
array order, each request's features come from its own bars only (its RSI
restarts at its first bar), and the last feature row of each request is
scored.  An invalid request is a row with status ``invalid``, not an error;
a missing model is an error raised before any scoring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.scalars import trend_meaning
from pricetide.operators import indicators as I
from pricetide.operators import requests as Rq
from pricetide.operators.boosting import BoostedTrees
from pricetide.plans.models import tagged_model_path
from pricetide.sources import tables as Tb
from pricetide.sources.snapshots import write_json_lines


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return Tb.read_table(spark, folder, "score_requests")


def scan_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per bar of every parseable request, in array order."""
    return Rq.scan_requests(_requests(spark, folder))


def validate_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's status: ok, or the first reason it must be refused."""
    return Rq.validate_requests(_requests(spark, folder))


def last_feature_rows(requests: DataFrame) -> DataFrame:
    """For every valid request, the trend features of its last bar computed from its own bars."""
    # Array positions already number each request's bars, so no numbering pass is needed.
    bars = Rq.valid_request_bars(requests).withColumn("_pos", F.col("pos").cast("bigint"))
    feats = I.compute_indicators(bars, ["request_id"])
    cols = ["open_time", "open", "high", "low", "close", "volume", "SMA_10", "SMA_30", "RSI"]
    last = feats.groupBy("request_id").agg(F.max_by(F.struct(*cols), "pos").alias("r"))
    return last.select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def request_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last feature row of every valid request, the row a model scores."""
    return last_feature_rows(_requests(spark, folder))


class RequestScorer:
    """The production-candidate model, loaded once, applied to any frame of requests."""

    def __init__(self, runs: DataFrame):
        self.run_id, path = tagged_model_path(runs)
        self.model = BoostedTrees(path)

    def score(self, requests: DataFrame) -> DataFrame:
        """Status, predicted class and meaning per request."""
        scored = self.model.transform(last_feature_rows(requests)).select(
            "request_id", F.col("prediction").cast("int").alias("prediction")
        )
        status = Rq.validate_requests(requests).select(
            "request_id", F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.lit("invalid")).alias("status")
        )
        out = status.join(scored, "request_id", "left")
        return out.select(
            "request_id", "status", "prediction", trend_meaning("prediction").alias("prediction_meaning")
        )


def score_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Status, predicted class and meaning per request with the production-candidate model."""
    return RequestScorer(runs).score(requests)


def request_outcomes_by_day(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per UTC day: requests by status, and the share of the answered ones that got an upward trend."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    answers = score_requests(requests, runs).select("request_id", (F.col("prediction") == 1).alias("_up"))
    checked = Rq.validate_requests(requests).select("request_id", F.col("status").alias("_status"))
    counts = [F.count_if(F.col("_status") == s).alias(s) for s in ("ok", "bad_json", "bad_bar", "too_few_bars")]
    return (
        requests.select("request_id", day.alias("day")).join(checked, "request_id").join(answers, "request_id")
        .groupBy("day").agg(F.count(F.lit(1)).alias("requests"), *counts, F.count_if("_up").alias("_up"))
        .withColumn("trend_up_share", F.try_divide("_up", "ok")).drop("_up")
    )


def score_trend_requests_job(spark: SparkSession, input_folder: str, runs: DataFrame, out_path: str,
                             now: dt.datetime | None = None) -> DataFrame:
    """Score every request and write the responses as JSON lines to ``out_path``."""
    responses = score_requests(_requests(spark, input_folder), runs)
    stamped = responses.withColumn("scored_at", F.lit(now).cast("timestamp") if now else F.current_timestamp())
    write_json_lines(stamped, out_path)
    return responses


# --- expected results as DuckDB SQL --------------------------------------------------------------

_PARSED_CTE = """
parsed AS (
  SELECT request_id,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
         THEN json_extract(body, '$.data') END AS data
  FROM score_requests
),
elements AS (
  SELECT request_id, pos - 1 AS pos, el
  FROM (SELECT request_id, unnest(range(1, json_array_length(data)::BIGINT + 1)) AS pos, data FROM parsed WHERE data IS NOT NULL)
  CROSS JOIN LATERAL (SELECT json_extract(data, '$[' || (pos - 1) || ']') AS el)
),
bars AS (
  SELECT request_id, pos::INT AS pos,
    CASE WHEN json_type(el, '$.open_time') IN ('UBIGINT', 'BIGINT') THEN json_extract(el, '$.open_time')::BIGINT END AS open_ms,
    CASE WHEN json_type(el, '$.open') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(el, '$.open')::DOUBLE END AS open,
    CASE WHEN json_type(el, '$.high') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(el, '$.high')::DOUBLE END AS high,
    CASE WHEN json_type(el, '$.low') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(el, '$.low')::DOUBLE END AS low,
    CASE WHEN json_type(el, '$.close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(el, '$.close')::DOUBLE END AS close,
    CASE WHEN json_type(el, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(el, '$.volume')::DOUBLE END AS volume
  FROM elements
)"""

SCAN_REQUESTS_SQL = "WITH" + _PARSED_CTE + """
SELECT request_id, pos, make_timestamp(open_ms * 1000) AS open_time, open, high, low, close, volume FROM bars"""

VALIDATE_REQUESTS_SQL = "WITH" + _PARSED_CTE + """,
flags AS (
  SELECT request_id, bool_and(open_ms IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                              AND close IS NOT NULL AND volume IS NOT NULL) AS complete
  FROM bars GROUP BY request_id
)
SELECT p.request_id, json_array_length(p.data)::INT AS n_bars,
  CASE WHEN p.data IS NULL THEN 'bad_json'
       WHEN NOT coalesce(f.complete, true) THEN 'bad_bar'
       WHEN json_array_length(p.data) < 31 THEN 'too_few_bars' ELSE 'ok' END AS status
FROM parsed p LEFT JOIN flags f USING (request_id)"""
