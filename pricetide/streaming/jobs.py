"""Structured Streaming forms of the batch jobs.

Every stream runs ``foreachBatch`` with a checkpoint, so a restart resumes
after the last committed micro-batch.  Each handler is idempotent: it records
the micro-batch id (or the data's own batch id) with the snapshot it commits
and skips work already committed, so a replayed micro-batch changes nothing.

No watermark drops data: late trades and late corrections are folded in
whenever they arrive, by recomputing only the keys a micro-batch touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators import bars as B
from pricetide.operators import indicators as I
from pricetide.operators import merge as Mg
from pricetide.plans import bulletins as Pb
from pricetide.plans import feed as Pf
from pricetide.plans import scoring as Ps
from pricetide.sources import tables as Tb
from pricetide.session import materialise
from pricetide.sources.store import PartitionedTable, TableStore

MICRO_BATCH = "micro_batch_id"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _done(store: TableStore, table: str, batch_id: int) -> bool:
    last = store.meta(table).get(MICRO_BATCH)
    return last is not None and int(last) >= batch_id


# --- hourly bars from a trade stream ------------------------------------------------------

TRADES_SEEN, TRADE_BARS = "trades_seen", "trade_bars"


def _utc_day(ts: str):
    """Whole days since the epoch (UTC), independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")


def stream_trade_bars(spark: SparkSession, trades: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Maintain hourly bars from a trade stream; returns the bar table after the stream caught up.

    Each micro-batch adds its not-yet-seen trades to a de-duplicated trade
    table partitioned by trade day and rebuilds the bars of the days it
    touches.  Of both tables only these days are read and replaced; a trade
    arriving days late still lands in its own hour and copies count once.
    """
    seen_schema = T.StructType([*Tb.TRADES.fields, T.StructField("day", T.IntegerType())])
    seen = PartitionedTable(spark, f"{store_root}/{TRADES_SEEN}", "day", seen_schema)
    bar_schema = B.trade_bars(spark.createDataFrame([], Tb.TRADES)).withColumn("day", F.lit(0)).schema
    bars = PartitionedTable(spark, f"{store_root}/{TRADE_BARS}", "day", bar_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = bars.meta().get(MICRO_BATCH)
        if last is not None and int(last) >= batch_id:
            return
        batch = materialise(batch.withColumn("day", _utc_day("trade_time")))
        day_trades = materialise(seen.read(like=batch).unionByName(batch).dropDuplicates(["day", "trade_id"]))
        seen.commit({}, day_trades)
        rebuilt = B.trade_bars(day_trades.drop("day")).withColumn("day", _utc_day("open_time"))
        bars.commit({MICRO_BATCH: batch_id}, rebuilt)

    run_available(trades, handle, checkpoint)
    return bars.read().drop("day")


# --- trend features from a kline-download stream -----------------------------------------

LATEST_KLINES, BAR_COUNTS, FEATURES = "latest_klines", "bar_counts", "trend_features"
SPAN = "span"  # the tables are partitioned by spans of as many hours as an indicator chunk has rows
#: Bars before a row that its features depend on: older ones no longer show in a double.
REACH = I.CHUNK_ROWS + I.WARMUP


def _recomputed_spans(batch: DataFrame, counts: DataFrame) -> DataFrame:
    """(symbol, first, start): the first span whose features change, and where the bars they need start.

    The bar before the earliest new one gets a new label, so its span changes too.
    """
    ahead = Window.partitionBy("symbol").orderBy(F.desc(SPAN))
    touched = batch.groupBy("symbol").agg(F.min(SPAN).alias("_touched"))
    earlier = (
        counts.join(touched, "symbol").where(F.col(SPAN) < F.col("_touched"))
        .withColumn("_bars", F.sum("bars").over(ahead) - F.first("bars").over(ahead))
        .groupBy("symbol").agg(
            F.max(SPAN).alias("first"),
            F.coalesce(F.max(F.when(F.col("_bars") >= REACH, F.col(SPAN))), F.min(SPAN)).alias("start"),
        )
    )
    return touched.join(earlier, "symbol", "left").select(
        "symbol", F.coalesce("first", "_touched").alias("first"), F.coalesce("start", "_touched").alias("start")
    )


def stream_trend_features(spark: SparkSession, klines: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Keep trend features current as kline downloads arrive; returns the feature table.

    A download replaces the bars it repeats (latest fetched_at wins).  The
    latest klines and the features are partitioned by spans of time.  A
    micro-batch merges only the spans it brings bars for, and recomputes its
    symbols from the span of the bar before its earliest one on, so the cost of
    new bars does not grow with a symbol's history.
    """
    kline_schema = T.StructType([*Tb.KLINES.fields, T.StructField(SPAN, T.IntegerType())])
    latest = PartitionedTable(spark, f"{store_root}/{LATEST_KLINES}", SPAN, kline_schema)
    counts_schema = spark.createDataFrame([], f"symbol string, bars bigint, {SPAN} int").schema
    counts = PartitionedTable(spark, f"{store_root}/{BAR_COUNTS}", SPAN, counts_schema)
    empty_bars = B.ingest_bars(spark.createDataFrame([], Tb.KLINES))
    feature_schema = I.trend_features(empty_bars).withColumn(SPAN, F.lit(0)).schema
    features = PartitionedTable(spark, f"{store_root}/{FEATURES}", SPAN, feature_schema)
    span = F.floor(F.col("open_time") / (3_600_000 * I.CHUNK_ROWS)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if features.meta().get(MICRO_BATCH, -1) >= batch_id:
            return
        batch = materialise(batch.withColumn(SPAN, span))
        merged = materialise(
            B.latest_klines(latest.read(like=batch).unionByName(batch)).select(*kline_schema.fieldNames())
        )
        latest.commit({}, merged)
        counts.commit({}, merged.groupBy("symbol", SPAN).agg(F.count(F.lit(1)).alias("bars")))
        spans = materialise(_recomputed_spans(batch, counts.read()))
        start = spans.agg(F.min("start")).first()[0]
        if start is None:
            return
        bars = latest.read().where(F.col(SPAN) >= start).join(spans, "symbol").where(F.col(SPAN) >= F.col("start"))
        rebuilt = I.trend_features(B.ingest_bars(bars.select(*Tb.KLINES.fieldNames()))).withColumn(
            SPAN, I.hourly_block("open_time").cast("int")
        )
        changed = materialise(rebuilt.join(spans, "symbol").where(F.col(SPAN) >= F.col("first")))
        others = features.read(like=changed).join(spans, "symbol", "left").where(
            F.col("first").isNull() | (F.col(SPAN) < F.col("first"))
        )
        names = feature_schema.fieldNames()
        features.commit({MICRO_BATCH: batch_id}, others.select(*names).unionByName(changed.select(*names)))

    run_available(klines, handle, checkpoint)
    return features.read().drop(SPAN)


# --- bulletin files as they land ----------------------------------------------------------

BULLETIN_RESULTS = "bulletin_results"


def stream_bulletins(spark: SparkSession, listings: DataFrame,
                     cells: DataFrame | Callable[[DataFrame], DataFrame], input_folder: str,
                     store_root: str, checkpoint: str, now: dt.datetime,
                     landing_dir: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Load bulletin files as their listings arrive, each file exactly once.

    Files of one micro-batch are decided as if loaded one at a time in order
    of (modified_at, file_name); files already logged are never read.  A stop at
    any step changes nothing: the repeated micro-batch goes on with the files and
    decisions that it had written.
    ``cells`` is a cell table, or a function decoding the cells of a listing
    (e.g. :func:`pricetide.sources.landed.decode_listed_files` over a
    :func:`~pricetide.sources.landed.landing_stream`).
    """
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    Pb.ensure_bulletin_tables(store)
    schema = "file_name string, status string, row_count int, skipped int, rejected int, archived boolean"
    store.create_if_absent(BULLETIN_RESULTS, spark.createDataFrame([], schema).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _done(store, BULLETIN_RESULTS, batch_id):
            return
        result = Pb.load_bulletin_files(
            spark, lambda: Mg.new_files(batch, store.read(Pb.LOG_TABLE)), cells, store, now, landing_dir, archive_dir,
            precedence=("modified_at", "source_file"), sequential=True, run=f"micro-batch {batch_id}",
        )
        earlier = store.read(BULLETIN_RESULTS).join(result.select("file_name"), "file_name", "left_anti")
        store.commit(BULLETIN_RESULTS, earlier.unionByName(result), {MICRO_BATCH: batch_id})

    run_available(listings, handle, checkpoint)
    return store.read(BULLETIN_RESULTS)


# --- price-feed batches as they arrive ----------------------------------------------------

APPLIED, LATEST = "applied_micro_batch", "latest_micro_batch"


def stream_price_feed(spark: SparkSession, records: DataFrame, input_folder: str, store_root: str,
                      checkpoint: str, now: dt.datetime) -> DataFrame:
    """Upsert feed batches as they arrive; the table records the last batch applied.

    A feed batch may be spread over several micro-batches, so these only store
    their rows.  Whole batches are applied in order once the stream has caught
    up.  Rows of a batch that was applied in an earlier run come too late and
    are kept in the quarantine table.
    """
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    Pf.ensure_feed_tables(store)

    schema = T.StructType([*records.schema.fields, T.StructField(MICRO_BATCH, T.LongType())])
    pending = PartitionedTable(spark, f"{store.root}/feed_pending", MICRO_BATCH, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pending.commit({LATEST: batch_id}, batch.withColumn(MICRO_BATCH, F.lit(batch_id).cast("bigint")))

    run_available(records, handle, checkpoint)
    latest, done = pending.meta().get(LATEST, -1), Pf.target_table(store).meta()
    if latest > done.get(APPLIED, -1):
        rows = pending.read().where(F.col(MICRO_BATCH) > done.get(APPLIED, -1)).drop(MICRO_BATCH)
        last = done.get(Pf.LAST_BATCH)
        late = None if last is None else rows.where(F.col("batch_id") <= last)
        Pf.apply_feed_batches(spark, store, rows, now, last, late, {APPLIED: latest})
    return Pf.read_target(store)


# --- prediction requests as they arrive ---------------------------------------------------

RESPONSES = "responses"


def stream_score_requests(spark: SparkSession, requests: DataFrame, runs: DataFrame, store_root: str,
                          checkpoint: str) -> DataFrame:
    """Score requests as they arrive, each exactly once, with the model loaded once per run.

    A micro-batch's responses and its number are committed together, so a
    repeated micro-batch is known by its number and earlier responses are never
    read.  Of a request that was sent again later, the first response counts.
    """
    response = "request_id bigint, status string, prediction int, prediction_meaning string"
    schema = spark.createDataFrame([], f"{response}, {MICRO_BATCH} bigint").schema
    responses = PartitionedTable(spark, f"{store_root}/{RESPONSES}", MICRO_BATCH, schema)
    scorer = Ps.RequestScorer(runs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if responses.meta().get(LATEST, -1) < batch_id:
            scored = scorer.score(batch).withColumn(MICRO_BATCH, F.lit(batch_id).cast("bigint"))
            responses.commit({LATEST: batch_id}, scored)

    run_available(requests, handle, checkpoint)
    answer = F.struct("status", "prediction", "prediction_meaning")
    first = responses.read().groupBy("request_id").agg(F.min_by(answer, MICRO_BATCH).alias("answer"))
    return first.select("request_id", "answer.*")
