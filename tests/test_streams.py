"""Each stream, fed in several micro-batches and restarted midway, ends equal to its batch job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same, spark_frame
from pricetide.operators import bars as B
from pricetide.operators import indicators as I
from pricetide.plans import feed as Pf
from pricetide.sources import tables as Tb
from pricetide.streaming import jobs


def land(spark, df, order, chunks=3, path=None, upto=None):
    """Write ``df`` as ``chunks`` files in increasing ``order`` (file times follow arrival).

    ``upto`` lands only the first chunks (the rest can be landed later into ``path``).
    """
    path = path or tempfile.mkdtemp(prefix="landing-")
    value = F.unix_micros(order) if dict(df.dtypes)[order] == "timestamp" else F.col(order)
    cuts = df.select(value.cast("double").alias("v")).approxQuantile("v", [i / chunks for i in range(1, chunks)], 0.0)
    tagged = df.withColumn("_c", sum((F.when(value > c, 1).otherwise(0) for c in cuts), F.lit(0)))
    first, last = (0, chunks) if upto is None else upto
    for i in range(first, last):
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(path)
    return path


def stream_of(spark, path, table, max_files=1):
    return spark.readStream.schema(Tb.SCHEMAS[table]).option("maxFilesPerTrigger", max_files).parquet(path)


def test_trade_bar_stream_equals_batch_and_survives_restart(spark, sf0001):
    trades = Tb.read_table(spark, sf0001, "trades")
    path = land(spark, trades, "received_at", upto=(0, 2))
    root = tempfile.mkdtemp(prefix="stream-bars-")
    ckpt = os.path.join(root, "_checkpoint")
    # The stream stops after the first files; more land; it restarts from its checkpoint.
    jobs.stream_trade_bars(spark, stream_of(spark, path, "trades"), root, ckpt)
    land(spark, trades, "received_at", path=path, upto=(2, 3))
    got = jobs.stream_trade_bars(spark, stream_of(spark, path, "trades"), root, ckpt)
    assert_same(spark_frame(got), spark_frame(B.trade_bars(trades)), ["symbol", "open_time"])


def test_trend_feature_stream_equals_batch(spark, sf0001):
    klines = Tb.read_table(spark, sf0001, "klines")
    path = land(spark, klines, "fetched_at")
    root = tempfile.mkdtemp(prefix="stream-features-")
    got = jobs.stream_trend_features(spark, stream_of(spark, path, "klines"), root, os.path.join(root, "_ck"))
    want = I.trend_features(B.ingest_bars(klines))
    assert_same(spark_frame(got.select(*want.columns)), spark_frame(want), ["symbol", "open_time"])


def test_new_bars_leave_old_features_alone(spark, tmp_path):
    """A long history, then a new bar, a revised bar and a bar after a long gap."""
    hour, downloads = 3_600_000, f"{tmp_path}/klines"
    begin = 200 * I.CHUNK_ROWS * hour

    def download(symbol, hours, day, factor=1.0):
        price = (F.lit(100) + F.pmod(F.xxhash64("id", F.lit(symbol)), F.lit(50)) * factor).cast("string")
        given = {"symbol": F.lit(symbol), "open_time": F.lit(begin) + F.col("id") * hour, "fetched_at": F.lit(dt.datetime(2024, 1, day)),
                 "open": price, "high": price, "low": price, "close": price, "volume": price}
        rows = spark.range(*hours).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in Tb.KLINES.fields])
        rows.coalesce(1).write.mode("append").parquet(downloads)

    def caught_up():
        got = jobs.stream_trend_features(spark, stream_of(spark, downloads, "klines"), f"{tmp_path}/s", f"{tmp_path}/ck")
        want = I.trend_features(B.ingest_bars(spark.read.parquet(downloads)))
        assert_same(spark_frame(got.select(*want.columns)), spark_frame(want), ["symbol", "open_time"])
        data = f"{tmp_path}/s/{jobs.FEATURES}/data"
        newest = max(os.listdir(data), key=lambda name: int(name.split("=")[1]))
        return {name for name in os.listdir(os.path.join(data, newest)) if name.startswith("span=")}

    download("A", (0, 4 * I.CHUNK_ROWS), 1)
    download("B", (0, 40), 2)
    assert caught_up() == {"span=200"}  # the second download replaces only the first span
    download("A", (4 * I.CHUNK_ROWS, 4 * I.CHUNK_ROWS + 1), 3)
    assert caught_up() == {"span=203", "span=204"}
    download("B", (5 * I.CHUNK_ROWS, 5 * I.CHUNK_ROWS + 3), 4)
    download("A", (3 * I.CHUNK_ROWS + 7, 3 * I.CHUNK_ROWS + 8), 5, factor=2.5)
    assert caught_up() == {"span=202", "span=203", "span=204"}


def test_price_feed_stream_equals_resume_job(spark, sf0001):
    records = Tb.read_table(spark, sf0001, "feed_records")
    path = land(spark, records, "batch_id")
    now = dt.datetime(2025, 1, 1)
    root = tempfile.mkdtemp(prefix="stream-feed-")
    got = jobs.stream_price_feed(spark, stream_of(spark, path, "feed_records"), sf0001, root,
                                 os.path.join(root, "_ck"), now)
    want = Pf.resume_price_feed_job(spark, sf0001, tempfile.mkdtemp(prefix="batch-feed-"), now)
    cols = ["id", "product_code", "product_name", "city_name", "capture_date", "average_price"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str)


def export_to(landing, name, grid):
    with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
        for row in grid:
            fh.write(",".join("" if v is None else f'"{v}"' for v in row) + "\n")


def test_a_feed_batch_split_over_micro_batches_is_applied_whole(spark, sf0001, tmp_path):
    records = spark.read.parquet(f"{sf0001}/feed_records.parquet")
    parts = f"{tmp_path}/parts"
    # Each file is a micro-batch of its own and holds some rows of every batch.
    for part in range(2):
        records.where(F.pmod(F.xxhash64("codProducto", "ciudad"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(parts)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(parts)
    now = dt.datetime(2025, 2, 1)
    got = jobs.stream_price_feed(spark, stream, sf0001, f"{tmp_path}/store", f"{tmp_path}/checkpoint", now)
    want = Pf.resume_price_feed_job(spark, sf0001, f"{tmp_path}/batch", now)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
