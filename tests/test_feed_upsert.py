"""Keyed upsert of price-feed batches: matches, NULL keys, repeated keys, empty batches, resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from pricetide.plans import feed as Pf
from pricetide.sources import store as store_module
from pricetide.sources import tables as Tb
from pricetide.sources.store import TableStore

NOW = dt.datetime(2024, 3, 2, 15)
TARGET_ROW = (1, 1, "Papa", "Cali", dt.date(2024, 3, 1), Decimal("10.00"), dt.datetime(2024, 3, 1))


def setup(spark, records, target=(TARGET_ROW,)):
    base = tempfile.mkdtemp(prefix="feed-")
    inputs = os.path.join(base, "in")
    rows = [(b, dt.datetime(2024, 3, 2), *r) for b, r in records]
    spark.createDataFrame(rows, Tb.FEED_RECORDS).write.parquet(f"{inputs}/feed_records.parquet")
    spark.createDataFrame(list(target), Tb.FEED_PRICES).write.parquet(f"{inputs}/feed_prices.parquet")
    return inputs, os.path.join(base, "store")


def table(df):
    return sorted(tuple(r)[:6] for r in df.collect())


def test_match_updates_in_place_and_rounds(spark):
    inputs, store = setup(spark, [(1, (1, "Papa negra", "Cali", "2024-03-01T00:00:00-05:00", "12.345"))])
    out = Pf.ingest_price_feed_job(spark, inputs, store, NOW).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.id, row.product_name, row.average_price, row.created_at) == (1, "Papa negra", Decimal("12.35"), NOW)


def test_null_price_overwrites_and_new_city_inserts(spark):
    inputs, store = setup(spark, [
        (1, (1, "Papa", "Cali", "2024-03-01", None)),
        (1, (1, "Papa", "Bogotá", "2024-03-01T21:30:00-05:00", "9")),
    ])
    got = table(Pf.ingest_price_feed_job(spark, inputs, store, NOW))
    assert got == [(1, 1, "Papa", "Cali", dt.date(2024, 3, 1), None),
                   (2, 1, "Papa", "Bogotá", dt.date(2024, 3, 1), Decimal("9.00"))]


def test_null_city_rows_insert_every_time(spark):
    inputs, store = setup(spark, [(1, (1, "Papa", None, "2024-03-01", "5"))])
    Pf.ingest_price_feed_job(spark, inputs, store, NOW)
    second = Pf.ingest_price_feed_job(spark, inputs, store, NOW)
    assert second.where("city_name IS NULL").count() == 2
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]


def test_repeated_key_fails_whole_batch(spark):
    inputs, store = setup(spark, [
        (1, (1, "Papa", "Cali", "2024-03-01", "11")),
        (1, (1, "Papa", "Cali", "2024-03-01T00:00:00-05:00", "12")),
        (1, (2, "Yuca", "Cali", "2024-03-01", "3")),
    ])
    got = table(Pf.ingest_price_feed_job(spark, inputs, store, NOW))
    assert got == [TARGET_ROW[:6]]
    quarantine = Pf.quarantine_table(TableStore(spark, store)).read().collect()
    assert {r.reject_reason for r in quarantine} == {"duplicate_key", None}


def test_bad_values_fail_the_batch(spark):
    for bad in [("1.234,50", "2024-03-01"), ("12", "2024-02-31"), ("100000000", "2024-03-01")]:
        inputs, store = setup(spark, [(1, (3, "Lulo", "Cali", bad[1], bad[0]))])
        assert table(Pf.ingest_price_feed_job(spark, inputs, store, NOW)) == [TARGET_ROW[:6]]


def test_resume_equals_uninterrupted_run(spark):
    records = [
        (1, (1, "Papa", "Cali", "2024-03-01", "11")),
        (1, (2, "Yuca", "Cali", "2024-03-01", "3")),
        (2, (2, "Yuca", "Cali", "2024-03-01", "4")),
        (2, (3, "Lulo", None, "2024-03-01", "8")),
        (3, (3, "Lulo", "Cali", "2024-03-01", "n.d.")),
        (4, (4, "Mango", "Cali", "2024-03-02", "7")),
        (4, (2, "Yuca", "Cali", "2024-03-01", "5")),
    ]
    inputs, store = setup(spark, records)
    whole = table(Pf.resume_price_feed_job(spark, inputs, store, NOW))
    assert whole == [
        (1, 1, "Papa", "Cali", dt.date(2024, 3, 1), Decimal("11.00")),
        (2, 2, "Yuca", "Cali", dt.date(2024, 3, 1), Decimal("5.00")),
        (3, 3, "Lulo", None, dt.date(2024, 3, 1), Decimal("8.00")),
        (4, 4, "Mango", "Cali", dt.date(2024, 3, 2), Decimal("7.00")),
    ]
    # Stopping after batch 2 and resuming gives the same rows, ids included.
    inputs2, store2 = setup(spark, [r for r in records if r[0] <= 2])
    Pf.resume_price_feed_job(spark, inputs2, store2, NOW)
    spark.createDataFrame([(b, NOW, *r) for b, r in records], Tb.FEED_RECORDS).write.mode("overwrite").parquet(
        f"{inputs2}/feed_records.parquet")
    assert table(Pf.resume_price_feed_job(spark, inputs2, store2, NOW)) == whole


def test_run_stopped_before_its_commit_is_repeated_whole(spark, monkeypatch):
    records = [
        (1, (1, "Papa", "Cali", "2024-03-01", "11")),
        (1, (3, "Lulo", None, "2024-03-01", "8")),
        (2, (4, "Mango", "Cali", "2024-03-02", "n.d.")),
    ]
    inputs, store = setup(spark, records)
    write = store_module.write_text

    def stop_at_price_table(session, path, text):
        if f"/{Pf.TARGET}/manifests/000000002" in path:
            raise KeyboardInterrupt
        write(session, path, text)

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store_module, "write_text", stop_at_price_table)
        Pf.resume_price_feed_job(spark, inputs, store, NOW)
    assert table(Pf.read_target(TableStore(spark, store, seed=inputs))) == [TARGET_ROW[:6]]
    got = table(Pf.resume_price_feed_job(spark, inputs, store, NOW))
    assert got == [(1, 1, "Papa", "Cali", dt.date(2024, 3, 1), Decimal("11.00")),
                   (2, 3, "Lulo", None, dt.date(2024, 3, 1), Decimal("8.00"))]
    assert Pf.quarantine_table(TableStore(spark, store)).read().count() == 1
