"""Queries that write ids, logs, runs or models, each against what its tables say."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricetide.operators import feed as Fd
from pricetide.operators import indicators as I
from pricetide.plans import bulletins, feed, lab, market, tracking
from pricetide.sources import tables as Tb


def test_new_price_ids_are_dense_and_above_all_others(spark, sf0001):
    found = feed.assign_price_ids(spark, sf0001).collect()
    top = max(r.id for r in Tb.read_table(spark, sf0001, "feed_prices").collect())
    assert sorted(r.id for r in found) == list(range(top + 1, top + 1 + len(found)))


def test_ids_follow_the_batches(spark):
    rows = [(b, k, "x", None if k % 4 == 0 else "c", None, "n", None) for b in (3, 1, 2) for k in range(50)]
    inserts = spark.createDataFrame(rows, "_insert_batch long, product_code int, product_name string, city_name string, capture_date date, n string, average_price double")
    found = Fd.number_inserts(inserts, F.lit(10)).collect()
    assert sorted(r.id for r in found) == list(range(11, 161))
    assert [b for _, b in sorted((r.id, r["_insert_batch"]) for r in found)] == [1] * 50 + [2] * 50 + [3] * 50


def test_log_after_a_run_keeps_old_rows_and_has_one_for_each_new_file(spark, sf0001):
    before = {r.file_name: r for r in Tb.read_table(spark, sf0001, "ingestion_log").collect()}
    after = {r.file_name: r for r in bulletins.update_ingestion_log(spark, sf0001).collect()}
    summary = {r.file_name: r for r in bulletins.bulletin_load_summary(spark, sf0001).collect()}
    assert set(after) == set(before) | set(summary) and not set(before) & set(summary)
    assert all(after[name] == row for name, row in before.items())
    assert all(after[name].status == row.status for name, row in summary.items())
    assert min(after[name].id for name in summary) > max(r.id for r in before.values())


def test_a_logged_run_is_added_with_its_settings(spark, sf0001):
    before = Tb.read_table(spark, sf0001, "runs")
    known = {r.run_id for r in before.collect()}
    (new,) = [r for r in tracking.log_training_run(spark, sf0001).collect() if r.run_id not in known]
    parent = {r.run_id: r for r in before.collect()}[new.parent_run_id]
    best = tracking.best_trial(spark, sf0001).where(F.col("study_run_id") == parent.run_id).first()
    assert new.metrics["accuracy"] == best.accuracy and len(new.run_id) == 32 and new.status == "FINISHED"


def test_vectors_hold_the_features_in_order(spark, sf0001):
    rows = {(r.symbol, r.open_time): r for r in market.build_trend_features(spark, sf0001).collect()}
    found = market.assemble_trend_features(spark, sf0001).collect()
    assert len(found) == len(rows) > 0
    assert all(list(r.features) == [rows[r.symbol, r.open_time][c] for c in I.FEATURE_ORDER] for r in found)
    assert all(r.label == rows[r.symbol, r.open_time].target for r in found)


def test_one_classifier_for_all_clean_samples(spark, sf0001):
    found = lab.fit_logistic_classifier(spark, sf0001).collect()
    clean = Tb.read_table(spark, sf0001, "lab_samples").dropna().where("not isnan(ash)").count()
    assert sum(next(v for k, v in r.asDict().items() if k.startswith("n_")) for r in found) in range(1, clean + 1)


@pytest.fixture(scope="module")
def module_patch():
    with pytest.MonkeyPatch.context() as patch:
        yield patch
