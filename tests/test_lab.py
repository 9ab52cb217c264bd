"""Quality gate, seeded split and the logistic classifier on invented lab samples."""

from __future__ import annotations

import math
import random

import pytest

from pricetide.operators import quality as Q
from pricetide.plans import lab
from pricetide.sources import tables as Tb


def samples(spark, n=60, lot=1, **overrides):
    rng = random.Random(lot)
    rows = []
    for i in range(n):
        target = i % 3
        feats = {c: 12.0 + target * 3 + rng.random() for c in Tb.LAB_FEATURES}
        feats["magnesium"] = 100.0 + rng.random()
        if i == 0:
            feats.update(overrides)
        rows.append((lot * 1000 + i, lot, *[feats[c] for c in Tb.LAB_FEATURES], target))
    return spark.createDataFrame(rows, Tb.LAB_SAMPLES)


def first_failure(spark, df):
    rows = Q.gate(df).where("first_failure").collect()
    return rows[0].rule if rows else None


@pytest.mark.parametrize("override,rule", [
    ({}, None),
    ({"alcohol": 10.0}, "alcohol_min"),
    ({"magnesium": 200.0}, "magnesium_max"),
    ({"ash": float("nan")}, "no_nulls"),
    ({"alcohol": None}, "no_nulls"),
    ({"hue": None}, None),
])
def test_gate_rules(spark, override, rule):
    assert first_failure(spark, samples(spark, **override)) == rule


def test_split_sizes_are_exact_and_seeded(spark):
    df = samples(spark, n=178)
    split = Q.random_split(df)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 124, "test": 54}
    again = Q.random_split(df.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())
    assert math.ceil(0.3 * 178) == 54


def test_classifier_job_reports_every_lot(spark, tmp_path):
    lots = samples(spark, lot=1).unionByName(samples(spark, lot=2, alcohol=9.0)).unionByName(samples(spark, lot=3, hue=None))
    lots.unionByName(samples(spark, n=1, lot=4)).write.parquet(f"{tmp_path}/lab_samples.parquet")
    found = {r.lot_id: r for r in lab.train_validated_classifier(spark, str(tmp_path)).collect()}
    assert {k: (r.status, r.failed_rule) for k, r in found.items()} == {
        1: ("trained", None), 2: ("gate_failed", "alcohol_min"), 3: ("train_failed", None), 4: ("train_failed", None)}
    assert (found[1].n_train, found[1].n_test) == (42, 18) and found[1].accuracy > 0.8
    assert all(found[k].n_train is found[k].accuracy is None for k in (2, 3, 4))


def test_a_task_may_pass_on_all_its_groups_before_it_ends(spark, monkeypatch):
    from pyspark.sql import functions as F

    from pricetide.operators import grouped_fit as G

    monkeypatch.setattr(G, "_HELD_GROUPS", 1)
    lots = samples(spark, lot=1).unionByName(samples(spark, lot=2)).withColumn("split", F.lit("train"))
    assert {r.group_id for r in G.fit_groups(lots, "lot_id", Tb.LAB_FEATURES).collect()} == {1, 2}


def test_samples_are_scored_after_many_lots_were_fitted(spark, tmp_path, monkeypatch):
    import datetime as dt

    from pricetide.operators import grouped_fit as G
    from pricetide.sources.store import TableStore

    monkeypatch.setattr(G, "_HELD_GROUPS", 1)
    samples(spark, lot=1).unionByName(samples(spark, lot=2, hue=None)).write.parquet(f"{tmp_path}/lab_samples.parquet")
    spark.createDataFrame([], Tb.RUNS).write.parquet(f"{tmp_path}/runs.parquet")
    lab.train_validated_classifier_job(spark, str(tmp_path), f"{tmp_path}/store", dt.datetime(2024, 1, 1))
    runs = TableStore(spark, f"{tmp_path}/store", seed=str(tmp_path), schemas=Tb.SCHEMAS).read("runs")
    found = {r.sample_id: r.prediction for r in lab.predict_lab_samples(spark, str(tmp_path), runs).collect()}
    assert len(found) == 120 and [k for k, p in found.items() if p is None] == [2000]


def test_required_columns_come_from_the_file(spark, tmp_path):
    rows = [(1, 7, 13.0, 100.0, 1)]
    spark.createDataFrame(rows, "sample_id long, lot_id long, alcohol double, magnesium double, target int").write.parquet(
        f"{tmp_path}/lab_samples.parquet"
    )
    present = {r.column_name: r.present for r in lab.check_required_columns(spark, str(tmp_path)).collect()}
    assert present == {"alcohol": True, "malic_acid": False, "ash": False, "magnesium": True, "target": True}
    failed = lab.quality_gate(spark, str(tmp_path)).where("first_failure").collect()
    assert [(r.lot_id, r.rule) for r in failed] == [(7, "required_columns")]
