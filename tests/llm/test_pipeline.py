"""The whole pipeline over a small made-up folder, and that its stages leave other columns alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import prose

PASSAGE = prose(900, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, shouted ones, an exact copy, a near copy, a repeated run of lines and a benchmark passage."""
    lines = "\n".join(prose(800 + k, 25).replace("\n", " ") for k in range(4))
    rows = [(k, prose(k, 120).upper() + " !!!" if k % 3 == 0 else prose(k, 120)) for k in range(300)]
    rows += [(400, prose(1, 120)), (401, prose(2, 119)), (402, f"{prose(402, 60)}\n{lines}\n{prose(403, 60)}"), (403, f"{prose(404, 60)}\n{lines}")]
    rows += [(404, f"{prose(405, 80)} {PASSAGE} {prose(406, 80)}"), (405, None), (406, "")]
    own = [(i, t, -i, ["own"], f"r{i}", None if t is None else len(t)) for i, t in rows]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame(own, "doc_id long, text string, n_words long, items array<string>, removed_lines string, n_chars int")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, kept = docs.columns, [set(range(300))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == names, name
        assert docs.where("n_words != -doc_id or items[0] != 'own' or removed_lines != concat('r', doc_id)").count() == 0
        assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {k for k in range(300) if k % 3}
    assert len((kept[1] & set(range(300))) ^ good) < 6
    assert not {400, 401} & kept[3] and {1, 2, 402, 404} <= kept[3]
    left = {r.doc_id: r.text for r in docs.where("doc_id in (403, 404)").collect()}
    assert len(left[403].split()) == 60 and " ".join(PASSAGE.split()[:10]) not in " ".join(left[404].split())


def test_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert all(len(p.ids) == 4 * p.length and p.offset + p.length <= 1024 for p in pieces)
    ends = [np.frombuffer(p.ids, "<u4")[-1] for p in pieces if p.start + p.length == p.doc_tokens]
    assert len(ends) == len({p.doc_id for p in pieces}) > 150 and set(ends) == {0}
