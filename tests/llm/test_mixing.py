"""Targets of sources against plain resharing, and what samples take."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.llm.mixing import mix_sources, source_targets


def reshared(sizes, weights, most=3):
    """Targets by weight; the excess over the limits is shared again until none is above."""
    targets, full, left = {}, set(), float(sum(sizes.values()))
    while len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        targets |= {s: left * weights[s] / total for s in sizes if s not in full}
        above = {s for s in sizes if s not in full and targets[s] >= most * sizes[s]}
        if not above:
            break
        targets |= {s: most * sizes[s] for s in above}
        left -= sum(targets[s] for s in above)
        full |= above
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {k: rng.choice([0, 1, 10, 100, 1000, 5000]) for k in range(12)}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "number int, source_size long"), F.col("number") % 3 + 1)
    assert {r.number: r.target for r in found.collect()} == pytest.approx(reshared(sizes, {k: k % 3 + 1 for k in sizes}))


@pytest.fixture(scope="module")
def docs(spark):
    """One source with most rows, a small one, one without words and one without a name."""
    rng = random.Random(5)
    rows = [(k, rng.choice(["big"] * 8 + ["é", "small", None]), rng.choice([0, 1, 5, 30, 200, 4000]), 1) for k in range(3000)]
    rows += [(k, "empty", None, 1) for k in range(3000, 3010)] + [(None, "big", 7, 1)] * 2
    return spark.createDataFrame(rows, "doc_id long, source string, words long, copies int")


def mixed(docs, **options):
    found = mix_sources(docs, F.col("source"), F.col("words"), F.col("number") % 3 + 1, **options)
    return [(r.doc.doc_id, r.doc.source, r.size, r.source_size, r.target, r.copies) for r in found.collect()]


def test_mix(docs):
    rows, given = mixed(docs), docs.collect()
    assert Counter(r[0] for r in rows) == Counter(r.doc_id for r in given)
    assert all(0 <= r[5] <= 3 for r in rows)
    names = ["big", "empty", "small", "é", None]
    sizes = {n: sum(r.words or 0 for r in given if r.source == n) for n in names}
    targets = reshared(sizes, {n: k % 3 + 1 for k, n in enumerate(names)})
    for name in names:
        own = [r for r in rows if r[1] == name]
        taken = sum(r[2] * r[5] for r in own)
        assert {(r[3], round(r[4], 3)) for r in own} == {(sizes[name], round(targets[name], 3))}
        assert targets[name] - 5 <= taken <= targets[name] + 1e-6
        assert len({r[5] for r in own if r[2]}) <= 2


def test_same_rows_same_mix(docs):
    assert sorted(mixed(docs), key=str) == sorted(mixed(docs.repartition(13)), key=str)
    assert sorted(mixed(docs), key=str) != sorted(mixed(docs, seed=1), key=str)


def test_longer_documents_are_likelier_unless_odds_are_given(docs):
    def share(rows, size):
        own = [r for r in rows if r[1] == "big" and r[2] == size]
        return sum(r[5] - min(x[5] for x in own) for r in own) / len(own)

    equal = mixed(docs, odds=F.lit(1.0))
    assert share(mixed(docs), 4000) > share(equal, 4000)
    assert abs(share(equal, 30) - share(equal, 200)) < 0.12


def test_no_rows(docs):
    assert mixed(docs.limit(0)) == []
