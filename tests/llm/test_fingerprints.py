"""Fingerprints agree as often as the weighted sets are alike."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from conftest import prose
from pricetide.llm.fingerprints import fingerprint_texts, fingerprints, likeness


def shingles(text: str) -> Counter:
    words = [""] * 4 + text.lower().split() + [""] * 4
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def test_agreement_estimates_generalised_jaccard():
    differences = []
    for seed in range(12):
        a = prose(seed, 60) + " again and" * (seed * 5)
        b = prose(seed, 60)[: 60 + 25 * seed] + " again and" * (seed * 3) + prose(seed + 50, 20)
        x, y = shingles(a), shingles(b)
        one, two = (f.as_py() for f in fingerprints(pa.array([a, b]), samples=512))
        agree = sum(one[k : k + 4] == two[k : k + 4] for k in range(0, len(one), 4)) / 512
        differences.append(agree - (x & y).total() / (x | y).total())
    assert max(map(abs, differences)) < 0.1 and abs(sum(differences)) / 12 < 0.02


def test_long_texts_are_no_more_alike_than_their_shingles():
    a, b, c = (prose(seed, 100_000) for seed in (71, 72, 73))
    one, other, shared = (f.as_py() for f in fingerprints(pa.array([f"{a} {b}", prose(74, 200_000), f"{a} {c}"])))
    agree = lambda x, y: sum(x[k : k + 4] == y[k : k + 4] for k in range(0, 256, 4)) / 64
    assert agree(one, other) == 0 and abs(agree(one, shared) - 1 / 3) < 0.15


def test_odd_texts_and_other_columns(docs):
    found = fingerprint_texts(docs, {"text": "fingerprint"})
    assert found.columns == [c for c in docs.columns if c != "text"] + ["fingerprint"]
    rows = {r.doc_id: r.fingerprint for r in found.where("doc_id != 70").collect()}
    assert rows[60] == rows[61] == rows[62] == "" and rows[40] == rows[41] == rows[42] != rows[43] and len(rows[63]) == 256
    alike = found.where("doc_id IN (40, 43)").groupBy().pivot("doc_id").agg({"fingerprint": "first"}).toDF("a", "b")
    assert 0.8 < alike.select(likeness("a", "b")).first()[0] < 1
