"""Benchmark passages against a plain search, and the index against a scan."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from conftest import prose, texts
from pricetide.llm.decontamination import remove_benchmark_passages
from pricetide.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_index_finds_every_occurrence():
    values = random.Random(3)
    for most in (1, 2, 9):
        words = np.array([0] + [values.choice([0] + list(range(1, most + 1)) * 3) for _ in range(300)] + [0])
        phrases = np.array([[-1, *p] if len(p) == 2 else p for p in ([values.randint(1, most + 1) for _ in range(values.choice([2, 3]))] for _ in range(40))])
        found = set(zip(*[x.tolist() for x in FMIndex(words).occurrences(phrases)]))
        want = {
            (k, at) for k, phrase in enumerate(phrases.tolist()) for at in range(len(words))
            if (own := [w for w in phrase if w > 0]) == words[at : at + len(own)].tolist()
        }
        assert found == want


def test_passages_are_found_and_cut(spark, docs, empty):
    items = [(3, prose(2, 60)), (12, prose(2, 60)[40:300].upper().replace("É", "é").replace("Ü", "ü")), (5, "one TWO three"), (6, prose(999, 40)), (7, None), (8, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = {}
    for item, text in items:
        words = WORD.findall((text or "").lower())
        for k in range(max(1, len(words) - 9)):
            if words:
                phrases.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    want = {}
    for doc_id, text in texts():
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(words) - size + 1):
                if own := phrases.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        want[doc_id, text] = (len(words), len(hit), sorted(found))
    cleaned = remove_benchmark_passages(docs, benchmark)
    rows = cleaned.join(docs.selectExpr("block", "text AS before"), "block").collect()
    assert {(r.doc_id, r.before): (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    assert all((r.text == r.before) == (r.n_hit == 0) for r in rows)
    again = remove_benchmark_passages(cleaned, benchmark)  # the given columns stay, new ones have names of their own
    assert again.where("n_hit_ > 0").count() == 0 and again.where("n_hit > 0").count() > 0
    in_parts = remove_benchmark_passages(docs, benchmark.union(benchmark), part_bytes=max(len((text or "").encode()) for _, text in items) + 5)
    assert sorted(in_parts.collect(), key=repr) == sorted(cleaned.collect(), key=repr)
    with pytest.raises(ValueError):
        remove_benchmark_passages(docs, benchmark, part_bytes=100)
    assert remove_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert remove_benchmark_passages(empty, benchmark).count() == 0
