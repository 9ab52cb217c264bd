"""Near-duplicates, repeated passages and repeated lines against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from conftest import prose, texts
from pricetide.llm import near_dedup
from pricetide.llm.components import connected_components
from pricetide.llm.line_dedup import remove_repeated_lines
from pricetide.llm.near_dedup import near_duplicates
from pricetide.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}


def test_near_duplicates_equal_all_pairs(docs):
    sets = []
    for doc_id, text in texts():
        words = WORD.findall((text or "").lower())
        sets.append((doc_id, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    root = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    want = []
    for k, (doc_id, shingles) in enumerate(sets):
        ids = [i for (i, s), r in zip(sets, root) if r == root[k] and i is not None] if shingles else [doc_id]
        component = min(ids, default=None) if ids != [None] else None
        want.append((doc_id, len(shingles), component, doc_id == component))
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert Counter(got) == Counter(want)


def test_families_cut_into_many_blocks_lose_no_link(spark, monkeypatch):
    words = [f"w{k}" for k in range(120)]
    # Each text replaces one more word than the one before, so only neighbours are alike.
    rows = [(n, " ".join([f"x{k}" for k in range(n)] + words[n:] + words[:5] * (n % 3))) for n in range(60)]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 60 and {r.component_id for r in found} == {0}


def test_repeated_passages_equal_a_scan(docs):
    rows = [(i, t) for i, t in texts() if i is not None and i != 70]
    seen, want = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        kept = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                kept[k : k + 20] = [False] * 20
            seen.add(window)
        want[doc_id] = (len(words), len(words) - sum(kept), " ".join(w for w, k in zip(words, kept) if k))
    found = remove_repeated_passages(docs.where("doc_id != 70")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want


def test_repeated_rows_keep_one_passage(docs):
    found = remove_repeated_passages(docs.where("doc_id = 70 OR doc_id IS NULL")).collect()
    assert len(found) == 5
    assert sorted(r.n_removed for r in found if r.doc_id == 70) == [0, 0, 90]


def test_repeated_lines_go_from_later_documents(spark, docs):
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"] and found.count() == docs.count()
    rows = {r.doc_id: r for r in found.where("doc_id != 70").collect()}
    assert rows[40].removed_lines == 0 and rows[41].text == "" and rows[60].text is None and rows[62].text == " \n\t"
    passage = rows[50].text.split("\n")[2:5]
    assert all(line in rows[50].text and line not in rows[51].text for line in passage)
    before = dict(texts())
    assert all(rows[k].text == before[k] for k in range(30))


def test_short_lines_alone_stay_and_blank_lines_are_passed_over(spark):
    rows = [(1, "a b\nc d\n\ne f\nown one"), (2, "a b\nown two\nc d"), (3, "start\na b\n\nc d\ne f\nend")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0][1], rows[1][1], "start\nend"]


def test_every_line_of_a_repeated_run_goes(spark):
    lines = [prose(400 + k, n).replace("\n", "") for k, n in enumerate((94, 52, 142, 47))]
    short = [prose(500 + k, n).replace("\n", "") for k, n in enumerate((3, 60, 2))]
    texts = ["\n".join(lines), "\n".join(lines), "\n".join(["own", *lines, "end"]), "\n".join(short), "\n".join(["a", *short, "b"]), lines[3]]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "", "own\nend", texts[3], "a\nb", lines[3]]
    assert [r.removed_lines for r in found] == [0, 4, 4, 0, 3, 0]


def test_empty_tables(empty):
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_lines(empty).count() == 0
