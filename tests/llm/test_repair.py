"""Repaired conversations against every possible repair of short ones."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import groupby, product

import pytest

from pricetide.llm.repair import cheapest_edits, repair_conversations, repair_report


def all_repairs(rows, inserts=1):
    """(cost, audit, result) of every way to edit (role, text, fault) rows into a sound conversation."""
    options = []
    for role, text, fault in rows:
        own = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        options.append(own)
    new = [("I", 5, ("user", "")), ("I", 5, ("assistant", ""))]
    gaps = [g for n in range(inserts + 1) for g in product(new, repeat=n)]
    for edits in product(*options):
        for added in product(gaps, repeat=len(rows) + 1):
            steps = [s for k, edit in enumerate(edits) for s in (*added[k], edit)] + list(added[-1])
            result = [s[2] for s in steps if s[2]]
            initials = "".join(role[:1] or "?" for role, _ in result)
            if re.fullmatch("(s?(ua)+)?", initials):
                yield sum(s[1] for s in steps), "".join(s[0] for s in steps), result


def with_faults(rows):
    seen, found = set(), []
    for role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_cheapest_edits_are_the_best_of_all():
    kinds = [(r, f) for r in ("system", "user", "assistant", "") for f in (None, "blank", "truncated")]
    codes = {None: ".", "blank": "b", "truncated": "t"}
    for n in range(4):
        for rows in product(kinds, repeat=n):
            cost, audit, _ = min(all_repairs([(r, "x", f) for r, f in rows], inserts=1 if n < 3 else 0))
            assert cheapest_edits("".join((r[:1] or " ") + codes[f] for r, f in rows)) == (cost, audit), rows


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_edits("s.u.a." + "u.a.s.u.abubutat" * 20_000)
    assert len(audit) == 160_003 and cost > 0


@pytest.fixture(scope="module")
def conversations(spark):
    # Made-up messages, some damaged on purpose.
    talks = [
        [("user", "Hi."), ("assistant", "Hello!")], [("system", "Be kind."), ("user", "Hi."), ("user", "Hi."), ("assistant", "Hello")],
        [("assistant", "Hello."), ("user", "a?"), ("user", "b?"), ("assistant", " \n")], [("user", ""), ("user", "")],
        [("user", "x.  "), ("robot", "y."), ("assistant", " "), (None, None)], [("system", "a."), ("system", "b."), ("user", "c.")],
    ]
    rows = [(c, t + (t > 1), r, x, "z", t) for c, talk in enumerate(talks) for t, (r, x) in enumerate(talk)]
    rows += [(None, None, "user", "No number.", "z", 1), (None, 4, "assistant", "A number.", "z", 1), (9, None, "user", "b.", "z", 1), (9, None, "user", "a.", "z", 1)]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, step long")


def test_conversations(conversations):
    rows, turns = conversations
    repaired = repair_conversations(turns)
    steps = {c: list(r) for c, r in groupby(repaired.collect(), key=lambda r: r.conv_id)}
    reports = {r.conv_id: r for r in repair_report(repaired).collect()}
    assert set(steps) == set(reports) == {r[0] for r in rows}
    for conv_id, found in steps.items():
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x, *_ in rows if c == conv_id)
        given = with_faults([(r, x) for _, r, x in own])
        cost, audit, result = min(all_repairs(given, inserts=0))
        assert ([r.step for r in found], "".join(r.edit for r in found)) == (list(range(len(found))), audit)
        assert [(r.role, r.text) for r in found if r.edit != "D"] == result
        report = reports[conv_id]
        numbers = {t for t, *_ in own if t >= 0}
        assert (report.cost, report.audit) == (cost, audit)
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (report.blank, report.duplicate, report.truncated) == tuple(sum(f == k for *_, f in given) for k in ("blank", "duplicate", "truncated"))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(given, given[1:])]
        assert report.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert report.repaired_sha256 == sha256("\n".join(f"{r}:{x}" for r, x in result).encode()).hexdigest()


def test_no_rows(conversations):
    assert repair_report(repair_conversations(conversations[1].limit(0))).count() == 0
