"""Repair of damaged conversations at the lowest cost of edits.

A sound conversation is empty, or an optional system message and then user and
assistant in turns, ending with the assistant.  Blank and repeated messages are
deleted; others may be kept, given another role or deleted, and empty messages
may be inserted.  The cheapest edits are found by branch and bound, depth first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"
FAULTS = {SOUND: None, BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}
ROLES = {"u": "user", "a": "assistant"}

#: By what came last (nothing, system, user, assistant): the role to write next, and what then came last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (("u", _USER), ("u", _USER), ("a", _ASSISTANT), ("u", _USER))
_ENDS = (_START, _ASSISTANT)
_NEVER = 1 << 60
#: Plans of shorter conversations are remembered, since many have the same roles and faults.
_REMEMBERED_ROWS = 64


def _row_edits(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that may be done with a row, in the order of the letters."""
    yield DELETE, DELETE_COST, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    role, after = _NEXT[state]
    if initial == role:
        yield KEEP, extra, after
    elif initial == "s" and state == _START:
        yield KEEP, extra, _SYSTEM
    yield REROLE, REROLE_COST + extra, after


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs of going on from each state if messages may be inserted first."""
    for _ in costs:
        costs = [min(cost, INSERT_COST + costs[_NEXT[state][1]]) for state, cost in enumerate(costs)]
    return costs


def _suffix_bounds(rows: str) -> list[list[int]]:
    """For each row and state, what the rows from there on cost at least."""
    bounds = [_with_inserts([0 if state in _ENDS else _NEVER for state in range(4)])]
    for at in range(len(rows) - 2, -1, -2):
        later = bounds[-1]
        bounds.append(_with_inserts([
            min(cost + later[after] for _, cost, after in _row_edits(rows[at], rows[at + 1], state)) for state in range(4)
        ]))
    return bounds[::-1]


def cheapest_edits(rows: str) -> tuple[int, str]:
    """(cost, audit) of the best repair; of equally cheap ones, the audit that sorts first.

    ``rows`` has two characters a message: the first of its role and its fault.
    The audit has a letter for each edit, in order.  Branches are tried in the
    order of their letters, so of two ways to the same row and state at the same
    cost the first one wins, and the other is dropped by the table ``reached``.
    """
    bounds, size = _suffix_bounds(rows), len(rows) // 2
    best_cost, best = bounds[0][_START] + 1, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, 0, _START, None)]
    while stack:
        cost, row, state, edits = stack.pop()
        if cost + bounds[row][state] >= best_cost or reached.get((row, state), _NEVER) <= cost:
            continue
        reached[row, state] = cost
        if row == size and state in _ENDS:
            best_cost, best = cost, edits
            continue
        branches = [(INSERT, INSERT_COST, _NEXT[state][1], row)]
        if row < size:
            branches += [(*edit, row + 1) for edit in _row_edits(rows[2 * row], rows[2 * row + 1], state)]
        for edit, more, after, at in sorted(branches, reverse=True):
            if cost + more + bounds[at][after] < best_cost:
                stack.append((cost + more, at, after, (edit, edits)))
    audit = []
    while best:
        edit, best = best
        audit.append(edit)
    return best_cost, "".join(reversed(audit))


_remembered_edits = lru_cache(100_000)(cheapest_edits)
_COLUMNS = (
    "conv_id long, step long, edit string, cost long, fault string, turn long, given_role string, role string, text string"
)
_SCHEMA = pa.schema([
    (name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in _COLUMNS.split(", "))
])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from batch.slice(start, 500).to_pylist()


def _edited(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
    """One conversation: first all its rows without texts, then all with them."""
    codes, seen, edits, at, step = [], set(), None, 0, 0

    def inserted() -> Iterator[dict]:
        nonlocal state, step
        while edits and step < len(edits) and edits[step] == INSERT:
            role, state = _NEXT[state]
            yield {"edit": INSERT, "cost": INSERT_COST, "role": ROLES[role], "text": ""}
            step += 1

    state = _START
    for row in rows:
        if not row["full"]:
            fault = row["fault"]
            if fault != BLANK and row["same"] in seen:
                fault = DUPLICATE
            seen.add(row["same"])
            codes.append((row["role"][:1] or " ") + fault)
            continue
        if edits is None:
            seen.clear()
            edits = (_remembered_edits if len(codes) <= _REMEMBERED_ROWS else cheapest_edits)("".join(codes))[1]
        for new in inserted():
            yield {"conv_id": conv_id, "step": step} | new
        initial, fault = codes[at]
        edit, cost, after = next(e for e in _row_edits(initial, fault, state) if e[0] == edits[step])
        role = ROLES[_NEXT[state][0]] if edit == REROLE else row["role"]
        yield {
            "conv_id": conv_id, "step": step, "edit": edit, "cost": cost, "fault": FAULTS[fault], "turn": row["turn"],
            "given_role": row["role"], "role": role, "text": row["text"],
        }
        state, at, step = after, at + 1, step + 1
    for new in inserted():
        yield {"conv_id": conv_id, "step": step} | new


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edited = (row for conv_id, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]) for row in _edited(conv_id, rows))
    while rows := list(islice(edited, 500)):
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit, conversation by conversation and in order.

    ``edit`` is K for a message that is kept, R for one with another role, D for
    a deleted and I for an inserted one; without the deleted rows, ``role`` and
    ``text`` are the repaired conversation.  ``fault`` is the first that holds of
    blank, duplicate (role and text were there before) and truncated (the text
    doesn't end with ``.``, ``!`` or ``?``), else null.

    Messages come in the order of their turns (null first), those of equal turn
    by role and text.  A null role or text is empty, and an empty or unknown role
    can't be kept.  Rows without a conversation id are one conversation.  Other
    columns are left out.  Each conversation reaches its task twice: as short rows
    to plan the edits, then with the texts to carry them out, so that a task never
    holds more of it than a few bytes and a hash a message.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    ended = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(100)).alias("start"), F.xxhash64(role, text).alias("same"),
        F.when(blank, BLANK).when(~ended, TRUNCATED).otherwise(SOUND).alias("fault"), text.alias("text"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("full"),
    ).withColumn("text", F.when(F.col("full"), F.col("text")))
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "full", "turn", "role", "start", "same")
        .select("conv_id", "full", "turn", "role", "same", "fault", "text").mapInArrow(_repaired, _COLUMNS)
    )


def _report(rows: Iterator[dict]) -> dict:
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, kept, before, first, turn = [], sha256(), 0, None, None, None
    for row in rows:
        audit.append(row["edit"])
        found["cost"] += row["cost"]
        if row["edit"] != INSERT:
            if row["fault"]:
                found[row["fault"]] += 1
            role = row["given_role"][:1]
            found["illegal"] += before is not None and before + role not in ("su", "ua", "au")
            before = role
            if row["turn"] is not None and row["turn"] != turn:
                found["gaps"] += row["turn"] - turn - 1 if first is not None else 0
                turn = row["turn"]
                first = turn if first is None else first
        if row["edit"] != DELETE:
            digest.update(f"{chr(10) if kept else ''}{row['role']}:{row['text']}".encode())
            kept += 1
    return found | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """A row for each conversation of ``repair_conversations``, read from its rows alone and in their order.

    ``gaps`` are the turn numbers missing between the first and the last,
    ``illegal`` the neighbours among the given messages that must not follow each
    other, and ``repaired_sha256`` is of the lines ``role:text`` that are left.
    """
    longs = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([(n, pa.int64()) for n in longs] + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = ({"conv_id": c} | _report(rows) for c, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]))
        while rows := list(islice(reports, 500)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return repaired.mapInArrow(read, ", ".join(f"{n} long" for n in longs) + ", audit string, repaired_sha256 string")
