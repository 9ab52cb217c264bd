"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

A candidate is a long run of characters that keys are made of.  A window slides
over its parts of one class, with a count for each character of the class; one step adds a character and
drops another, so the entropy is kept up to date from two counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: kind: (pattern, group whose length counts, least length, strings of which a match has one).
KNOWN_FORMS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12, (":", "="),
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, ("AKIA",)),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16, ("",)),
}
WINDOW = 20
#: Places of so many matches are summed up in one list before they are added to the others.
SUMMED_AT_ONCE = 1000
#: A candidate: characters of keys and the signs that join words.  Long runs without a digit are words.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]+"
)
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_ALL = _LOWER.upper() + _LOWER + _DIGITS + "+/_=-"
#: kind: (pattern of the runs within a candidate, characters of the class, least entropy of a window in bits).
#: Fewer characters to choose from give less entropy: each limit is one that about 98 of 100 random windows of
#: the class reach.  Words joined by signs come near it, so keys of one case with signs need more.
#: Lower-case hex is a known form.
CLASSES = {
    "entropy_hex": (r"(?<![A-Za-z0-9])(?=[0-9]*[A-F])[0-9A-F]{20,}+(?![A-Za-z0-9])", _DIGITS + "ABCDEF", 3.0),
    "entropy_lower": (
        r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=(?:0x)?+[0-9a-f]*[g-z])[a-z0-9]{20,}+(?![A-Za-z0-9])", _LOWER + _DIGITS, 3.4,
    ),
    "entropy_upper": (
        r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=(?:0X)?+[0-9A-F]*[G-Z])[A-Z0-9]{20,}+(?![A-Za-z0-9])", _LOWER.upper() + _DIGITS, 3.4,
    ),
    "entropy_base64": (r"^(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z]).+", _ALL, 3.7),
    "entropy_joined": (r"^(?=[A-Za-z0-9]*[+/_=-])(?:[^A-Z]+|[^a-z]+)$", _ALL, 3.9),
}
#: Candidates that are no secrets: placeholders, plain numbers, and words joined by signs.
ALLOWED = (r"(?i)example|sample|dummy|placeholder", r"^[0-9_=-]+$", r"^([A-Za-z]+[/_=-]+)*[A-Za-z]+[/_=-]*[0-9]{0,4}$")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not again wherever a function of each element names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(pairs: Column) -> Column:
    """Matches with the lengths of the texts before them, as (start, end, match).

    Running sums are made for some matches at a time, so that no long list is copied for each one.
    """
    none = F.array().cast("array<int>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        return F.struct((start + pair["size"]).alias("at"), F.concat(state["starts"], F.array(start)).alias("starts"))

    def add_some(state: Column, first: Column) -> Column:
        return F.aggregate(
            F.slice(pairs, first, SUMMED_AT_ONCE), F.struct(state["at"].alias("at"), none.alias("starts")), add,
            lambda some: F.struct(some["at"].alias("at"), F.concat(state["starts"], some["starts"]).alias("starts")),
        )

    parts = F.sequence(F.lit(1), F.size(pairs) + 1, F.lit(SUMMED_AT_ONCE))
    starts = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("starts")), add_some, lambda state: state["starts"])
    return F.zip_with(pairs, starts, lambda pair, start: F.struct(
        start.alias("start"), (start + pair["size"]).alias("end"), pair["match"].alias("match")
    ))


def _matches(text: Column, pattern: str, parts: tuple[str, ...] = ("",)) -> Column:
    """Leftmost matches that don't overlap, as (start, end, match), from the texts between them."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda match, before: F.struct(
        match.alias("match"), F.length(match).alias("size"), F.length(before).alias("gap")
    ))
    spans = _once(F.filter(pairs, lambda pair: pair["match"].isNotNull()), _placed)
    possible = reduce(Column.__or__, [F.contains(text, F.lit(part)) for part in parts])
    return F.when(possible & text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))


def _part(n: Column) -> Column:
    """What a character that occurs n times in a window takes from its entropy."""
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def _high_entropy(candidate: Column, characters: str, least: float) -> Column:
    """(first, last): starts of the first and the last window that reach the entropy, or nulls."""
    codes = F.transform(F.split(candidate, "(?!$)"), lambda c: F.position(c, F.lit(characters)) - 1)
    start = F.struct(
        F.lit(1 - WINDOW).alias("at"), F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"),
    )

    def slide(state: Column, step: Column) -> Column:
        new, old = step["new"], step["old"]
        n_old = F.coalesce(F.get(state["counts"], old), F.lit(0))
        n_new = F.get(state["counts"], new)
        change = _part(n_new + 1) - _part(n_new) + F.when(old >= 0, _part(n_old - 1) - _part(n_old)).otherwise(0.0)
        total = state["total"] + F.when(new == old, 0.0).otherwise(change)
        counts = F.transform(
            state["counts"], lambda n, k: n + F.when(k == new, 1).otherwise(0) - F.when(k == old, 1).otherwise(0)
        )
        at = state["at"]
        high = (at >= 0) & (math.log2(WINDOW) - total / WINDOW >= least)
        return F.struct(
            (at + 1).alias("at"), counts.alias("counts"), total.alias("total"),
            F.when(state["first"].isNull() & high, at).otherwise(state["first"]).alias("first"),
            F.when(high, at).otherwise(state["last"]).alias("last"),
        )

    # The character that leaves the window comes from the same list, moved by a window's length.
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), codes)
    steps = F.filter(F.zip_with(codes, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old"))), lambda s: s["new"].isNotNull())
    return F.aggregate(steps, start, slide, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _named(kind: str, order: int, start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("long").alias("start"), F.lit(order).alias("order"), end.cast("long").alias("end"), F.lit(kind).alias("kind")
    )


def find_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All spans of secrets in a text, by start: structs of start, order, end and kind.

    Starts and ends count characters; an end is the first one after the span.
    Known forms are always listed; runs of high entropy only if no pattern of
    ``allowed`` is found in them.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    spans = []
    for order, (kind, (pattern, group, least, parts)) in enumerate(KNOWN_FORMS.items()):
        found = F.filter(
            _matches(text, pattern, parts), lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least
        )
        spans.append(F.transform(found, lambda m: _named(kind, order, m["start"], m["end"])))
    candidates = F.filter(_matches(text, CANDIDATE), lambda m: ~m["match"].rlike("|".join(allowed)))
    return F.array_sort(F.concat(*spans, _once(candidates, _high_spans)))


def _high_spans(candidates: Column) -> Column:
    """Spans of high entropy within the candidates, class by class."""
    spans = []
    for order, (kind, (pattern, characters, least)) in enumerate(CLASSES.items(), len(KNOWN_FORMS)):
        runs = F.flatten(F.transform(candidates, lambda c: F.transform(
            _matches(c["match"], pattern), lambda m: F.struct((c["start"] + m["start"]).alias("start"), m["match"].alias("match"))
        )))
        windows = F.transform(
            runs,
            lambda m: F.struct(m["start"].alias("start"), _high_entropy(m["match"], characters, least).alias("high")),
        )
        high = F.filter(windows, lambda w: w["high"]["first"].isNotNull())
        spans.append(F.transform(
            high, lambda w: _named(kind, order, w["start"] + w["high"]["first"], w["start"] + w["high"]["last"] + WINDOW)
        ))
    return F.concat(*spans)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KNOWN_FORMS],
        F.sha2(_written(F.filter("found", lambda s: s["order"] < len(KNOWN_FORMS))), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
    )
