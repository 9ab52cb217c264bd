"""Small made-up documents: copies, near-copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

_WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "ré", "so", "Ta", "vü") for b in ("ber", "din", "fal", "gom", "hes", "jut", "pol", "qi")]


def prose(seed: int, n: int) -> str:
    """Made-up words in sentences and lines."""
    words = random.Random(seed).choices(_WORDS, k=n)
    return " ".join(w + (".\n" if k % 17 == 16 else "") for k, w in enumerate(words))


def texts() -> list[tuple]:
    long, passage = prose(1, 3000), prose(2, 60)
    rows = [(k, prose(100 + k, 20 + 7 * k)) for k in range(30)]
    rows += [(40, long), (41, long), (42, long.replace("kaber", "KABER")), (43, long + " " + prose(3, 100))]
    rows += [(50 + k, f"{prose(200 + k, 30)}\n{passage}\n{prose(300 + k, 25)}") for k in range(4)]
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "one"), (64, "one two three"), (65, "wort " * 80), (66, "x" * 50_000)]
    rows += [(70, prose(9, 90)), (70, prose(9, 90)), (70, prose(10, 70)), (None, prose(11, 80)), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with further columns whose names operators might use themselves."""
    rows = [(i, t, "x", k, k, k, "y", 0.5) for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, block int, node int, size int, key string, score double")


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
