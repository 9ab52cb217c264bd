"""Shards, secrets and the quality classifier."""

from __future__ import annotations

import math
import random
import re
import string
import time
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import prose
from pricetide.llm.quality import fit_quality_model, quality_scorer
from pricetide.llm.secret_scan import find_secrets
from pricetide.llm.sharding import permuted, shuffle_into_shards


def test_permutation_is_one(spark):
    for n in (1, 2, 3, 5, 17, 100, 1031):
        places = spark.range(n).select(permuted(F.col("id"), F.lit(n), 3)).collect()
        assert sorted(r[0] for r in places) == list(range(n))


def test_shards_are_even_and_reproducible(docs, empty):
    keys = ["doc_id", "text"]
    first = shuffle_into_shards(docs, 5, keys)
    assert first.columns == [*docs.columns, "shard", "slot"]
    slots = defaultdict(list)
    for r in first.collect():
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(docs.repartition(7), 5, keys)
    assert sorted(first.select("doc_id", "shard", "slot").collect(), key=str) == sorted(again.select("doc_id", "shard", "slot").collect(), key=str)
    assert shuffle_into_shards(empty, 5, keys).count() == 0


def test_secrets(spark):
    # Made-up credentials and look-alikes.
    texts = {
        "é Password = 'abcdefghijkl' x": "assign:2:26", "token: short": "", "secret: token: abcdefghijklmnop": "",
        "AKIA" + "Z1" * 8: "access:0:20", "ff" * 8 + " " + "0a" * 7: "hex:0:16",
        "key 9F3AC07B51E2D846FA90 end": "entropy_hex:4:24", "id 00000000000000000000000": "hex:3:26", "qW3eR7tY1uI9oP5aS2dF8gH4": "entropy_base64:0:24",
        "example-qW3eR7tY1uI9oP5aS2dF8gH4": "", "": "", "a" * 30_000: "hex:0:30000",
    }
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    spans = F.transform(find_secrets(F.col("text")), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    found = {r.text: ",".join(r.found) for r in df.select("text", spans.alias("found")).collect()}
    assert found == texts | {None: ""}


def test_known_forms_equal_plain_patterns(spark):
    # Texts made up at random from parts of keys.
    values = random.Random(2)
    parts = ["password", "Token", "API_key", "secret=", ": ", "='", "AKIA", "AKIAZ9", "é", "\n", "0a1b2c3d", "ffffffffffffffff", "XyZ-12345", "QWERTY123456", " ", "="]
    rows = ["".join(values.choices(parts, k=values.randrange(40))) for _ in range(600)]
    patterns = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16),
    }
    spans = F.transform(F.filter(find_secrets(F.col("text")), lambda s: s["order"] < 3), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    found = spark.createDataFrame([(t,) for t in rows], "text string").select("text", spans.alias("found")).collect()
    for row in found:
        wanted = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, row.text) if len(m[group]) >= least
        ]
        assert row.found == [name for *_, name in sorted(wanted)]
    assert sum(len(row.found) for row in found) > 1000


def test_many_hashes_and_a_very_long_key_take_seconds(spark):
    # A made-up list of checksums and a made-up key.
    values = random.Random(6)
    hashes = "\n".join(f"{k} {values.getrandbits(128):032x}" for k in range(20_000))
    key = "".join(values.choices(string.ascii_letters + string.digits, k=200_000))
    started = time.monotonic()
    found = spark.createDataFrame([(hashes,), (key,)], "text string").select(F.size(find_secrets(F.col("text"))).alias("n")).collect()
    assert [r.n for r in found] == [20_000, 1] and time.monotonic() - started < 60


def test_random_keys_of_every_class_are_found_beside_identifiers(spark):
    # Keys made up at random for the test.
    values, lower, upper = random.Random(8), string.ascii_lowercase, string.ascii_uppercase
    classes = {"lower": lower + string.digits, "base32": upper + "234567", "mixed": lower + upper + string.digits}
    rows = [
        (name, size, f"id={''.join(values.choices(characters, k=size))} end")
        for name, characters in classes.items() for size in (20, 24, 32, 40) for _ in range(200)
    ]
    names = [
        "internationalization_of_2_names", "get_user_profile_by_id_2_async", "2024-05-how-to-bake-good-bread", "aaaaaaaaaaaaaaa1aaaaaaaaaaaa",
        "MAX_RETRY_COUNT_2_SECONDS", "0x00000000000000000000000000000001g", "order=12345678901234567890", "example-k3v9x0q7m2z8w4t6r1y5",
        "averyveryverylongidentifier2024",
    ]
    df = spark.createDataFrame(rows + [("names", 0, name) for name in names], "class string, size int, text string")
    found = df.select("class", "size", F.exists(find_secrets(F.col("text")), lambda s: s["kind"].startswith("entropy")).alias("hit"))
    rates = {(r["class"], r["size"]): r.rate for r in found.groupBy("class", "size").agg(F.avg(F.col("hit").cast("int")).alias("rate")).collect()}
    assert rates.pop(("names", 0)) == 0
    assert len(rates) == 12 and min(rates.values()) > 0.93 and all(rate > 0.98 for (_, size), rate in rates.items() if size > 24), rates


def test_window_entropy_is_that_of_its_counts(spark):
    from pricetide.llm.secret_scan import CLASSES, _high_entropy

    text = "A1B2C3D4E5F60718293A4B5C6D7E8F90AABBCC11"
    entropies = []
    for k in range(len(text) - 19):
        window = text[k : k + 20]
        entropies.append(-sum(window.count(c) / 20 * math.log2(window.count(c) / 20) for c in set(window)))
    least = sorted(entropies)[len(entropies) // 2] - 1e-9
    want = [k for k, e in enumerate(entropies) if e >= least]
    span = spark.range(1).select(_high_entropy(F.lit(text), CLASSES["entropy_hex"][1], least).alias("s")).first().s
    assert (span["first"], span["last"]) == (want[0], want[-1])


def test_classifier_tells_unseen_texts_apart(spark, docs, empty):
    bad = lambda k: " ".join(w.upper() + "!!" for w in prose(k, 60).split()) if k % 2 else "wort! " * 40
    rows = [(k, bad(k) if k % 4 == 0 or k % 4 == 1 else prose(k, 40 + k % 50)) for k in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 1)) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    score = quality_scorer(spark, fit_quality_model(corpus, labels, sample_rows=150))
    found = corpus.where("doc_id >= 200").select("doc_id", score(F.col("text")).alias("s")).collect()
    assert sum((r.s >= 0.7) == (r.doc_id % 4 > 1) for r in found) >= 196
    assert all(0 <= r.s <= 1 for r in docs.select(score(F.col("text")).alias("s")).collect())
    alone = quality_scorer(spark, fit_quality_model(empty, labels))
    assert {r.s for r in docs.select(alone(F.col("text")).alias("s")).collect()} == {0.5}
