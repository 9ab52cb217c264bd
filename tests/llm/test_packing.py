"""Packing: every token once and in place, cheapest cuts, and ids as the tokenizers library gives them."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer as Reference

from conftest import texts
from pricetide.llm.packing import Tokenizer, best_cuts, pack_documents


def test_ids_equal_the_reference_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        own = Tokenizer(file.read())
    reference = Reference.from_file(f"{folder}/byte_bpe_50k.json")
    odd = ["", " ", "  two  blanks ", "a \n b\n\n  c", "tab\t x", "don't they'll", "ß x   y", "12 345,6 %%%", "日本 語 🙂", "\x1c a \x85 b"]
    signs = random.Random(4).choices(" \n\tab.'s1é ", k=3000)
    odd += ["".join(signs[k : k + 30]) for k in range(0, 3000, 30)]
    assert [ids.tolist() for ids, _ in own.encode(odd)] == [e.ids for e in reference.encode_batch(odd, add_special_tokens=False)]


def test_very_long_blanks_and_unspaced_texts():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        own = Tokenizer(file.read())
    reference = Reference.from_file(f"{folder}/byte_bpe_50k.json")
    odd = [" " * 1_000_000, "\n" * 1_000_000, "a" + " " * 20_000 + "b \n" + "\n" * 30_000 + "\tc" + " " * 15_000, "x" + "\t " * 10_000 + "y's"]
    assert [ids.tolist() for ids, _ in own.encode(odd)] == [e.ids for e in reference.encode_batch(odd, add_special_tokens=False)]
    signs = random.Random(5)
    for _ in range(40):  # made-up texts without blanks, none like another
        own.encode(["".join(map(chr, signs.choices(range(0x4E00, 0x9FA5), k=100_000)))])
    assert len(own.ids) < 9_000_000 and len(own.words) + len(own.first_words) == 0


def test_cuts_cost_as_little_as_any():
    values = random.Random(8)
    for _ in range(60):
        places = np.cumsum([0] + values.choices(range(1, 6), k=14))
        penalties = np.array(values.choices([0, 2, 12], k=15), float)
        cost = [0.0] + [1e9] * 14
        for j in range(1, 15):
            cost[j] = penalties[j] + min(cost[i] + 8 - (places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 8)
        cuts = best_cuts(places, penalties, 8)
        assert max(np.diff(places[cuts])) <= 8
        assert sum(penalties[cuts[1:]]) + sum(8 - np.diff(places[cuts])) == cost[-1]


def test_every_token_lies_in_one_piece(docs, empty):
    pieces = pack_documents(docs.coalesce(2), length=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
        assert len(p.ids) == 4 * p.length
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    reference = Reference.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for doc_id, text in texts():
        if doc_id not in (70, None):
            own = sorted(documents[doc_id], key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.ids for p in own), "<u4")
            assert len(ids) == own[0].doc_tokens and own[0].start == 0
            assert ids.tolist() == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
    assert len([p for p in documents[None] if p.start == 0]) == 2
    assert pack_documents(empty).count() == 0
