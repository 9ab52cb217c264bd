"""Packing of tokenised documents into training sequences of a fixed length.

Documents stay in order and are cut where it costs least: windows may end at
the end of a document for nothing, at the end of a sentence for a small penalty
and between other words for a larger one; an unused place in a window costs 1.
The cheapest cuts are found by dynamic programming over the possible cuts.  The
cost of a window is a sum of what belongs to its start and to its end, so the
best start for each end is the front of a monotone queue.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.words import ranges, text_rows, text_slices

LENGTH = 1024
#: Ends a document.
END_OF_DOCUMENT = 0
SENTENCE_CUT = 2
WORD_CUT = 12
#: Places inside a long sentence where a word cut is weighed are so many tokens apart.
WORD_CUT_STEP = 32
#: Tokens that cuts are chosen for at once.
BLOCK_TOKENS = 1_000_000
#: The split pattern that belongs to the byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Remembered are so many words at most, of at most this length, and with so many ids.
_KNOWN_WORDS, _KNOWN_CHARS, _KNOWN_IDS = 400_000, 64, 8_000_000
#: A run of white space, as the split pattern sees it, that is too long to be searched with it.
_LONG_BLANKS = 10_000
_LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{%d,}" % _LONG_BLANKS)
_SENTENCE_ENDS = ("", ".", "!", "?")
_BLANK_BEFORE_BLANK = re.compile(r" (?!\S)")
_WORD_STARTS = re.compile(r" (?=\S)")


class Tokenizer:
    """Token ids of whole texts by a byte-level vocabulary, remembering the ids of words.

    A blank before anything but white space always starts a token, so a text's
    ids are those of its parts between such blanks.
    """

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.ids, self.starts, self.ends_sentence = array("i"), array("q", [0]), bytearray()
        self.words = _Codes(self, " ")
        self.first_words = _Codes(self, "")

    def _tokens(self, part: str) -> list[int]:
        """Ids of a part; long runs of white space are taken out, but for the last sign before a word."""
        ids, done = [], 0
        for run in _LONG_RUN.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids += self.encoding.encode_ordinary(part[done : run.start()]) + self.unsplit.encode_ordinary(part[run.start() : end])
            done = end
        return ids + self.encoding.encode_ordinary(part[done:])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every text its ids and the places right after its sentences."""
        if len(self.words) > _KNOWN_WORDS or len(self.ids) > _KNOWN_IDS:
            self._forget()
        coded = []
        for text in texts:
            parts = _WORD_STARTS.split(text) if _BLANK_BEFORE_BLANK.search(text) else text.split(" ")
            codes = [self.first_words[parts[0]]]
            codes.extend(map(self.words.__getitem__, parts[1:]))
            coded.append(np.array(codes))
        # Views, not copies; they have to be gone before words are added again.
        ids, starts = np.frombuffer(self.ids, np.int32), np.frombuffer(self.starts, np.int64)
        ends_sentence = np.frombuffer(self.ends_sentence, np.uint8)
        out = []
        for codes in coded:
            counts = starts[codes + 1] - starts[codes]
            out.append((ids[ranges(starts[codes], counts)], np.cumsum(counts)[ends_sentence[codes] == 1]))
        return out


class _Codes(dict):
    """Numbers of the short words met so far, each with the same text before it."""

    def __init__(self, tokenizer: Tokenizer, before: str) -> None:
        self.tokenizer, self.before = tokenizer, before

    def __missing__(self, word: str) -> int:
        known, part = self.tokenizer, self.before + word
        known.ids.extend(known.encoding.encode_ordinary(part) if len(part) < _LONG_BLANKS else known._tokens(part))
        known.starts.append(len(known.ids))
        known.ends_sentence.append(part[-1:] in _SENTENCE_ENDS or "\n" in part)
        code = len(known.ends_sentence) - 1
        if len(part) <= _KNOWN_CHARS:
            self[word] = code
        return code


_tokenizers: dict[bytes, Tokenizer] = {}


def tokenizer_for(vocabulary: bytes) -> Tokenizer:
    """One tokenizer for each vocabulary and Python process."""
    if vocabulary not in _tokenizers:
        _tokenizers[vocabulary] = Tokenizer(vocabulary)
    return _tokenizers[vocabulary]


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Indices of the cheapest cuts, from the first place to the last.

    Neighbouring places are at most ``length`` apart.  A window costs the
    penalty of the cut that ends it and its unused places.
    """
    at, penalty = places.tolist(), penalties.tolist()
    cost, came_from = [0.0] * len(at), [0] * len(at)
    queue = deque([(at[0], at[0], 0)])  # (cost so far plus place, place, index), cheapest first
    for j in range(1, len(at)):
        place = at[j]
        while queue[0][1] < place - length:
            queue.popleft()
        best = queue[0]
        came_from[j] = best[2]
        start = penalty[j] + length + best[0]  # the cost of a window from here on, but for its end
        while queue and queue[-1][0] >= start:
            queue.pop()
        queue.append((start, place, j))
        cost[j] = start - place
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return np.array(cuts[::-1])


class _Packer:
    """Packs a stream of documents; at most a block of tokens waits."""

    def __init__(self, length: int, first_sequence: int) -> None:
        self.length, self.sequence = length, first_sequence
        self.waiting: list[tuple] = []  # (doc_id, start, doc_tokens, ids, places where a sentence ends)
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentences: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = np.append(ids, np.int32(END_OF_DOCUMENT))
        for start in range(0, len(ids), BLOCK_TOKENS):
            part = ids[start : start + BLOCK_TOKENS]
            inside = sentences[(sentences > start) & (sentences < start + len(part))] - start
            self.waiting.append((doc_id, start, len(ids), part, inside))
            self.tokens += len(part)
            if self.tokens >= BLOCK_TOKENS:
                yield self.pack(last=False)

    def pack(self, last: bool) -> pa.RecordBatch:
        """The pieces of all windows but the last, which waits; at the end, of all."""
        doc_starts = np.cumsum([0] + [len(w[3]) for w in self.waiting])
        total = int(doc_starts[-1])
        sentence_ends = np.concatenate([w[4] + s for w, s in zip(self.waiting, doc_starts)])
        penalties = np.full(total + 1, -1.0)
        penalties[sentence_ends] = SENTENCE_CUT
        penalties[doc_starts] = 0
        soft = np.flatnonzero(penalties >= 0)
        gaps = np.diff(soft)
        hard = ranges(soft[:-1] // WORD_CUT_STEP + 1, (soft[1:] - 1) // WORD_CUT_STEP - soft[:-1] // WORD_CUT_STEP)
        hard = hard[np.repeat(gaps > WORD_CUT_STEP, (soft[1:] - 1) // WORD_CUT_STEP - soft[:-1] // WORD_CUT_STEP)] * WORD_CUT_STEP
        penalties[hard] = WORD_CUT
        places = np.flatnonzero(penalties >= 0)
        cuts = places[best_cuts(places, penalties[places], self.length)]
        if last:
            # A power of two needs no padding, so what is left over goes into windows of such lengths.
            rest, at = int(cuts[-1] - cuts[-2]), int(cuts[-2])
            sizes = [1 << k for k in range(self.length.bit_length(), -1, -1) if rest >> k & 1]
            cuts = np.concatenate([cuts[:-1], at + np.cumsum(sizes)])
            end = total
        else:
            cuts = cuts[:-1]
            end = int(cuts[-1])
        edges = np.union1d(cuts, doc_starts[doc_starts < end])
        starts, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(doc_starts, starts, side="right") - 1
        window = np.searchsorted(cuts, starts, side="right") - 1
        ids = np.concatenate([w[3] for w in self.waiting])
        part_starts = np.array([w[1] for w in self.waiting])
        piece_ends = np.append(starts, end)
        batch = pa.RecordBatch.from_arrays(
            [pa.array([self.waiting[d][0] for d in doc], pa.int64()), pa.array(part_starts[doc] + starts - doc_starts[doc]),
             pa.array(lengths), pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((piece_ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
             pa.array([self.waiting[d][2] for d in doc], pa.int64()), pa.array(self.sequence + window), pa.array(starts - cuts[window])],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts) - 1
        self.waiting = [
            (i, s + max(0, end - a), n, part[max(0, end - a) :], ends[ends > end - a] - max(0, end - a))
            for (i, s, n, part, ends), a in zip(self.waiting, doc_starts) if a + len(part) > end
        ]
        self.tokens = total - end
        return batch


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: bytes, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer = tokenizer_for(vocabulary)
    packer = _Packer(length, TaskContext.get().partitionId() << 32)
    for batch in text_slices(batches):
        encoded = tokenizer.encode(batch.column("text").to_pylist())
        for doc_id, (ids, sentences) in zip(batch.column("doc_id").to_pylist(), encoded):
            yield from packer.add(doc_id, ids, sentences)
    if packer.tokens:
        yield packer.pack(last=True)


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row for each piece of a document in a sequence of at most ``length`` tokens.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` the tokens of its document before it, ``doc_tokens`` all of them
    with the one that ends it; ``sequence_id`` and ``offset`` say where it goes.
    Null and empty texts have that last token alone; repeated rows and null ids
    are packed like others.  ``vocabulary_path`` is a rank file, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.

    Each partition is packed by itself in the order of ids, with nothing
    shuffled.  Its last window is cut into lengths of powers of two, which need
    no padding.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    return (
        text_rows(docs, id_column, text_column).sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda b: _pack(b, vocabulary.value, length),
            "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
