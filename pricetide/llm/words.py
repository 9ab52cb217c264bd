"""Words, word hashes and word windows of whole Arrow batches of texts.

Texts are read as the UTF-8 bytes that Arrow already holds, so a batch is cut
into words by a table over byte values and hashed with array operations; no
text becomes a Python string.  Hashes have 64 bits and depend only on the
words, never on the batch, the task or the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but blanks and line ends belongs to a word.
SPACED_WORDS = ~_SPACES
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC_WORDS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the murmur finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of several texts: text i has words offsets[i] to offsets[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def windows(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; the last n - 1 of all are cut off.

        Windows that reach into the next text are there too: see ``whole``.
        """
        return window_hashes(self.hashes, n)

    def whole(self, n: int) -> np.ndarray:
        """Positions of the windows of n words that lie within one text."""
        counts = np.maximum(np.diff(self.offsets) - n + 1, 0)
        return ranges(self.offsets[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (count of them) for each pair, one after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of n consecutive items, built from windows of half the length."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    if n == 1:
        return hashes
    half = n // 2
    short = window_hashes(hashes, half)
    factor = np.uint64(pow(_WINDOW_BASE, half, 2**64))
    size = len(hashes) - 2 * half + 1
    double = short[:size] + short[half : half + size] * factor
    if n % 2:
        double = double[:-1] + hashes[2 * half :] * factor * factor
    return double


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offsets between them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, in_word: np.ndarray = SPACED_WORDS, lower: bool = False) -> Words:
    """The words of every text; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = in_word[data]
    edge = offsets[(offsets < len(data))]
    before = np.empty_like(inside)
    before[1:], before[edge] = inside[:-1], False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    if len(data):
        after[:-1] = inside[1:]
        after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    powers = _power_table(_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers[:-1], out=sums[1:])
    unshift = _power_table(pow(_BASE, -1, 2**64), len(data) + 1)
    hashes = mix((sums[ends] - sums[starts]) * unshift[starts])
    return Words(starts, ends, np.searchsorted(starts, offsets), hashes)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """A list column: the next ``counts[i]`` values go to row i."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def text_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id, as long, and the text, null as empty, under plain names."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def free_name(docs: DataFrame, name: str) -> str:
    """The name for a result column beside those of ``docs``: with underscores added while it is taken."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
