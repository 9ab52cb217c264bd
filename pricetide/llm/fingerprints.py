"""Document fingerprints by consistent weighted sampling.

A text is a set of terms with weights: its word shingles and how often each
occurs.  Every term has, for every sample, two gamma variates and a uniform one
that depend on nothing else.  They give each weighted term a value, and a sample
is the term with the smallest value together with its quantised weight.  Two
texts agree in a sample with a probability that equals their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.words import find_words, free_name, mix, text_slices, window_hashes

SHINGLE_WORDS = 5
SAMPLES = 64
#: Rows of random variates.  Three parts of a term's hash choose one row each, so two terms hardly ever share all three.
ROWS = 1 << 17
#: Terms handled at once, so that a long text needs no more memory than a short one.
_BLOCK_TERMS = 4096
_DIGITS = 4


@lru_cache(maxsize=1)
def _variates(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every row and sample: r, the logarithm of c, and beta."""
    random = np.random.default_rng(4096)
    r = random.standard_gamma(2, (ROWS, samples), np.float32)
    c = random.standard_gamma(2, (ROWS, samples), np.float32)
    return r, np.log(c, out=c), random.random((ROWS, samples), np.float32)


def _sampled(shingles: np.ndarray, samples: int) -> bytes:
    """The samples of one text, each as a 16-bit number."""
    tables = _variates(samples)
    terms, weights = np.unique(shingles, return_counts=True)
    least, chosen, every = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64), np.arange(samples)
    for start in range(0, len(terms), _BLOCK_TERMS):
        own, weight = terms[start : start + _BLOCK_TERMS], weights[start : start + _BLOCK_TERMS]
        r, values, beta = (
            table.take((own >> np.uint64(17 * k) & np.uint64(ROWS - 1)).astype(np.int64), axis=0) for k, table in enumerate(tables)
        )
        steps = np.zeros(values.shape, np.int32)
        heavy = np.flatnonzero(weight > 1)
        if len(heavy):
            steps[heavy] = np.floor(np.log(weight[heavy]).astype(np.float32)[:, None] / r[heavy] + beta[heavy])
            beta[heavy] -= steps[heavy]
        beta -= 1
        beta *= r
        values += beta
        place = values.argmin(axis=0)
        value = values[place, every]
        better = value < least
        least[better] = value[better]
        chosen[better] = (own[place] + steps[place, every].astype(np.uint64))[better]
    return (mix(chosen) >> np.uint64(48)).astype(">u2").tobytes()


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS, samples: int = SAMPLES) -> pa.Array:
    """A fingerprint for every text: ``samples`` numbers of four hex digits; of a text without words, none.

    Shingles run over the edges of a text, filled up with blanks, so that short
    texts have several terms too.
    """
    words = find_words(texts, lower=True)
    counts, pad = np.diff(words.offsets), shingle_words - 1
    doc = np.repeat(np.arange(len(counts)), counts)
    padded = np.zeros(len(doc) + pad * (len(counts) + 1), np.uint64)
    padded[np.arange(len(doc)) + pad * (doc + 1)] = words.hashes
    shingles = mix(window_hashes(padded, shingle_words))
    starts = words.offsets[:-1] + pad * np.arange(len(counts))
    return pa.array([
        _sampled(shingles[s : s + n + pad], samples).hex() if n else "" for s, n in zip(starts.tolist(), counts.tolist())
    ], pa.string())


def fingerprint_texts(docs: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` with each text column that ``columns`` names replaced by the fingerprint column it maps to.

    Equal texts have equal fingerprints, in every run.  Null, empty and blank
    texts have the empty fingerprint.  Other columns and all rows stay; a fingerprint
    column gets an underscore if another column has its name.
    """
    rest = [f for f in docs.schema.fields if f.name not in columns]
    kept = docs.select(*[f.name for f in rest])
    schema = T.StructType(rest + [T.StructField(free_name(kept, name), T.StringType()) for name in columns.values()])

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns))):
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in rest] + [fingerprints(batch.column(c), samples=samples) for c in columns],
                schema.names,
            )

    return docs.select(*[f.name for f in rest], *columns).mapInArrow(fingerprinted, schema)


def likeness(a: str, b: str) -> Column:
    """Share of samples in which two fingerprint columns agree; texts without words are alike."""
    places = F.sequence(F.lit(1), F.length(a), F.lit(_DIGITS))
    same = F.size(F.filter(places, lambda i: F.col(a).substr(i, F.lit(_DIGITS)) == F.col(b).substr(i, F.lit(_DIGITS))))
    return (
        F.when((F.length(a) == 0) | (F.length(b) == 0), (F.col(a) == F.col(b)).cast("double"))
        .otherwise(same * _DIGITS / F.length(a))
    )
