"""Removal of repeated word passages, found level by level with windows of doubled length.

Level one holds windows of half the final length.  Not all of them: in every
full window the half window with the smallest hash is selected, so equal full
windows select equal halves.  Only halves that occur more than once are extended
to full windows, and only those are compared across the corpus.

Documents are dealt into slices of about a thousand, or fewer if they are long.  A slice sends each hash
once, however often it occurs in it, so a passage that a third of the corpus
repeats costs one entry a slice.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.words import Words, find_words, list_column, mix, ranges, text_bytes, text_rows, text_slices

#: Documents of a slice, handled together in one task, and bytes of their texts, about.
SLICE_DOCS, SLICE_TEXT = 1000, 8_000_000
#: Slices whose hashes one comparing task gets the share of.
SLICES_A_BUCKET = 16
_LAST = np.uint64(2**64 - 1)
_LEVEL = "slice long, bucket long, hashes array<long>, docs array<long>"


def _sliding(values: np.ndarray, n: int, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over each n consecutive values."""
    width = 1
    while 2 * width <= n:
        values, width = reduce(values[:-width], values[width:]), 2 * width
    rest = n - width
    return reduce(values[:-rest], values[rest:]) if rest else values


class _Slice:
    """The documents of a slice in order, with the hashes of their windows."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        parts = [find_words(b.column("text")) for b in text_slices(self.table.combine_chunks().to_batches())]
        self.offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.offsets) for p in parts]))])
        words = Words(None, None, self.offsets, np.concatenate([p.hashes for p in parts]))
        self.window, self.half = window, window // 2
        self.at = words.whole(window)
        self.full = mix(words.windows(window)[self.at]) if len(self.at) else np.zeros(0, np.uint64)
        self.halves = np.full(len(words.hashes), _LAST)
        short = words.whole(self.half)
        self.halves[short] = mix(words.windows(self.half)[short]) if len(short) else []
        order = np.argsort(self.full, kind="stable")
        first = np.ones(len(order), bool)
        first[1:] = self.full[order][1:] != self.full[order][:-1]
        #: Windows that occur in the slice for the first time.
        self.first = np.zeros(len(order), bool)
        self.first[order[first]] = True

    def selected(self) -> np.ndarray:
        """Where a half window is the smallest of a full window; with equal ones, all are."""
        chosen = np.zeros(len(self.halves), bool)
        if len(self.at):
            inner = self.window - self.half + 1
            least = np.zeros(len(self.halves), np.uint64)
            least[self.at] = _sliding(self.halves, inner, np.minimum)[self.at]
            around = np.concatenate([np.zeros(inner - 1, np.uint64), least])
            chosen = (_sliding(around, inner, np.maximum) == self.halves) & (self.halves != _LAST)
        return chosen

    def extendable(self, repeated: np.ndarray) -> np.ndarray:
        """Which full windows have a selected half that is repeated."""
        inner = self.window - self.half + 1
        least = _sliding(self.halves, inner, np.minimum)[self.at]
        return np.isin(least, repeated)

    def doc_ids(self, words: np.ndarray) -> np.ndarray:
        """The ids of the documents that hold these words; null counts as the largest."""
        ids = pc.fill_null(self.table.column("doc_id"), 2**63 - 1).to_numpy()
        return ids[np.searchsorted(self.offsets, words, side="right") - 1]


def _dealt(slice_id: int, hashes: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    """A row for each bucket, with the hashes that fall into it."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    used = np.flatnonzero(counts)
    return pa.table({
        "slice": np.full(len(used), slice_id), "bucket": used,
        "hashes": list_column(hashes[order].view(np.int64), counts[used]), "docs": list_column(docs[order], counts[used]),
    })


def _half_windows(table: pa.Table, window: int, buckets: int) -> pa.Table:
    """Selected half windows of a slice, each once; ``docs`` holds how often it occurs, at most 2."""
    part = _Slice(table, window)
    hashes, counts = np.unique(part.halves[part.selected()], return_counts=True)
    return _dealt(table.column("slice")[0].as_py(), hashes, np.minimum(counts, 2), buckets)


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lists = table.column("hashes").combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    slices = np.repeat(table.column("slice").to_numpy(), counts)
    return slices, lists.flatten().to_numpy(), table.column("docs").combine_chunks().flatten().to_numpy()


def _by_slice(slices: np.ndarray, hashes: np.ndarray) -> pa.Table:
    order = np.argsort(slices, kind="stable")
    used, counts = np.unique(slices, return_counts=True)
    return pa.table({"slice": used, "hashes": list_column(hashes[order], counts)})


def _repeated_halves(table: pa.Table) -> pa.Table:
    """The half windows of a bucket that occur more than once, for every slice that has them."""
    slices, hashes, counts = _flat(table)
    _, place = np.unique(hashes, return_inverse=True)
    often = np.bincount(place, weights=counts)[place] > 1
    return _by_slice(slices[often], hashes[often])


def _told(table: pa.Table) -> np.ndarray:
    return table.column("hashes").combine_chunks().flatten().to_numpy().view(np.uint64) if table.num_rows else np.zeros(0, np.uint64)


def _full_windows(table: pa.Table, repeated: pa.Table, window: int, buckets: int) -> pa.Table:
    """The full windows that repeated halves are extended to, each at its first place in the slice."""
    if not table.num_rows or not repeated.num_rows:
        return pa.table({"slice": pa.array([], "int64"), "bucket": pa.array([], "int64"), "hashes": list_column(np.zeros(0, np.int64), []), "docs": list_column(np.zeros(0, np.int64), [])})
    part = _Slice(table, window)
    chosen = part.first & part.extendable(_told(repeated))
    return _dealt(table.column("slice")[0].as_py(), part.full[chosen], part.doc_ids(part.at[chosen]), buckets)


def _later_windows(table: pa.Table) -> pa.Table:
    """The windows of a bucket that an earlier document of another slice has too."""
    slices, hashes, docs = _flat(table)
    order = np.lexsort((slices, docs, hashes))
    later = np.zeros(len(order), bool)
    later[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    return _by_slice(slices[later], hashes[later])


def _kept_words(table: pa.Table, later: pa.Table, window: int) -> pa.Table:
    """Every document without the words of windows that started earlier."""
    if not table.num_rows:
        return pa.table({"doc_id": pa.array([], "int64"), "n_words": pa.array([], "int64"), "n_removed": pa.array([], "int64"), "text": pa.array([], "string")})
    part = _Slice(table, window)
    gone = part.at[~part.first | np.isin(part.full, _told(later))]
    edges = np.zeros(part.offsets[-1] + 1, np.int64)
    np.add.at(edges, gone, 1)
    np.add.at(edges, gone + window, -1)
    kept = np.cumsum(edges[:-1]) == 0
    sums = np.concatenate([[0], np.cumsum(kept)])
    n_kept = np.diff(sums[part.offsets])
    texts, done = [], 0
    for batch in text_slices(part.table.combine_chunks().to_batches()):
        texts.append(joined_words(batch.column("text"), kept[part.offsets[done] : part.offsets[done + batch.num_rows]]))
        done += batch.num_rows
    n_words = np.diff(part.offsets)
    return pa.table({"doc_id": part.table.column("doc_id"), "n_words": n_words, "n_removed": n_words - n_kept, "text": pa.chunked_array(texts)})


def joined_words(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single blanks."""
    words, (data, _) = find_words(texts), text_bytes(texts)
    sizes = (words.ends - words.starts + 1)[kept]
    places = np.minimum(ranges(words.starts[kept], sizes), max(len(data) - 1, 0))
    joined = data[places]
    stops = np.cumsum(sizes)
    joined[stops - 1] = ord(" ")
    word_ends = np.concatenate([[0], stops])
    text_ends = word_ends[np.concatenate([[0], np.cumsum(kept)])[words.offsets]]
    some = np.diff(text_ends) > 0
    drop = np.zeros(len(joined), bool)
    drop[text_ends[1:][some] - 1] = True
    offsets = np.concatenate([[0], np.cumsum(np.diff(text_ends) - some)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(joined[~drop]))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row: the text without repeated passages.

    A word goes if a window of ``window`` words around it also starts earlier,
    in a document of smaller id or further up in its own.  What is left is
    joined by single blanks.  Null and empty texts have no words.  Rows with
    equal ids come in the order of their texts' hashes, a null id comes last;
    of fully repeated rows, one keeps its words.
    """
    rows = text_rows(docs, id_column, text_column)
    count, size = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    slices = max(1, math.ceil(count / SLICE_DOCS), math.ceil((size or 0) / SLICE_TEXT))
    buckets = math.ceil(slices / SLICES_A_BUCKET)
    dealt = rows.withColumn("row", F.xxhash64("doc_id", "text")).withColumn("slice", F.pmod("row", F.lit(slices)).cast("long"))
    halves = dealt.groupBy("slice").applyInArrow(lambda t: _half_windows(t, window, buckets), _LEVEL)
    repeated = halves.groupBy("bucket").applyInArrow(_repeated_halves, "slice long, hashes array<long>")
    full = (
        dealt.groupBy("slice").cogroup(repeated.groupBy("slice"))
        .applyInArrow(lambda t, r: _full_windows(t, r, window, buckets), _LEVEL)
    )
    later = full.groupBy("bucket").applyInArrow(_later_windows, "slice long, hashes array<long>")
    return (
        dealt.groupBy("slice").cogroup(later.groupBy("slice"))
        .applyInArrow(lambda t, r: _kept_words(t, r, window), "doc_id long, n_words long, n_removed long, text string")
    )


def passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and the digest of what is left, for every document."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
