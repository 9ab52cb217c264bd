"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, then exact sets.

A document is its set of word shingles.  Documents with one and the same set
form a class and are handled once.  A class's signature holds 16-bit MinHash
symbols in chunks of six.  Two signatures that differ in fewer symbols than
there are twice the chunks share, by the pigeonhole principle, a chunk with at
most one difference; so each chunk is indexed six times, every time without one
of its symbols, and such a pair meets under an equal key.  Keys tie classes
into families; within a family all sets are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components
from pricetide.llm.words import find_words, list_column, mix, ranges, text_rows, text_slices
from pricetide.session import materialise

SHINGLE_WORDS = 5
CHUNK_SYMBOLS = 6
#: Chance that a pair just at the threshold meets under no key.
MISSED = 1e-5
#: Shingles (and 200 more for each set) of a block: what a task compares with another block at once.
BLOCK_SHINGLES = 400_000
_COLUMNS = 4096


def chunks_for(percent: int) -> int:
    """Chunks that a signature needs, so that pairs at the threshold are missed as rarely as ``MISSED``."""
    j = percent / 100
    close = j**CHUNK_SYMBOLS + CHUNK_SYMBOLS * (1 - j) * j ** (CHUNK_SYMBOLS - 1)
    return 1 if close >= 1 else math.ceil(math.log(MISSED) / math.log(1 - close))


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, text after text, and how many each has."""
    words = find_words(texts, lower=True)
    n_words = np.diff(words.offsets)
    windows = mix(words.windows(shingle_words))
    sets = []
    for start, n in zip(words.offsets[:-1], n_words):
        if n >= shingle_words:
            sets.append(np.unique(windows[start : start + n - shingle_words + 1]))
        elif n:
            factors = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
            sets.append(mix((words.hashes[start : start + n] * factors).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets or [np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for every set; equal sets have equal ones."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int, symbols: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(77)
    factors = random.integers(1, 2**63, symbols, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in text_slices(batches):
        values, sizes = shingle_sets(batch.column("text"), shingle_words)
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        signature = np.zeros((batch.num_rows, symbols), np.uint16)
        if len(filled):
            for k, factor in enumerate(factors):
                least = np.minimum.reduceat(values * factor, starts)
                signature[filled, k] = mix(least) >> np.uint64(48)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(_set_ids(values, sizes)),
             pa.array([row.tobytes() for row in signature], pa.binary())],
            ["doc_id", "n_shingles", "node", "signature"],
        )


def _chunk_keys(batches: Iterator[pa.RecordBatch], chunks: int) -> Iterator[pa.RecordBatch]:
    """(key, node): every chunk of a signature without each one of its symbols."""
    for batch in batches:
        raw = b"".join(batch.column("signature").to_pylist())
        symbols = np.frombuffer(raw, np.uint16).reshape(batch.num_rows, chunks, CHUNK_SYMBOLS).astype(np.uint64)
        keys = []
        for left_out in range(CHUNK_SYMBOLS):
            key = np.broadcast_to(np.arange(chunks, dtype=np.uint64) * np.uint64(8) + np.uint64(left_out), symbols.shape[:2])
            for k in range(CHUNK_SYMBOLS):
                if k != left_out:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + symbols[:, :, k])
            keys.append(key)
        keys = np.stack(keys, axis=2).reshape(-1).view(np.int64)
        nodes = np.repeat(batch.column("node").to_numpy(), chunks * CHUNK_SYMBOLS)
        for start in range(0, len(keys), 200_000):
            part = slice(start, start + 200_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(nodes[part])], ["key", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """The shingles of the documents that stand for their class."""
    for batch in text_slices(batches):
        values, sizes = shingle_sets(batch.column("text"), shingle_words)
        right = _set_ids(values, sizes) == batch.column("node").to_numpy()
        values = values[ranges((np.cumsum(sizes) - sizes)[right], sizes[right])]
        rest = batch.filter(pa.array(right))
        yield pa.RecordBatch.from_arrays(
            [rest.column("family"), rest.column("block"), rest.column("node"), list_column(values.view(np.int64), sizes[right])],
            ["family", "block", "node", "shingles"],
        )


def set_overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each two sets share, as a square matrix; its diagonal means nothing."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(shared.sum()), _COLUMNS):
        start, stop = np.searchsorted(column, [first, first + _COLUMNS])
        table = np.zeros((len(sizes), _COLUMNS), np.float32)
        table[owner[start:stop], column[start:stop] - first] = 1
        overlaps += table @ table.T
    return overlaps


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Each set of the group with the smallest one that a chain of links leads to."""
    nodes = table.column("node").to_numpy()
    lists = table.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    overlaps = set_overlaps(lists.flatten().to_numpy(), sizes)
    links = 100 * overlaps >= percent * (sizes[:, None] + sizes[None, :] - overlaps)
    np.fill_diagonal(links, True)
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root
        root = np.where(links, root[None, :], len(nodes)).min(axis=1)
    far = root != np.arange(len(nodes))
    return pa.table({"a": nodes[far], "b": nodes[root[far]]})


def _size_ranges(related: DataFrame) -> DataFrame:
    """Where the sets of each size lie when a family's sets are laid out by size, and how much room they take.

    Only one row for each size is ordered, however many sets a family has.
    """
    by_size = Window.partitionBy("family").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, 0)
    weights = related.groupBy("family", "n_shingles").agg(F.sum(F.col("n_shingles") + 200).alias("weight"))
    return weights.withColumn("start", F.sum("weight").over(by_size) - F.col("weight"))


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their sets have at least ``percent`` percent of
    their union in common; a component is everything that links join.  Its id
    is its smallest document id, and the document of that id is kept.  Texts
    shorter than a shingle count as one shingle; null, empty and blank texts
    have none, are linked with nothing and kept.  Repeated rows get equal
    results; a null id is only a component's id where no other id is in it.

    Whole texts are shuffled once, and only class representatives in families
    of two or more pass on their sets.  Large families are cut into blocks by
    set size, and only blocks whose sizes allow a link are compared.
    """
    chunks = chunks_for(percent)
    texts = text_rows(docs, id_column, text_column)
    rows = materialise(
        texts.mapInArrow(
            lambda b: _signatures(b, shingle_words, chunks * CHUNK_SYMBOLS),
            "doc_id long, n_shingles long, node long, signature binary",
        )
    )
    classes = materialise(
        rows.where("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    keys = classes.select("node", "signature").mapInArrow(lambda b: _chunk_keys(b, chunks), "key long, node long")
    met = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    families = connected_components(
        keys.join(met, "key").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    )
    related = materialise(families.withColumnRenamed("root", "family").join(classes.drop("signature"), "node"))
    # Sets of one size are spread over its range, so blocks stay alike in weight and ordered by size.
    place = F.col("start") + F.col("weight") * (F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20)
    members = related.join(_size_ranges(related), ["family", "n_shingles"]).withColumn(
        "block", F.floor(place / BLOCK_SHINGLES)
    ).select("node", "family", "doc_id", "n_shingles", "block")
    blocks = members.groupBy("family", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    cells = (
        blocks.select("family", F.col("block").alias("low"), F.col("most").alias("low_most"))
        .join(blocks.select("family", F.col("block").alias("high"), F.col("least").alias("high_least")), "family")
        .where(f"low <= high AND 100 * low_most >= {percent} * high_least")
        .select("family", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    )
    sets = (
        texts.join(members.drop("n_shingles").hint("shuffle_hash"), texts.doc_id.eqNullSafe(members.doc_id))
        .select("text", "node", "family", "block")
        .mapInArrow(lambda b: _full_sets(b, shingle_words), "family long, block long, node long, shingles array<long>")
    )
    links = (
        sets.join(cells, ["family", "block"]).groupBy("family", "low", "high")
        .applyInArrow(lambda t: _linked(t, percent), "a long, b long")
    )
    roots = connected_components(links)
    least = classes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = least.join(named, "root").select("node", "component_id")
    return (
        rows.drop("signature").join(found, "node", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents, linked from a similarity of 0.85 on."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
