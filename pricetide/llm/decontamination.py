"""Benchmark passages in training documents, found through an index of every shard.

A benchmark item's phrases are all its windows of ten consecutive words.  Each
shard of documents is indexed (see ``fm_index``) and searched for all phrases at
once.  Only stretches of words that the benchmark uses can hold a phrase, so the
index leaves the others out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.fm_index import FMIndex
from pricetide.llm.words import (
    ALPHANUMERIC_WORDS, Words, find_words, free_name, list_column, mix, ranges, text_bytes, text_slices, window_hashes,
)
from pricetide.session import materialise

PHRASE_WORDS = 10
#: Every task gets the benchmark; a larger one is searched for in parts, one after another.
PART_BYTES = 64_000_000
#: Phrases that an index is searched for in one step.
SEARCHED_AT_ONCE = 200_000


class Phrases:
    """All phrases of a benchmark, each with the set of items that hold it.

    Words have numbers, written once item by item; a phrase is the place where its
    last word stands.  Before each item -1 fills the places that short items lack.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], phrase_words: int) -> None:
        words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_WORDS, lower=True)
        counts, self.before = np.diff(words.offsets), phrase_words - 1
        self.item_ids, self.known = np.array([item for item, _ in items], object), np.unique(words.hashes)
        places = np.arange(len(words.hashes)) + self.before * (np.repeat(np.arange(len(items)), counts) + 1)
        self.numbers = np.full(len(places) + self.before * (len(items) + 1), -1, np.int32)
        self.numbers[places] = np.searchsorted(self.known, words.hashes) + 1
        hashes = np.zeros(len(self.numbers), np.uint64)
        hashes[places] = words.hashes

        n_phrases = np.maximum(counts - self.before, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(items)), n_phrases)
        ends = places[ranges(words.offsets[:-1] + np.minimum(counts, phrase_words) - 1, n_phrases)]
        _, first, phrase = np.unique(mix(window_hashes(hashes, phrase_words)[ends - self.before]), return_index=True, return_inverse=True)
        self.ends, self.sizes = ends[first].astype(np.int32), np.minimum(counts, phrase_words)[owner[first]].astype(np.int32)
        # Phrases of one shared text have the same items, so their set is written once.
        phrase, owner = np.divmod(np.unique(phrase * max(len(items), 1) + owner), max(len(items), 1))
        sets, sizes = np.zeros(len(first), np.uint64), np.bincount(phrase, minlength=len(first))
        np.add.at(sets, phrase, mix(owner.astype(np.uint64) + np.uint64(1)))
        _, sample, self.owner_set = np.unique(sets, return_index=True, return_inverse=True)
        self.owner_counts = sizes[sample]
        self.owners = owner[ranges((np.cumsum(sizes) - sizes)[sample], self.owner_counts)].astype(np.int32)
        self.owner_starts = np.cumsum(self.owner_counts) - self.owner_counts

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every occurrence within one text."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.ends) or not len(words.hashes):
            return nothing
        at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        used = self.known[at] == words.hashes
        before = np.concatenate([[False], used[:-1]])
        before[words.offsets[:-1][words.offsets[:-1] < len(used)]] = False
        after = np.concatenate([used[1:], [False]])
        after[words.offsets[1:][words.offsets[1:] > 0] - 1] = False
        starts, ends = np.flatnonzero(used & ~before), np.flatnonzero(used & ~after) + 1
        long = ends - starts >= self.sizes.min()
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return nothing
        places = np.concatenate([[-1], ranges(starts, sizes + 1)])
        stops = np.concatenate([[0], np.cumsum(sizes + 1)])
        indexed = np.zeros(len(places), np.int64)
        inside = np.ones(len(places), bool)
        inside[stops] = False
        indexed[inside] = at[places[inside]] + 1
        index, rows, found = FMIndex(indexed), np.lib.stride_tricks.sliding_window_view(self.numbers, self.before + 1), []
        for start in range(0, len(self.ends), SEARCHED_AT_ONCE):
            phrase, position = index.occurrences(rows[self.ends[start : start + SEARCHED_AT_ONCE] - self.before])
            found.append((phrase + start, places[position]))
        return tuple(map(np.concatenate, zip(*found)))


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the parts from each start to its end."""
    kept = zip(np.append(0, ends), np.append(starts, len(text)))
    return b"".join(text[a:b] for a, b in kept).decode()


def _search(texts: pa.Array, words: Words, phrases: Phrases) -> tuple[np.ndarray, list[set[str]]]:
    """Which words lie inside a phrase, and the items of every document."""
    phrase, first = phrases.find(words)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + phrases.sizes[phrase], -1)
    doc, owner_set = np.unique(np.stack([np.searchsorted(words.offsets, first, side="right") - 1, phrases.owner_set[phrase]]), axis=1)
    counts = phrases.owner_counts[owner_set]
    pairs = np.unique(np.stack([np.repeat(doc, counts), phrases.owners[ranges(phrases.owner_starts[owner_set], counts)]]), axis=1)
    items = [set() for _ in range(len(texts))]
    for d, item in zip(*pairs.tolist()):
        if phrases.item_ids[item] is not None:
            items[d].add(phrases.item_ids[item])
    return np.cumsum(edges[:-1]) > 0, items


def _without(texts: pa.Array, words: Words, hit: np.ndarray, n_hit: np.ndarray) -> pa.Array:
    """The texts without their hit words and what stands between those."""
    data, offsets = text_bytes(texts)
    rest = []
    for d in np.flatnonzero(n_hit):
        own = slice(words.offsets[d], words.offsets[d + 1])
        flags = np.concatenate([[0], hit[own].astype(np.int8), [0]])
        runs = np.diff(flags)
        starts = words.starts[own][runs[:-1] == 1] - offsets[d]
        ends = words.ends[own][runs[1:] == -1] - offsets[d]
        rest.append(_cut(data[offsets[d] : offsets[d + 1]].tobytes(), starts, ends))
    return pc.replace_with_mask(texts, pa.array(n_hit > 0), pa.array(rest, texts.type)) if rest else texts


def _parts(items: DataFrame, part_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in parts of at most ``part_bytes``; only one part at a time is on the driver."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.coalesce(F.octet_length("item"), F.lit(0))
    total, largest = items.agg(F.sum(size), F.max(size)).first()
    if (largest or 0) > part_bytes:
        raise ValueError(f"a benchmark item has {largest} bytes; one may have {part_bytes}")
    n_parts = -(-(total or 0) // part_bytes) or 1
    if n_parts > 1:
        items = materialise(items.distinct())
    while True:
        part = F.pmod(F.xxhash64("item", "text"), F.lit(n_parts))
        if n_parts == 1 or items.groupBy(part).agg(F.sum(size).alias("size")).agg(F.max("size")).first()[0] <= part_bytes:
            break
        n_parts *= 2
    for k in range(n_parts):
        yield [tuple(row) for row in (items.where(part == k) if n_parts > 1 else items).collect()]


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with all columns, benchmark passages cut from the text, and what was found.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a phrase) and
    ``items`` (ids of the items with such phrases, as sorted strings).  Words are
    runs of letters, digits and characters beyond ASCII, compared in lower case;
    an item with fewer than ``phrase_words`` words is one phrase.  Null and empty
    texts have no words and stay as they are.  An item without an id is searched
    for but not listed.  A result column gets an underscore if its name is taken.

    Nothing is shuffled.  A benchmark of more than ``part_bytes`` is searched for in
    parts, so none of its items may be longer.  Each part adds its hits to the stored
    documents, and passages are cut after the last.
    """
    kept = docs.schema.fields
    added = {"n_words": T.LongType(), "n_hit": T.LongType(), "items": T.ArrayType(T.StringType())}
    result = T.StructType(kept + [T.StructField(free_name(docs, name), kind) for name, kind in added.items()])
    hits, found = free_name(docs, "hits"), free_name(docs, "items")
    between = T.StructType(kept + [T.StructField(hits, T.ArrayType(T.LongType())), T.StructField(found, T.ArrayType(T.StringType()))])

    def search(rows: DataFrame, part: list[tuple[str | None, str | None]], first: bool, last: bool) -> DataFrame:
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(part, phrase_words))

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text_column):
                texts = batch.column(text_column)
                words = find_words(texts, ALPHANUMERIC_WORDS, lower=True)
                hit, items = _search(texts, words, phrases.value)
                if not first:
                    earlier = batch.column(hits)
                    hit[earlier.flatten().to_numpy() + np.repeat(words.offsets[:-1], pc.list_value_length(earlier).to_numpy())] = True
                    items = [own.union(others) for own, others in zip(items, batch.column(found).to_pylist())]
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.offsets])
                items = pa.array([sorted(own) for own in items], pa.list_(pa.string()))
                columns = {f.name: batch.column(f.name) for f in kept}
                if last:
                    columns[text_column] = _without(texts, words, hit, n_hit)
                    new = [pa.array(np.diff(words.offsets)), pa.array(n_hit), items]
                else:
                    places = np.flatnonzero(hit) - np.repeat(words.offsets[:-1], n_hit)
                    new = [list_column(places, n_hit, pa.int64()), items]
                yield pa.RecordBatch.from_arrays([*columns.values(), *new], (result if last else between).names)

        return rows.mapInArrow(searched, result if last else between)

    parts = _parts(benchmark.select(F.col(item_id_column).cast("string").alias("item"), F.col(item_text_column).alias("text")), part_bytes)
    rows, part, first = docs, next(parts), True
    for following in parts:
        rows, part, first = materialise(search(rows, part, first, False)), following, False
    return search(rows, part, first, True)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = remove_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
