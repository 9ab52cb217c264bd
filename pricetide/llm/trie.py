"""Trie of conversations by their turns, with figures for every node.

Conversations are sorted by their turns and dealt into shards, so that a shard
holds one stretch of the trie.  In its task the distinct turns get dense ids, and
the stretch is packed into a double array: the child of node ``s`` by turn ``c``
is at ``base[s] + c``, and ``check`` there names ``s``.  Only nodes on the way to
a shard's first or last conversation can also be in other shards; these upper
nodes are merged by key, all others are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialise

#: Turns of the distinct conversations in a shard: at most about the first number, and no fewer
#: than the second to have a shard for every shuffle partition.
SHARD_TURNS, LEAST_SHARD_TURNS = 200_000, 2_000
#: Ids in a range of this width are written as one text before they are hashed.
ID_RANGE = 10_000
_NO_IDS = sha256().hexdigest()
#: Free places that are tried for the children of one node before they go to the end.
_TRIES = 32
_WINDOW = 4096
_NODES = (
    "chain long, key string, parent_key string, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved long, chars long, ends string"
)


class DoubleArray:
    """A trie over the ids 0 to n_ids - 1 in two arrays; node 0 is the root."""

    def __init__(self, n_ids: int) -> None:
        self.size, self._open = 1, 1
        self.base = np.zeros(2 * n_ids + 16, np.int64)
        self.check = np.full(2 * n_ids + 16, -1, np.int64)

    def _free(self, count: int) -> np.ndarray:
        """``count`` free places, from gaps where a short search finds some."""
        width = max(_WINDOW, 2 * count)
        while True:
            gaps = self._open + np.flatnonzero(self.check[self._open : min(self._open + width, self.size)] < 0)
            if len(gaps) or self._open == self.size:
                break
            self._open = min(self._open + width, self.size)
        return np.concatenate([gaps[:count], np.arange(self.size, self.size + max(count - len(gaps), 0))])

    def _take(self, parents: np.ndarray, bases: np.ndarray, places: np.ndarray) -> None:
        self.base[parents], self.check[places] = bases, parents
        self.size = max(self.size, int(places.max()) + 1)

    def _room(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def add(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Children of nodes that have none yet, ordered by parent and id."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(starts, len(parents)))
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
            offsets = ids[start : start + count] - ids[start]
            self._room(self.size + int(offsets[-1]) + _TRIES + 1)
            at_end = self.size - offsets[-1] + np.arange(_TRIES)
            tried = np.concatenate([self._free(_TRIES), at_end[at_end > 0], [self.size]])
            place = next(t for t in tried.tolist() if (self.check[t + offsets] < 0).all())
            self._take(parents[start], place - ids[start], place + offsets)
        single = starts[counts == 1]
        if len(single):
            self._room(self.size + len(single))
            places = self._free(len(single))
            self._take(parents[single], places - ids[single], places)

    def step(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``ids``; -1 where there is none."""
        places = self.base[nodes] + ids
        inside = (places > 0) & (places < self.size)
        found = np.where(inside, places, 0)
        return np.where(inside & (self.check[found] == nodes), found, -1)


def _dense(turns: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, int]:
    """Ids from 0 in the order in which turns first appear, level by level, so that new siblings have neighbouring ids."""
    order = np.argsort(depths, kind="stable")
    _, first, ids = np.unique(turns[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    found = np.empty(len(turns), np.int64)
    found[order] = rank[ids]
    return found, len(first)


def build_trie(ids: np.ndarray, offsets: np.ndarray, n_ids: int) -> DoubleArray:
    """The double array of sequences ``ids[offsets[i]:offsets[i + 1]]``, of which equal beginnings are neighbours."""
    trie, lengths, depth = DoubleArray(n_ids), np.diff(offsets), 0
    active = np.flatnonzero(lengths)
    nodes = np.zeros(len(lengths), np.int64)
    while len(active):
        parents, codes = nodes[active], ids[offsets[active] + depth]
        new = np.flatnonzero(np.append(True, (parents[1:] != parents[:-1]) | (codes[1:] != codes[:-1])))
        order = new[np.lexsort((codes[new], parents[new]))]
        trie.add(parents[order], codes[order])
        nodes[active] = trie.step(parents, codes)
        depth += 1
        active = active[lengths[active] > depth]
    return trie


def _upper(trie: DoubleArray, ids: np.ndarray, turns: np.ndarray) -> tuple[list[int], list[str]]:
    """Nodes on the way along one sequence, and keys that are the same in every shard."""
    nodes, keys = [0], [""]
    for code, turn in zip(ids.tolist(), turns.tolist()):
        nodes.append(int(trie.step(np.array(nodes[-1]), np.array(code))))
        keys.append(blake2b(f"{keys[-1]} {turn}".encode(), digest_size=16).hexdigest())
    return nodes, keys


def _shard_nodes(table: pa.Table, shard: int) -> Iterator[pa.Table]:
    """The nodes of a shard's sorted, distinct conversations; upper ones have a ``chain`` and partial figures."""
    paths = table.column("path").combine_chunks()
    offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
    lengths, turns = np.diff(offsets), paths.flatten().to_numpy()
    chars = table.column("chars").combine_chunks().flatten().to_numpy()
    weights, first_ids = table.column("n_convs").to_numpy(), table.column("conv_id").to_numpy()
    ids, n_ids = _dense(turns, np.arange(len(turns)) - np.repeat(offsets[:-1], lengths))
    trie = build_trie(ids, offsets, n_ids)

    size = trie.size
    n_convs, conv_id, depth = np.zeros(size, np.int64), np.full(size, 2**63 - 1), np.zeros(size, np.int64)
    last_chars, ending = np.zeros(size, np.int64), np.full(size, -1)
    nodes, active, levels = np.zeros(len(lengths), np.int64), np.arange(len(lengths)), []
    while len(active):
        here = nodes[active]
        np.add.at(n_convs, here, weights[active])
        np.minimum.at(conv_id, here, first_ids[active])
        levels.append(np.unique(here))
        done = lengths[active] == len(levels) - 1
        ending[here[done]] = active[done]
        active = active[~done]
        places = offsets[active] + len(levels) - 1
        nodes[active] = trie.step(nodes[active], ids[places])
        depth[nodes[active]], last_chars[nodes[active]] = len(levels), chars[places]

    upper = np.zeros(size, bool)
    ways = [_upper(trie, ids[offsets[k] : offsets[k + 1]], turns[offsets[k] : offsets[k + 1]]) for k in (0, len(lengths) - 1)]
    key_of = {node: key for way in ways for node, key in zip(*way)}
    upper[list(key_of)] = True
    saved = np.where(upper, 0, (n_convs - 1) * last_chars)
    n_children, n_leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for level in reversed(levels[1:]):
        own = level[~upper[level]]
        n_leaves[own[n_children[own] == 0]] = 1
        parents = trie.check[own]
        np.add.at(n_children, parents, 1)
        np.add.at(n_leaves, parents, n_leaves[own])
        np.add.at(saved, parents, saved[own])

    def rows(at: np.ndarray, chain: int | None, keys: list | None, parent_keys: list, counted: np.ndarray) -> pa.Table:
        parents, ends = trie.check[at], pa.array(ending[at], mask=(ending[at] < 0) | ~counted)
        known = counted & ~upper[parents] & (at > 0)
        figures = {"n_convs": n_convs, "n_children": n_children, "n_leaves": n_leaves, "saved": saved, "chars": last_chars}
        return pa.table({
            "chain": pa.array([chain] * len(at), pa.int64()), "key": pa.array(keys or [None] * len(at), pa.string()),
            "parent_key": pa.array(parent_keys, pa.string()), "conv_id": pa.array(conv_id[at], mask=~counted), "depth": depth[at],
            "parent_conv_id": pa.array(conv_id[parents], mask=~known), **{n: np.where(counted, f[at], 0) for n, f in figures.items()},
            "ends": table.column("ends").take(ends).cast(pa.string()),
        })

    lower = np.flatnonzero((n_convs > 0) & ~upper)
    yield rows(lower, None, None, [key_of.get(p) for p in trie.check[lower].tolist()], np.ones(len(lower), bool))
    counted: set[int] = set()
    for number, (way, keys) in enumerate(ways):
        fresh = np.array([node not in counted for node in way])
        yield rows(np.array(way), 2 * shard + number, keys, [None, *keys[:-1]], fresh)
        counted.update(way)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if held:
        for table in _shard_nodes(pa.Table.from_batches(held), TaskContext.get().partitionId()):
            yield from table.to_batches(10_000)


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, least and digest of the ids of each group of equal conversations, whose rows follow each other."""

    def groups() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, parts in groupby(rows, key=lambda r: (r["same"], r["path_hash"])):
            digest, least, count = sha256(), None, 0
            for part in parts:
                digest.update(("," if count else "").encode() + part["ids"].encode())
                least, count = part["least"] if least is None else least, count + part["n"]
            yield {"least": least, "n_convs": count, "ends": digest.hexdigest()}

    found = groups()
    while rows := list(islice(found, 5000)):
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("least", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())]))


def _distinct_conversations(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(conv_id, path, chars, n_convs, ends): one row for all conversations with the same turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("hash"), F.length(text).alias("chars")).alias("item"),
    )
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["item"].dataType)))
    items = F.array_sort(F.collect_list("item"))
    found = materialise(
        rows.where("conv_id is not null").groupBy("conv_id").agg(items.alias("items"))
        .select("conv_id", F.col("items.hash").alias("path"), F.col("items.chars").alias("chars"))
    )
    groups = (
        found.groupBy(F.xxhash64("path").alias("same"), F.xxhash64(F.lit(1), "path").alias("path_hash"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("same", "path_hash").sortWithinPartitions("same", "path_hash", "range")
        .mapInArrow(_hashed_ids, "least long, n_convs long, ends string")
    )
    return found.join(groups, found.conv_id == groups.least).select("conv_id", "path", "chars", "n_convs", "ends")


def _merged(nodes: DataFrame) -> DataFrame:
    """Upper nodes with complete figures, one row each."""
    ways = nodes.where("chain is not null")
    sums = ("n_convs", "n_children", "n_leaves", "saved")
    merged = ways.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent_key", "depth", "chars", "ends")], F.min("conv_id").alias("conv_id"),
        F.min("chain").alias("owner"), *[F.sum(c).alias(c) for c in sums],
    )
    children = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("upper_children"))
    n_children = F.col("n_children") + F.coalesce("upper_children", F.lit(0))
    own = materialise(
        merged.join(children, "key", "left").withColumn("n_children", n_children)
        .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("chars"))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    )
    # A node's own figures count once, on the first way that it is on; all nodes above it are on that way too.
    up = Window.partitionBy("chain").orderBy(F.desc("depth"))
    counted = ways.select("chain", "key").join(own.select("key", "owner", "depth", "saved", "n_leaves"), "key")
    totals = counted.select(
        "key", *[F.sum(F.when(F.col("chain") == F.col("owner"), F.col(c)).otherwise(0)).over(up).alias(c) for c in ("saved", "n_leaves")]
    ).groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("n_leaves").alias("n_leaves"))
    parents = own.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return own.drop("saved", "n_leaves").join(totals, "key").join(parents, "parent_key", "left")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name conversations
    (conv_id) that are there without any turn.  Of each node: ``conv_id``, the least
    conversation that starts so, ``depth`` in turns, ``parent_conv_id`` (the same of
    the node above; null for the root), ``n_convs`` that start so, ``n_children``,
    ``n_leaves`` below it or itself, ``saved_chars``, the characters that storing
    each node of its subtree once saves, and ``ends_sha256`` of the ids of the
    conversations that end here, ascending and joined by commas.

    Turns come in the order of their numbers, null first, and equal numbers in a
    fixed order of their contents.  A null role or text is empty; rows without a
    conversation id are left out.  Without any conversation there is no node.
    Turns are compared by 64-bit hashes.  Copies of a conversation are counted
    before they are dealt out, so neither they nor a common beginning gather in
    one task; of a single conversation a task holds 20 bytes a turn.
    """
    found = materialise(_distinct_conversations(turns, ids))
    size = found.agg(F.coalesce(F.sum(F.size("path") + 1), F.lit(1))).first()[0]
    slots = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, min(size // LEAST_SHARD_TURNS, max(slots, size // SHARD_TURNS)))
    nodes = materialise(found.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(_shards, _NODES))
    upper = materialise(_merged(nodes))
    lower = nodes.where("chain is null")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_conv_id"))
    columns = [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_chars"),
        F.coalesce("ends", F.lit(_NO_IDS)).alias("ends_sha256"),
    ]
    below_upper = lower.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("upper_conv_id"))
    return upper.select(columns).union(lower.where("parent_key is null").select(columns)).union(below_upper.select(columns))
