"""Mixing sources to target weights by Pareto order sampling.

A source that is to give r times its words gives every document floor(r) times
for certain.  The rest comes from a sample without replacement and with unequal
probabilities: documents are ranked by random odds divided by their own odds of
inclusion, and taken in this order until the target is reached.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.session import materialise

#: A source may give so many times its words.
MOST_COPIES = 3
#: The ranks of a source fall into so many blocks, of which only the last one taken is sorted.
BLOCKS = 4096
#: A document too long for what is left to take leaves a gap; so many turns of sampling fill it with shorter ones.
TURNS = 5
#: Up to so many sources are sent to every task; more are joined by shuffling the rows.
SENT_SOURCES = 100_000


def source_targets(sources: DataFrame, weight: Column, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (number, source_size) with ``target``: the sum of all sizes, shared by weight.

    No target exceeds ``most`` times its source's size; what is above goes to the
    others by weight, until none is above.  Ordered by size for their weight, the
    first sources reach that limit and the others don't, so one pass of running
    sums finds them.  ``weight`` may use the columns of ``sources``.
    """
    limit, everything = F.lit(float(most)) * F.col("source_size"), Window.partitionBy()
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = (
        sources.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
        .withColumn("level", share / open_weight).withColumn("place", F.row_number().over(order))
    )
    below = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)
    target = F.when(below.isNull() | (F.col("place") < below["place"]), F.col("limit")).otherwise(below["level"] * F.col("weight"))
    return levels.withColumn("target", target).select(*sources.columns, "target")


def _drawn(cuts: Column) -> Column:
    """Whether a row comes before a cut that it was short enough for."""
    return F.exists(cuts, lambda cut: (F.col("size") <= cut["gap"]) & (F.col("place") <= cut["place"]))


def _draw(rows: DataFrame, sources: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``sources`` with one more cut each: the place up to which rows fit into the gap together."""
    fitting = rows.join(sent(sources), "number").where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_drawn(F.col("cuts")))
    blocks = fitting.groupBy("number", "gap", F.col("place.block").alias("block")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("number").orderBy("block"))
    edges = (
        blocks.withColumn("upto", upto).groupBy("number").agg(
            F.min(F.when(F.col("upto") > F.col("gap"), F.col("block"))).alias("edge"),
            F.coalesce(F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto"))), F.lit(0)).alias("before"),
        )
    )
    running = F.sum("size").over(Window.partitionBy("number").orderBy("place"))
    within = (
        fitting.join(sent(edges.where("edge is not null")), "number").where("place.block = edge")
        .select("number", "place", "gap", "before", running.alias("running")).where("before + running <= gap")
        .groupBy("number").agg(F.max("place").alias("last"), F.max("running").alias("running"))
    )
    start = F.struct(F.coalesce("edge", F.lit(BLOCKS)).cast("int").alias("block"), F.lit(-1.0).alias("rank"), F.lit(0).cast("long").alias("key"))
    cut = F.struct("gap", F.coalesce("last", start).alias("place"))
    left = F.col("gap") - F.coalesce("before", F.lit(0)) - F.coalesce("running", F.lit(0))
    return sources.join(edges, "number", "left").join(within, "number", "left").select(
        "number", "source", "source_size", "target", "copies", left.alias("gap"), F.concat("cuts", F.array(cut)).alias("cuts")
    )


def mix_sources(
    docs: DataFrame, source: Column, size: Column, weight: Column, odds: Column | None = None, most: float = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """(doc, size, source_size, target, copies): how often the mix takes each row of ``docs``, which ``doc`` holds.

    Give only the columns that are needed, since the rows are written once.
    ``weight`` may use ``number``, the place of the source by name (from 0, null
    last, by code points); see ``source_targets``.  A row's odds of being drawn are
    in proportion to ``odds``, or to its size: then long documents tend to come
    first and the last ones, which have to meet the target, are short.  Factors
    that a source's rows share don't change their order and are left out; rows
    without odds come last.

    A null source is a source, a null size is 0, and rows of size 0 are only taken
    for certain.  Every target is met from below, but for less than the shortest
    document left out if ``TURNS`` turns suffice.  Equal tables give equal mixes
    whatever their files; fully equal rows are drawn together.
    """
    sized = docs.select(
        F.struct("*").alias("doc"), source.alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (size if odds is None else odds).cast("double").alias("odds"),
    )
    sized = materialise(sized.withColumn("key", F.xxhash64(F.lit(seed), "doc")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("odds").alias("mean"))
    numbered = sums.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialise(
        source_targets(numbered, weight, most).withColumn("copies", copies)
        .withColumn("gap", F.col("target") - F.col("copies") * F.col("source_size"))
    )
    sent = F.broadcast if sources.count() <= SENT_SOURCES else lambda df: df
    chance = (F.shiftrightunsigned("key", 11) + 0.5) / 2.0**53
    rank = F.when(F.col("odds") > 0, chance / (1 - chance) * F.col("mean") / F.col("odds")).otherwise(1e300)
    block = F.least(F.floor(rank / (1 + rank) * BLOCKS), F.lit(BLOCKS - 1)).cast("int")
    rows = sized.join(sent(sources.select(F.col("source").alias("name"), "number", "mean")), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc", "size", "number", F.struct(block.alias("block"), rank.alias("rank"), F.col("key").alias("key")).alias("place")
    )
    cuts = "array<struct<gap:double,place:struct<block:int,rank:double,key:long>>>"
    sources = sources.select("number", "source", "source_size", "target", "copies", "gap", F.array().cast(cuts).alias("cuts"))
    for _ in range(TURNS):
        sources = materialise(_draw(rows, sources, sent))
    return rows.join(sent(sources), "number").select(
        "doc", "size", "source_size", "target", (F.col("copies") + ((F.col("size") > 0) & _drawn(F.col("cuts"))).cast("long")).alias("copies")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document; sources weigh 1, 2 and 3 by turns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("words")
    )
    mix = mix_sources(docs, F.col("source"), F.col("words"), F.col("number") % 3 + 1)
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
