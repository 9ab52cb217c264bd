"""Shuffling rows into shards by a keyed permutation of their global row numbers.

The permutation is a Feistel network over pairs (left, right) whose product of
sizes is just above the number of rows; the few numbers that leave the range are
permuted again until they are back.  So a row's shard and slot follow from its
number, the number of rows and the seed, and no row has to be moved to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.words import free_name

#: Rows are numbered within so many blocks, whose sizes are then added up.
BLOCKS = 4096
_ROUNDS = 3
#: Of n rows fewer than the root of n numbers leave the range, so 32 more turns bring all back
#: up to 1024 rows, and beyond that all but one in 2 ** 160.
_TURNS = 32


def permuted(number: Column, size: Column, seed: int) -> Column:
    """The place, from 0 to size - 1, of a row number in the shuffled order."""
    width = F.ceil(F.sqrt(size))
    height = F.ceil(size / width)

    def turn(x: Column) -> Column:
        left, right = F.floor(x / height), F.pmod(x, height)
        for k in range(_ROUNDS):
            left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * k), right), width), width)
            right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * k + 1), left), height), height)
        return left * height + right

    once = turn(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), once, lambda x, _: F.when(x < size, x).otherwise(turn(x)))
    return F.when(once < size, once).otherwise(walked)


def shuffle_into_shards(rows: DataFrame, shards: int, key: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with all columns and ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most.  Rows are numbered in an order that only
    their ``key`` columns set, so equal tables are shuffled alike whatever their
    files and partitions; nulls are values like others, and rows with equal keys
    are interchangeable.  A result column gets an underscore if its name is taken.  Only the columns that are used later are shuffled.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.struct(*key).alias("key"))
    blocks = keyed.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("size"))
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), F.sum("size").over(everything).alias("total")
    )
    in_block = F.row_number().over(Window.partitionBy("block").orderBy("key"))
    placed = (
        blocks.withColumn("number", in_block - 1).join(F.broadcast(starts), "block")
        .select("row", permuted(F.col("start") + F.col("number"), F.col("total"), seed).alias("place"))
    )
    return placed.select(
        "row.*", F.pmod("place", F.lit(shards)).cast("int").alias(free_name(rows, "shard")),
        F.floor(F.col("place") / shards).alias(free_name(rows, "slot")),
    )


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards with equal numbers of documents."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs, 24, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
