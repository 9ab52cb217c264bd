"""City price feed: normalise delivered records, check batches, upsert by key.

A batch is applied whole or not at all.  Applying several batches is one
distributed pass, equal to applying them one by one in batch order: per key
the latest valid batch wins, a key new to the table takes its id from the
first batch that sent it, and ids form one dense block per batch in batch
order.  The stored table is streamed once against the batch keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.scalars import (
    is_iso_date_time,
    is_plain_decimal,
    money_overflows,
    round_money,
    to_money,
    written_date,
)
from pricetide.operators.indicators import number_series
from pricetide.operators.merge import MAX_TEXT, max_id

KEY = ["product_code", "city_name", "capture_date"]
TABLE_COLUMNS = ["id", "product_code", "product_name", "city_name", "capture_date", "average_price", "created_at"]
ID_BUCKETS = 1024  # hash buckets per batch when numbering inserted rows


def _key_complete() -> Column:
    return F.col("product_code").isNotNull() & F.col("city_name").isNotNull() & F.col("capture_date").isNotNull()


def normalise(records: DataFrame) -> DataFrame:
    """Canonical names and types for every record, with the first reason it would fail its batch.

    Reasons in order: bad_price, bad_date, price_overflow, name_too_long,
    duplicate_key (every row of a complete key sent twice in one batch).
    """
    rounded = round_money("precioPromedio")
    bad_price = F.col("precioPromedio").isNotNull() & ~is_plain_decimal("precioPromedio")
    bad_date = F.col("fechaCaptura").isNotNull() & ~is_iso_date_time("fechaCaptura")
    overflow = F.col("precioPromedio").isNotNull() & (rounded.isNull() | money_overflows(rounded))
    too_long = (F.length("producto") > MAX_TEXT) | (F.length("ciudad") > MAX_TEXT)
    base = records.select(
        "batch_id",
        F.col("codProducto").alias("product_code"),
        F.col("producto").alias("product_name"),
        F.col("ciudad").alias("city_name"),
        written_date("fechaCaptura").alias("capture_date"),
        F.when(~bad_price, rounded).alias("_rounded"),
        F.when(bad_price, F.lit("bad_price"))
        .when(bad_date, F.lit("bad_date"))
        .when(overflow, F.lit("price_overflow"))
        .when(too_long, F.lit("name_too_long"))
        .alias("_reason"),
    )
    repeated = (
        base.where(_key_complete())
        .groupBy("batch_id", *KEY)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    flagged = base.join(repeated, ["batch_id", *KEY], "left")
    reason = F.coalesce(
        F.col("_reason"), F.when(F.col("_copies").isNotNull(), F.lit("duplicate_key"))
    )
    priced = ~F.coalesce(F.col("_reason").isin("bad_price", "price_overflow"), F.lit(False))
    return flagged.select(
        "batch_id",
        "product_code",
        "product_name",
        "city_name",
        "capture_date",
        F.when(priced, to_money("_rounded")).alias("average_price"),
        reason.alias("reject_reason"),
    )


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Keys sent more than once within one batch, with row and distinct-price counts."""
    keyed = records.select(
        "batch_id",
        F.col("codProducto").alias("product_code"),
        F.col("ciudad").alias("city_name"),
        written_date("fechaCaptura").alias("capture_date"),
        "precioPromedio",
    ).where(_key_complete())
    return (
        keyed.groupBy("batch_id", *KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("precioPromedio").alias("n_prices"))
        .where(F.col("n_rows") > 1)
    )


def late_corrections(normalised: DataFrame) -> DataFrame:
    """Valid rows re-sending an earlier capture at a different price (NULL is a value).

    Per key, in batch order, the latest earlier row with a different price is
    the row just before the current run of equal prices, so one window pass
    finds it without pairing rows.
    """
    valid = normalised.where(F.col("reject_reason").isNull() & _key_complete())
    w = Window.partitionBy(*KEY).orderBy("batch_id")
    prev_price = F.lag("average_price").over(w)
    prev_batch = F.lag("batch_id").over(w)
    changed = prev_batch.isNotNull() & ~F.col("average_price").eqNullSafe(prev_price)
    stepped = valid.select(
        "batch_id", *KEY, "average_price",
        F.when(changed, F.struct(prev_price.alias("price"))).alias("_change"),
    )
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    carried = stepped.select(
        "batch_id", *KEY, "average_price", F.last("_change", ignorenulls=True).over(running).alias("_prev")
    )
    return carried.where(F.col("_prev").isNotNull()).select(
        "batch_id", *KEY,
        F.col("_prev.price").alias("previous_price"),
        F.col("average_price").alias("new_price"),
    )


def batch_report(normalised: DataFrame) -> DataFrame:
    """Per batch: rows, rows per reject reason, and whether an upsert would apply the batch."""
    reasons = ["bad_price", "bad_date", "price_overflow", "name_too_long", "duplicate_key"]
    agg = normalised.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in reasons],
        F.count_if(F.col("reject_reason").isNull() & ~_key_complete()).alias("null_key_rows"),
    )
    rejected = sum((F.col(r) for r in reasons), F.lit(0))
    return agg.withColumn("applies", rejected == 0)


def city_coverage(records: DataFrame) -> DataFrame:
    """Per batch and product: cities priced, against the previous batch that priced the product.

    Cities compare exactly.  The previous batch comes from a window over the
    product's batches (one row per batch), and the city lists are bounded by
    the number of cities a product is priced in.
    """
    priced = records.where(F.col("codProducto").isNotNull() & F.col("ciudad").isNotNull())
    per_batch = priced.groupBy("batch_id", F.col("codProducto").alias("product_code")).agg(
        F.sort_array(F.collect_set("ciudad")).alias("cities")
    )
    w = Window.partitionBy("product_code").orderBy("batch_id")
    with_prev = per_batch.select(
        "batch_id", "product_code", "cities", F.lag("cities").over(w).alias("previous_cities")
    )
    return with_prev.select(
        "batch_id", "product_code",
        F.size("cities").cast("bigint").alias("n_cities"),
        F.when(F.col("previous_cities").isNotNull(), F.size("previous_cities")).cast("bigint").alias("n_previous"),
        F.sort_array(F.array_except(F.coalesce("previous_cities", F.array().cast("array<string>")), "cities"))
        .alias("dropped"),
        F.when(F.col("previous_cities").isNotNull(), F.sort_array(F.array_except("cities", "previous_cities")))
        .alias("added"),
    )


def failed_batches(normalised: DataFrame) -> DataFrame:
    """Batch ids holding at least one row that makes the batch fail."""
    return normalised.where(F.col("reject_reason").isNotNull()).select("batch_id").distinct()


def valid_rows(normalised: DataFrame) -> DataFrame:
    """Rows of batches that apply (no row of the batch carries a reject reason)."""
    return normalised.join(failed_batches(normalised), "batch_id", "left_anti")


def planned_inserts(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows an upsert of ``rows`` (valid batches) inserts, each with the batch that inserts it.

    A complete key absent from the target is inserted once, by the first batch
    sending it, with the values of the latest batch sending it; every row with
    a NULL key part is inserted as it is.
    """
    keyed = rows.where(_key_complete())
    latest = keyed.groupBy(*KEY).agg(
        F.min("batch_id").alias("_insert_batch"),
        F.max_by(F.struct("product_name", "average_price"), "batch_id").alias("_v"),
    )
    stored = target.select(*KEY).join(latest.select(*KEY), KEY, "left_semi").distinct()
    fresh = latest.join(stored, KEY, "left_anti").select(
        F.col("_insert_batch"), *KEY, F.col("_v.product_name").alias("product_name"),
        F.col("_v.average_price").alias("average_price"),
    )
    partial = rows.where(~_key_complete()).select(
        F.col("batch_id").alias("_insert_batch"), *KEY, "product_name", "average_price"
    )
    return fresh.unionByName(partial)


def number_inserts(inserts: DataFrame, start: Column) -> DataFrame:
    """Dense ids start+1.. in batch order; order inside a batch follows a hash of the row."""
    # Names may be spelt differently in later batches, so they only order rows without a whole key.
    name = F.when(~_key_complete(), F.col("product_name"))
    bucket = F.pmod(F.xxhash64(*KEY, name), F.lit(ID_BUCKETS))
    order = F.struct(*KEY, "product_name", "average_price", F.xxhash64(F.struct(*KEY)))
    # Rows are numbered within their batch; what earlier batches take is one number for each batch.
    numbered = number_series(inserts.withColumn("_order", order), ["_insert_batch"], "_order", bucket)
    earlier = Window.orderBy("_insert_batch").rowsBetween(Window.unboundedPreceding, -1)
    taken = inserts.groupBy("_insert_batch").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_insert_batch", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_taken")
    )
    ids = (start + F.col("_taken") + F.col("_pos") + 1).cast("bigint")
    return numbered.join(taken, "_insert_batch").withColumn("id", ids).drop("_pos", "_n", "_order", "_taken")


def upsert(target: DataFrame, rows: DataFrame, run_time: Column, start_id: Column | None = None) -> DataFrame:
    """The table after applying the valid batches in ``rows`` in batch order.

    A matching complete key overwrites product_name and average_price, even
    with NULL, keeps its id and sets created_at to ``run_time``; other rows are
    inserted with new ids above ``start_id`` (default: every id in ``target``).
    Nothing is deleted.  ``target`` may be just the part of the table whose
    capture months the batches touch, since keys include the capture date.
    """
    keyed = rows.where(_key_complete())
    latest = keyed.groupBy(*KEY).agg(
        F.max_by(F.struct("product_name", "average_price"), "batch_id").alias("_v")
    ).withColumn("_hit", F.lit(True))
    # Rows with a NULL key part never match: split them off so the join keys are complete.
    complete = target.where(_key_complete())
    updated = complete.join(latest, KEY, "left").select(
        "id", *KEY,
        F.when(F.col("_hit"), F.col("_v.product_name")).otherwise(F.col("product_name")).alias("product_name"),
        F.when(F.col("_hit"), F.col("_v.average_price")).otherwise(F.col("average_price")).alias("average_price"),
        F.when(F.col("_hit"), run_time).otherwise(F.col("created_at")).alias("created_at"),
    )
    untouched = target.where(~_key_complete())
    start = max_id(target) if start_id is None else start_id
    inserts = number_inserts(planned_inserts(target, rows), start).select(
        "id", *KEY, "product_name", "average_price", run_time.alias("created_at")
    )
    return updated.unionByName(untouched.select(*updated.columns)).unionByName(inserts).select(*TABLE_COLUMNS)


def capture_month(date: Column | str = "capture_date") -> Column:
    """yyyymm of a capture date (NULL for a NULL date): the table's partition column."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 100 + F.month(d)).cast("int")


def staging_rows(normalised: DataFrame) -> DataFrame:
    """Staging layout: the normalised batch without id and created_at, price as double."""
    return normalised.select(
        "product_code", "product_name", "city_name", "capture_date",
        F.col("average_price").cast("double").alias("average_price"),
    )

