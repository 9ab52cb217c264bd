"""Keyed-table maintenance: new-file detection, insert-only loads, upserts, ids, audit log.

Everything is a join or an aggregation on the table key.  Lookups against a
large stored table stream that table once and match it against the (small)
set of keys in the incoming batch, so the stored table is never shuffled or
de-duplicated whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.scalars import money_overflows, round_money, to_money
from pricetide.operators.indicators import number_series

MAX_TEXT = 255  # longest text a VARCHAR(255) column accepts
ID_BLOCKS = 4096  # hash blocks used to number new rows without a single-task window


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def stored_key_hits(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct batch keys that already exist in ``stored`` (NULL parts never match).

    The stored table is streamed against the batch's key set (a semi-join
    whose build side is the batch), so it is read once and never shuffled whole.
    """
    batch_keys = batch.select(*keys).where(_all_not_null(keys)).distinct()
    return stored.select(*keys).join(batch_keys, list(keys), "left_semi").distinct()


def key_violations(df: DataFrame, keys: Sequence[str], collect: str, sort: bool = True) -> DataFrame:
    """Keys with no NULL part occurring in more than one row, with a count and a list.

    ``collect`` names the column whose distinct values are listed (increasing).
    """
    grouped = (
        df.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set(collect).alias("_vals"))
        .where(F.col("n_rows") > 1)
    )
    values = F.sort_array("_vals") if sort else F.col("_vals")
    return grouped.select(*keys, "n_rows", values.alias(f"{collect}s"))


def assign_ids(rows: DataFrame, start: Column | int, order: Sequence[str], name: str = "id") -> DataFrame:
    """Number ``rows`` densely as start+1, start+2, ... without a single-task window.

    Rows are hashed into fixed blocks; a tiny per-block count table gives each
    block its offset and a window numbers rows inside a block.  The numbering
    depends only on the data, so a recomputed task gives the same ids.
    """
    order = list(order)
    block = F.pmod(F.xxhash64(*order), F.lit(ID_BLOCKS))
    numbered = number_series(rows.withColumn("_order", F.struct(*order)), [], "_order", block)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (start_col + F.col("_pos") + 1).cast("bigint")).drop(
        "_pos", "_n", "_order"
    )


def max_id(table: DataFrame, column: str = "id") -> Column:
    """max(id) of a table, 0 when empty, as a scalar subquery column."""
    return F.coalesce(table.select(F.max(column)).scalar(), F.lit(0))


# --- bulletin loading -------------------------------------------------------

def new_files(listing: DataFrame, log: DataFrame, retry_failed: bool = False,
              suffix: str = ".xls") -> DataFrame:
    """Landed files matching the spreadsheet suffix (case-sensitive) and not logged yet.

    Any logged status excludes a file; with ``retry_failed`` a file whose log
    status is ``failed`` is listed again.
    """
    blocking = log.select("file_name", "status")
    if retry_failed:
        blocking = blocking.where(F.coalesce(F.col("status") != "failed", F.lit(True)))
    return listing.where(F.col("file_name").endswith(suffix)).join(
        blocking.select("file_name"), "file_name", "left_anti"
    )


def row_reject_reason(price_text: Column | str = "price_text") -> Column:
    """Why the price table must refuse a row: overflow or an over-long text; NULL if none."""
    rounded = round_money(price_text)
    too_long = (
        (F.length("product_name") > MAX_TEXT)
        | (F.length("city_name") > MAX_TEXT)
        | (F.length("source_file") > MAX_TEXT)
    )
    return F.when(rounded.isNull() | money_overflows(rounded), F.lit("price_overflow")).when(
        too_long, F.lit("text_too_long")
    )


def classify_rows(parsed: DataFrame, stored: DataFrame, keys: Sequence[str],
                  precedence: Sequence[str] = ("source_file",), sequential: bool = False) -> DataFrame:
    """Decide each parsed row: ``outcome`` new or skipped, then ``reason`` and ``action``.

    A row is skipped when its key is already stored (stored values always win)
    or when a file earlier in ``precedence`` order also carries the key.  Of
    the new rows, a row the table must refuse gets a ``reason`` and action
    ``rejected``; the rest are ``inserted``.

    With ``sequential`` the result equals loading the files one at a time in
    ``precedence`` order: a refused row does not claim its key, so a later
    file may still insert it.  Without it, every row of the earliest file
    claims its key (the batch rule).
    """
    keys = list(keys)
    ranked = parsed.withColumn("_reason", row_reject_reason()).withColumn("_prec", F.struct(*precedence))
    claims = ranked.where(F.col("_reason").isNull()) if sequential else ranked
    first = claims.groupBy(*keys).agg(F.min("_prec").alias("_first"))
    hits = stored_key_hits(stored, parsed, keys).withColumn("_stored", F.lit(True))
    marked = ranked.join(first, keys, "left").join(hits, keys, "left")
    skipped = F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(F.col("_prec") > F.col("_first"), F.lit(False))
    outcome = F.when(skipped, F.lit("skipped")).otherwise(F.lit("new"))
    return (
        marked.withColumn("outcome", outcome)
        .withColumn("reason", F.when(F.col("outcome") == "new", F.col("_reason")))
        .withColumn(
            "action",
            F.when(F.col("outcome") == "skipped", F.lit("skipped"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("inserted")),
        )
        .drop("_reason", "_prec", "_first", "_stored")
    )


def load_summary(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per handled file: parsed, loaded, skipped and rejected counts, status and first error."""
    per_file = outcomes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_parsed"),
        F.count_if(F.col("action") == "skipped").alias("_skipped"),
        F.count_if(F.col("action") == "rejected").alias("_rejected"),
        F.min_by("reason", F.when(F.col("action") == "rejected", F.struct("product_name", "city_name"))).alias(
            "first_error"
        ),
    )
    joined = files.select("file_name").join(
        per_file.withColumnRenamed("source_file", "file_name"), "file_name", "left"
    )
    failed = F.coalesce(F.col("_parsed"), F.lit(0)) == 0
    status = (
        F.when(failed, F.lit("failed"))
        .when(F.col("_rejected") > 0, F.lit("completed_with_errors"))
        .otherwise(F.lit("success"))
    )

    def count(c: str) -> Column:
        return F.when(~failed, F.col(c)).cast("int")

    return joined.select(
        "file_name",
        count("_parsed").alias("parsed"),
        F.when(~failed, F.col("_parsed") - F.col("_skipped") - F.col("_rejected")).cast("int").alias("loaded"),
        count("_skipped").alias("skipped"),
        count("_rejected").alias("rejected"),
        status.alias("status"),
        F.when(~failed, F.col("first_error")).alias("first_error"),
    )


def failure_message(status: Column | str, first_error: Column | str, rejected: Column | str) -> Column:
    """Error text for the log: NULL on success, otherwise what went wrong."""
    return (
        F.when(F.col(status).isin("success", "processing"), F.lit(None).cast("string"))
        .when(F.col(status) == "failed", F.lit("parse_failed: no title, no valid report date or no priced row"))
        .otherwise(F.format_string("%d rows rejected; first error: %s", F.col(rejected), F.col(first_error)))
    )


def update_log(log: DataFrame, summary: DataFrame, processed_at: Column, finished_at: Column) -> DataFrame:
    """The log after a run: untouched rows kept, one new or updated row per handled file.

    A handled file already in the log keeps its id; a new one gets an id above
    every existing id.
    """
    handled = summary.select(
        "file_name",
        "status",
        F.when(F.col("status") != "failed", F.col("loaded")).cast("int").alias("row_count"),
        failure_message("status", "first_error", "rejected").alias("error_message"),
    )
    existing = log.join(handled.select("file_name"), "file_name", "left_semi").select("id", "file_name")
    fresh = handled.join(log.select("file_name"), "file_name", "left_anti")
    fresh_ids = assign_ids(fresh.select("file_name"), max_id(log), ["file_name"])
    ids = existing.unionByName(fresh_ids)
    updated = handled.join(ids, "file_name").select(
        "id", "file_name", "status",
        processed_at.alias("processed_at"), finished_at.alias("finished_at"),
        "row_count", "error_message",
    )
    kept = log.join(handled.select("file_name"), "file_name", "left_anti")
    return kept.select(*updated.columns).unionByName(updated)


def key_conflicts(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys reported by two or more files, the files in order, the winner and price agreement."""
    grouped = parsed.groupBy(*keys).agg(
        F.sort_array(F.collect_set("source_file")).alias("files"),
        F.min("source_file").alias("winner"),
        (F.min("price") != F.max("price")).alias("prices_differ"),
    )
    return grouped.where(F.size("files") > 1)


def prices_to_insert(outcomes: DataFrame, start: Column) -> DataFrame:
    """Inserted bulletin rows with new ids and money-typed prices, in table layout."""
    rows = outcomes.where(F.col("action") == "inserted")
    with_ids = assign_ids(rows, start, ["source_file", "product_name", "city_name"])
    return with_ids.select(
        "id", "product_name", "city_name", "report_date",
        to_money(round_money("price_text")).alias("price"),
        "variation", "source_file",
    )
