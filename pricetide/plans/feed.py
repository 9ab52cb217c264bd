"""Price-feed jobs: normalise daily batches, quarantine bad ones, upsert the keyed city table.

The upsert replaces the capture months a batch touches and records the last
applied batch id in the same commit, so a stopped run resumes exactly after the
last batch applied and a replayed batch is never applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.scalars import audit_time
from pricetide.operators import feed as Fd
from pricetide.operators import merge as Mg
from pricetide.operators import price_history as Ph
from pricetide.session import materialise, work_dir
from pricetide.sources import tables as Tb
from pricetide.sources.store import PartitionedTable, TableStore

TARGET, STAGING, QUARANTINE = "feed_prices", "feed_prices_staging", "feed_quarantine"
LAST_BATCH, MAX_ID, MONTH = "last_batch_id", "max_id", "capture_month"
TARGET_VERSION = "target_version"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return Tb.read_table(spark, folder, "feed_records")


def scan_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed record normalised, with the first reason it would fail its batch."""
    return Fd.normalise(_records(spark, folder))


def feed_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys sent more than once within one feed batch."""
    return Fd.duplicate_keys(_records(spark, folder))


def feed_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Records re-sending an earlier capture with a different price."""
    return Fd.late_corrections(Fd.normalise(_records(spark, folder)))


def feed_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed batch: its rows, rejects by reason, rows with a NULL key part and whether it applies."""
    return Fd.batch_report(Fd.normalise(_records(spark, folder)))


def feed_city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and product: cities priced, and those dropped or added since the product's last batch."""
    return Fd.city_coverage(_records(spark, folder))


def city_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value the feed gave a city price, with the batches between which it held."""
    return Ph.price_history(Ph.delivered_prices(_records(spark, folder)))


def feed_target_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the keyed city price table's unique key."""
    return Mg.key_violations(Tb.read_table(spark, folder, "feed_prices"), Fd.KEY, "id")


def _newest_batch(records: DataFrame) -> DataFrame:
    newest = records.select(F.max("batch_id")).scalar()
    return records.where(F.col("batch_id") == newest)


def assign_price_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for the rows the newest batch would insert: a dense block above the current maximum."""
    target = Tb.read_table(spark, folder, "feed_prices")
    rows = Fd.valid_rows(Fd.normalise(_newest_batch(_records(spark, folder))))
    inserts = Fd.number_inserts(Fd.planned_inserts(target, rows), Mg.max_id(target))
    return inserts.select("id", "product_code", "product_name", "city_name", "capture_date", "average_price")


# --- jobs with writes -------------------------------------------------------------


def ensure_feed_tables(store: TableStore) -> None:
    store.create_if_absent(STAGING, Tb.FEED_STAGING)
    target_table(store)


def target_table(store: TableStore) -> PartitionedTable:
    """The keyed price table, partitioned by capture month; created from the seed (or empty) once."""
    schema = T.StructType([*Tb.FEED_PRICES.fields, T.StructField(MONTH, T.IntegerType())])
    table = PartitionedTable(store.spark, f"{store.root}/{TARGET}", MONTH, schema)
    if not table.exists():
        start = store.read(TARGET) if store.exists(TARGET) else store.spark.createDataFrame([], Tb.FEED_PRICES)
        top = start.agg(F.max("id")).first()[0]
        table.commit({LAST_BATCH: None, MAX_ID: int(top or 0)}, start.withColumn(MONTH, Fd.capture_month()))
    return table


def quarantine_table(store: TableStore) -> PartitionedTable:
    """Refused feed rows, partitioned by the version of the price table that their run led to.

    A run that stopped before its commit and is repeated leads to the same
    version, so it replaces its own rows and none is kept twice.
    """
    schema = T.StructType([*Fd.normalise(store.spark.createDataFrame([], Tb.FEED_RECORDS)).schema.fields,
                           T.StructField(TARGET_VERSION, T.IntegerType())])
    return PartitionedTable(store.spark, f"{store.root}/{QUARANTINE}", TARGET_VERSION, schema)


def read_target(store: TableStore) -> DataFrame:
    return target_table(store).read().select(*Fd.TABLE_COLUMNS)


def apply_feed_batches(spark: SparkSession, store: TableStore, records: DataFrame, now: dt.datetime,
                       after_batch: int | None = None, late: DataFrame | None = None,
                       position: dict | None = None) -> DataFrame:
    """Apply every batch in ``records`` with a batch id above ``after_batch``, in order.

    Failing batches (a bad value or a repeated key) change nothing and land in
    the quarantine table, as do the records in ``late``; the rest are upserted
    in one pass.  Only the capture months the batches touch are read and
    replaced; the same commit records the highest batch id seen, the highest id
    and ``position``, the caller's own place in its input.  Returns the table.
    """
    table = target_table(store)
    applied = table.meta() | (position or {})
    pending = records if after_batch is None else records.where(F.col("batch_id") > after_batch)
    normalised = materialise(Fd.normalise(pending))
    refused = normalised.join(Fd.failed_batches(normalised), "batch_id", "left_semi")
    if late is not None:
        reason = F.coalesce("reject_reason", F.lit("late_batch"))
        refused = refused.unionByName(Fd.normalise(late).withColumn("reject_reason", reason))
    quarantine_table(store).commit({}, refused.withColumn(TARGET_VERSION, F.lit(table.version() + 1)))
    newest = normalised.agg(F.max("batch_id")).first()[0]
    if newest is None:
        if position:
            table.commit(applied)
        return read_target(store)
    store.commit(STAGING, Fd.staging_rows(normalised), {LAST_BATCH: newest})
    rows = Fd.valid_rows(normalised).withColumn(MONTH, Fd.capture_month())
    touched = table.read(like=rows)
    start_id = F.lit(applied.get(MAX_ID) or 0).cast("bigint")
    merged = materialise(
        Fd.upsert(touched.drop(MONTH), rows.drop(MONTH), audit_time(now), start_id).withColumn(
            MONTH, Fd.capture_month()
        )
    )
    top = merged.agg(F.max("id")).first()[0]
    table.commit(applied | {LAST_BATCH: newest, MAX_ID: max(int(top or 0), int(applied.get(MAX_ID) or 0))}, merged)
    return read_target(store)


def ingest_price_feed_job(spark: SparkSession, input_folder: str, store_root: str,
                          now: dt.datetime) -> DataFrame:
    """Normalise the newest batch, stage it, and upsert it into the keyed table (whole or not at all)."""
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    ensure_feed_tables(store)
    return apply_feed_batches(spark, store, _newest_batch(_records(spark, input_folder)), now)


def resume_price_feed_job(spark: SparkSession, input_folder: str, store_root: str, now: dt.datetime,
                          last_applied: int | None = None) -> DataFrame:
    """Apply, in order, only the batches after ``last_applied`` (or after the recorded last batch)."""
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    ensure_feed_tables(store)
    recorded = target_table(store).meta().get(LAST_BATCH)
    after = recorded if recorded is not None else last_applied
    return apply_feed_batches(spark, store, _records(spark, input_folder), now, after)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed city price table after upserting the newest feed batch."""
    return ingest_price_feed_job(spark, folder, work_dir(spark, "feed-load"), _now())


def resume_price_feed(spark: SparkSession, folder: str, last_applied: int | None = None) -> DataFrame:
    """The keyed city price table after applying every batch after ``last_applied``."""
    return resume_price_feed_job(spark, folder, work_dir(spark, "feed-resume"), _now(), last_applied)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the price, staging and log tables if absent; list their declared columns."""
    store = TableStore(spark, work_dir(spark, "tables"), seed=folder, schemas=Tb.SCHEMAS)
    store.create_if_absent(TARGET, Tb.FEED_PRICES)
    store.create_if_absent(STAGING, Tb.FEED_STAGING)
    store.create_if_absent("wholesale_prices", Tb.WHOLESALE_PRICES)
    store.create_if_absent("ingestion_log", Tb.INGESTION_LOG)
    declared = {
        TARGET: Tb.FEED_PRICES, STAGING: Tb.FEED_STAGING,
        "wholesale_prices": Tb.WHOLESALE_PRICES, "ingestion_log": Tb.INGESTION_LOG,
    }
    rows = []
    for name in declared:
        for pos, field in enumerate(store.read(name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# --- expected results as DuckDB SQL ---------------------------------------------------------

_NORMALISED_CTE = """
base AS (
  SELECT batch_id, codProducto AS product_code, producto AS product_name, ciudad AS city_name,
    CASE WHEN regexp_full_match(fechaCaptura,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         AND TRY_CAST(fechaCaptura AS TIMESTAMPTZ) IS NOT NULL
         THEN substr(fechaCaptura, 1, 10)::DATE END AS capture_date,
    regexp_full_match(precioPromedio, '[+-]?[0-9]+(\\.[0-9]+)?') AS plain,
    round(TRY_CAST(precioPromedio AS DECIMAL(38, 10)), 2) AS rounded,
    precioPromedio, fechaCaptura
  FROM feed_records
),
reasons AS (
  SELECT *,
    CASE WHEN precioPromedio IS NOT NULL AND NOT plain THEN 'bad_price'
         WHEN fechaCaptura IS NOT NULL AND capture_date IS NULL THEN 'bad_date'
         WHEN precioPromedio IS NOT NULL AND (rounded IS NULL OR abs(rounded) >= 100000000) THEN 'price_overflow'
         WHEN length(product_name) > 255 OR length(city_name) > 255 THEN 'name_too_long' END AS first_reason,
    CASE WHEN product_code IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL
         THEN count(*) OVER (PARTITION BY batch_id, product_code, city_name, capture_date) END AS copies
  FROM base
),
normalised AS (
  SELECT batch_id, product_code, product_name, city_name, capture_date,
    CASE WHEN first_reason IN ('bad_price', 'price_overflow') THEN NULL ELSE rounded::DECIMAL(10, 2) END AS average_price,
    coalesce(first_reason, CASE WHEN copies > 1 THEN 'duplicate_key' END) AS reject_reason
  FROM reasons
)"""

SCAN_PRICE_FEED_SQL = "WITH" + _NORMALISED_CTE + "\nSELECT * FROM normalised"

FEED_DUPLICATE_KEYS_SQL = "WITH" + _NORMALISED_CTE + """
SELECT batch_id, product_code, city_name, capture_date, count(*) AS n_rows,
       count(DISTINCT precioPromedio) AS n_prices
FROM base WHERE product_code IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL
GROUP BY batch_id, product_code, city_name, capture_date HAVING count(*) > 1"""

FEED_LATE_CORRECTIONS_SQL = "WITH" + _NORMALISED_CTE + """,
valid AS (
  SELECT * FROM normalised WHERE reject_reason IS NULL AND product_code IS NOT NULL
    AND city_name IS NOT NULL AND capture_date IS NOT NULL
),
matched AS (
  SELECT r.batch_id, r.product_code, r.city_name, r.capture_date, r.average_price AS new_price,
    (SELECT arg_max_null(e.average_price, e.batch_id) FROM valid e
      WHERE e.product_code = r.product_code AND e.city_name = r.city_name AND e.capture_date = r.capture_date
        AND e.batch_id < r.batch_id AND e.average_price IS DISTINCT FROM r.average_price) AS previous_price,
    EXISTS (SELECT 1 FROM valid e
      WHERE e.product_code = r.product_code AND e.city_name = r.city_name AND e.capture_date = r.capture_date
        AND e.batch_id < r.batch_id AND e.average_price IS DISTINCT FROM r.average_price) AS any_earlier
  FROM valid r
)
SELECT batch_id, product_code, city_name, capture_date, previous_price, new_price FROM matched WHERE any_earlier"""

CITY_PRICE_HISTORY_SQL = "WITH" + _NORMALISED_CTE + """,
applied AS (
  SELECT n.*, t.received_at FROM normalised n JOIN (SELECT batch_id, max(received_at) AS received_at FROM feed_records GROUP BY batch_id) t USING (batch_id)
  WHERE n.batch_id NOT IN (SELECT batch_id FROM normalised WHERE reject_reason IS NOT NULL)
    AND product_code IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_code, city_name, capture_date ORDER BY batch_id) AS n FROM applied
),
changes AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b
    ON a.product_code = b.product_code AND a.city_name = b.city_name AND a.capture_date = b.capture_date AND a.n = b.n + 1
  WHERE b.n IS NULL OR a.average_price IS DISTINCT FROM b.average_price OR a.product_name IS DISTINCT FROM b.product_name
)
SELECT product_code, city_name, capture_date, batch_id AS from_batch,
       min(batch_id) OVER later AS to_batch, product_name, average_price, received_at AS valid_from,
       first(received_at) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY product_code, city_name, capture_date ORDER BY batch_id ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"""

FEED_BATCH_REPORT_SQL = "WITH" + _NORMALISED_CTE + """
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE reject_reason = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE reject_reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reject_reason = 'price_overflow') AS price_overflow,
       count(*) FILTER (WHERE reject_reason = 'name_too_long') AS name_too_long,
       count(*) FILTER (WHERE reject_reason = 'duplicate_key') AS duplicate_key,
       count(*) FILTER (WHERE reject_reason IS NULL AND (product_code IS NULL OR city_name IS NULL
                        OR capture_date IS NULL)) AS null_key_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) = 0 AS applies
FROM normalised GROUP BY batch_id"""

FEED_CITY_COVERAGE_SQL = """
WITH per_batch AS (
  SELECT batch_id, codProducto AS product_code, list_sort(list_distinct(list(ciudad))) AS cities
  FROM feed_records WHERE codProducto IS NOT NULL AND ciudad IS NOT NULL GROUP BY 1, 2
),
with_prev AS (
  SELECT *, lag(cities) OVER (PARTITION BY product_code ORDER BY batch_id) AS previous_cities FROM per_batch
)
SELECT batch_id, product_code, len(cities)::BIGINT AS n_cities, len(previous_cities)::BIGINT AS n_previous,
       list_sort(list_filter(coalesce(previous_cities, []::VARCHAR[]), lambda c: NOT list_contains(cities, c))) AS dropped,
       CASE WHEN previous_cities IS NOT NULL
            THEN list_sort(list_filter(cities, lambda c: NOT list_contains(previous_cities, c))) END AS added
FROM with_prev"""

FEED_TARGET_KEY_CHECK_SQL = """
SELECT product_code, city_name, capture_date, count(*) AS n_rows, list_sort(list(id)) AS ids
FROM feed_prices WHERE product_code IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL
GROUP BY product_code, city_name, capture_date HAVING count(*) > 1"""

ENSURE_TABLES_SQL = """
SELECT * FROM (VALUES
  ('feed_prices', 1, 'id', 'bigint'), ('feed_prices', 2, 'product_code', 'int'),
  ('feed_prices', 3, 'product_name', 'string'), ('feed_prices', 4, 'city_name', 'string'),
  ('feed_prices', 5, 'capture_date', 'date'), ('feed_prices', 6, 'average_price', 'decimal(10,2)'),
  ('feed_prices', 7, 'created_at', 'timestamp'),
  ('feed_prices_staging', 1, 'product_code', 'int'), ('feed_prices_staging', 2, 'product_name', 'string'),
  ('feed_prices_staging', 3, 'city_name', 'string'), ('feed_prices_staging', 4, 'capture_date', 'date'),
  ('feed_prices_staging', 5, 'average_price', 'double'),
  ('wholesale_prices', 1, 'id', 'bigint'), ('wholesale_prices', 2, 'product_name', 'string'),
  ('wholesale_prices', 3, 'city_name', 'string'), ('wholesale_prices', 4, 'report_date', 'date'),
  ('wholesale_prices', 5, 'price', 'decimal(10,2)'), ('wholesale_prices', 6, 'variation', 'double'),
  ('wholesale_prices', 7, 'source_file', 'string'),
  ('ingestion_log', 1, 'id', 'bigint'), ('ingestion_log', 2, 'file_name', 'string'),
  ('ingestion_log', 3, 'status', 'string'), ('ingestion_log', 4, 'processed_at', 'timestamp'),
  ('ingestion_log', 5, 'finished_at', 'timestamp'), ('ingestion_log', 6, 'row_count', 'int'),
  ('ingestion_log', 7, 'error_message', 'string')
) AS t(table_name, position, column_name, data_type)
WHERE (SELECT count(*) FROM feed_prices) >= 0"""
