"""Wholesale bulletin jobs: parse landed sheets, load new files once, keep an audit log.

The load is a single distributed plan over every new file: failures are rows
with a status, never exceptions, so one bad file cannot stop the others.
Writes happen in a fixed order (price rows, then the log, then archive
moves), so a stopped run can be finished without inserting a row twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.scalars import audit_time
from pricetide.operators import bulletins as Bu
from pricetide.operators import merge as Mg
from pricetide.session import materialise, work_dir
from pricetide.sources import tables as Tb
from pricetide.sources.landed import list_landed_files
from pricetide.sources.store import PartitionedTable, TableStore, move_file

KEY = Bu.KEY
PRICE_TABLE, LOG_TABLE, REJECT_TABLE = "wholesale_prices", "ingestion_log", "wholesale_rejects"
MAX_ID, MONTH, RUN = "max_id", "report_month", "run"
MOVES_AT_ONCE = 16


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return Tb.read_table(spark, folder, "bulletin_cells")


def resolve_bulletin_headers(spark: SparkSession, folder: str) -> DataFrame:
    """City and metric of every data column of every bulletin sheet."""
    return Bu.resolve_headers(_cells(spark, folder))


def melt_bulletin_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet from wide to long, one row per product row and data column."""
    return Bu.melt_cells(_cells(spark, folder)).select(
        "file_name", "row_idx", "col_idx", "product_name", "city_raw", "value"
    )


def pivot_bulletin_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """First non-blank price and variation text per file, product and city."""
    cells = _cells(spark, folder)
    return Bu.pivot_metrics(Bu.filled_cells(cells, Bu.resolve_headers(cells)))


def bulletin_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report date of every bulletin, or why it cannot be read."""
    return Bu.report_dates(_cells(spark, folder))


def bulletin_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned product names with the raw spellings merged into each."""
    return Bu.product_names(_cells(spark, folder))


def parse_bulletins(spark: SparkSession, folder: str) -> DataFrame:
    """Long price rows per bulletin, product and city with the report date."""
    return Bu.parse_bulletins(_cells(spark, folder))


def list_new_bulletin_files(spark: SparkSession, folder: str, retry_failed: bool = False) -> DataFrame:
    """Landed '.xls' files not yet in the ingestion log."""
    return Mg.new_files(
        Tb.read_table(spark, folder, "landing_files"), Tb.read_table(spark, folder, "ingestion_log"), retry_failed
    )


def _new_parsed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = list_new_bulletin_files(spark, folder)
    cells = _cells(spark, folder).join(files.select("file_name"), "file_name", "left_semi")
    return files, materialise(Bu.parse_bulletins(cells, keep_text=True))


def _outcomes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files, parsed = _new_parsed(spark, folder)
    stored = Tb.read_table(spark, folder, "wholesale_prices")
    return files, Mg.classify_rows(parsed, stored, KEY)


def new_bulletin_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed row of new files: new, or skipped because its key is taken."""
    _, outcomes = _outcomes(spark, folder)
    return outcomes.select("source_file", *KEY, "outcome")


def bulletin_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """New bulletin rows the price table must refuse, with the reason."""
    _, outcomes = _outcomes(spark, folder)
    return outcomes.where(F.col("action") == "rejected").select("source_file", *KEY, "price", "reason")


def bulletin_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per new file: parsed, loaded, skipped and rejected counts, status and first error."""
    files, outcomes = _outcomes(spark, folder)
    return Mg.load_summary(files, outcomes)


def update_ingestion_log(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """The ingestion log after a bulletin run."""
    files, outcomes = _outcomes(spark, folder)
    summary = Mg.load_summary(files, outcomes)
    t = audit_time(now)
    return Mg.update_log(Tb.read_table(spark, folder, "ingestion_log"), summary, t, t)


def bulletin_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Price keys reported by several new files, and which file wins."""
    _, parsed = _new_parsed(spark, folder)
    return Mg.key_conflicts(parsed, KEY)


def bulletin_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each stored wholesale price against the same product and city's previous report."""
    return Bu.price_changes(Tb.read_table(spark, folder, "wholesale_prices"))


def bulletin_city_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and report date: cities priced and the lowest, highest and median wholesale price."""
    return Bu.city_price_spread(Tb.read_table(spark, folder, "wholesale_prices"))


def wholesale_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the bulletin price table's unique key."""
    return Mg.key_violations(Tb.read_table(spark, folder, "wholesale_prices"), KEY, "source_file")


# --- the load job --------------------------------------------------------------


def ensure_bulletin_tables(store: TableStore) -> None:
    price_table(store)
    store.create_if_absent(LOG_TABLE, Tb.INGESTION_LOG)


def _report_month():
    """yyyymm of the report date: the partition column of the price table."""
    return (F.year("report_date") * 100 + F.month("report_date")).cast("int")


def price_table(store: TableStore) -> PartitionedTable:
    """The wholesale price table, partitioned by report month; created from the seed (or empty) once."""
    schema = T.StructType([*Tb.WHOLESALE_PRICES.fields, T.StructField(MONTH, T.IntegerType())])
    table = PartitionedTable(store.spark, f"{store.root}/{PRICE_TABLE}", MONTH, schema)
    if not table.exists():
        start = store.read(PRICE_TABLE) if store.exists(PRICE_TABLE) else store.spark.createDataFrame([], Tb.WHOLESALE_PRICES)
        top = start.agg(F.max("id")).first()[0]
        table.commit({MAX_ID: int(top or 0)}, start.withColumn(MONTH, _report_month()))
    return table


def read_prices(store: TableStore) -> DataFrame:
    """Every stored wholesale price."""
    return price_table(store).read().drop(MONTH)


def _once(store: TableStore, name: str, run: str | None, make: Callable[[], DataFrame]) -> DataFrame:
    """A table of one run: written once, and read again when the same run is repeated after a stop."""
    if run is None or store.meta(name).get(RUN) != run:
        store.commit(name, make(), {RUN: run})
    return store.read(name)


def load_bulletin_files(spark: SparkSession, files: DataFrame | Callable[[], DataFrame],
                        cells: DataFrame | Callable[[DataFrame], DataFrame], store: TableStore,
                        now: dt.datetime, landing_dir: str | None = None, archive_dir: str | None = None,
                        precedence: tuple[str, ...] = ("source_file",), sequential: bool = False,
                        count_from_table: bool = False, run: str | None = None) -> DataFrame:
    """Load the given files' sheets into the price table, log each file and archive loaded ones.

    Order of writes: the log marks every file ``processing``; price rows are
    added with new ids; refused rows go to the reject table; the log gets
    each file's final status; loaded files move to the archive.  Of the price
    table only the report months of these files are read and replaced.  Returns one
    row per handled file: status, row_count, skipped, rejected, archived.

    A ``run`` can be repeated after a stop at any step and gives the same rows:
    its files and what was decided for each row are written before anything
    depends on them, and the price table records the run together with its rows.
    ``files`` and ``cells`` may be functions, which are not called again then.
    """
    at = audit_time(now)
    log = store.read(LOG_TABLE)
    files = _once(store, "_run_files", run, lambda: files() if callable(files) else files)
    # 1. Claim: every handled file is logged as processing.
    claim = files.select(
        "file_name", F.lit("processing").alias("status"), F.lit(None).cast("int").alias("loaded"),
        F.lit(None).cast("int").alias("rejected"), F.lit(None).cast("string").alias("first_error"),
    )
    claimed = Mg.update_log(log, claim, at, F.lit(None).cast("timestamp"))
    store.commit(LOG_TABLE, claimed, {"step": "claim"})
    table = price_table(store)

    # 2. Parse and decide every row.
    def decided() -> DataFrame:
        found = cells(files) if callable(cells) else cells
        parsed = materialise(Bu.parse_bulletins(found.join(files.select("file_name"), "file_name", "left_semi"), keep_text=True))
        stored = table.read(like=parsed.select(_report_month().alias(MONTH)))
        if "modified_at" in precedence:
            parsed = parsed.join(files.select(F.col("file_name").alias("source_file"), "modified_at"), "source_file")
        return Mg.classify_rows(parsed, stored, KEY, precedence, sequential)

    outcomes = _once(store, "_run_outcomes", run, decided)
    months = outcomes.select(_report_month().alias(MONTH))
    # 3. Price rows, then refused rows.
    added = outcomes.where(F.col("action") == "inserted").count()
    if added and (run is None or table.meta().get(RUN) != run):
        top = table.meta()[MAX_ID]
        inserted = Mg.prices_to_insert(outcomes, F.lit(top)).withColumn(MONTH, _report_month())
        table.commit({MAX_ID: top + added, RUN: run}, table.read(like=months).unionByName(inserted))
    rejects = outcomes.where(F.col("action") == "rejected").select("source_file", *KEY, "price", "reason")
    if store.exists(REJECT_TABLE):  # a repeated run finds those of the run that stopped
        rejects = rejects.exceptAll(store.read(REJECT_TABLE).join(
            files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi"))
    store.append(REJECT_TABLE, rejects)
    # 4. Final log rows.
    summary = Mg.load_summary(files, outcomes)
    if count_from_table:
        in_table = (
            table.read(like=months).select(F.col("source_file").alias("file_name"))
            .join(files.select("file_name"), "file_name", "left_semi")
            .groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("_in_table"))
        )
        summary = summary.join(in_table, "file_name", "left").withColumn(
            "loaded", F.when(F.col("status") != "failed", F.coalesce("_in_table", F.lit(0)))
        ).drop("_in_table")
    summary = _once(store, "_run_summary", None, lambda: summary)
    store.commit(LOG_TABLE, Mg.update_log(store.read(LOG_TABLE), summary, at, at), {"step": "finish"})
    # 5. Archive every file that did not fail.
    if landing_dir and archive_dir:
        archive_loaded_files(spark, store.read(LOG_TABLE), landing_dir, archive_dir)
    return summary.select(
        "file_name", "status", F.col("loaded").alias("row_count"), "skipped", "rejected",
        (F.col("status") != "failed").alias("archived"),
    )


def archive_loaded_files(spark: SparkSession, log: DataFrame, landing_dir: str, archive_dir: str) -> None:
    """Move every landed file that the log says was loaded, also by a run that stopped before its moves.

    A move only renames, so the driver does it, some at a time; names are read partition by partition.
    """
    loaded = log.where(F.col("status").isin("success", "completed_with_errors")).select("file_name")
    landed = list_landed_files(spark, landing_dir).select("file_name").join(loaded, "file_name", "left_semi")
    names = (row.file_name for row in landed.toLocalIterator())
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        while some := list(islice(names, 100 * MOVES_AT_ONCE)):
            list(pool.map(lambda name: move_file(spark, f"{landing_dir.rstrip('/')}/{name}", archive_dir), some))


def ingest_bulletins_job(spark: SparkSession, input_folder: str, store_root: str, now: dt.datetime,
                         landing_dir: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Load each new landed bulletin once (see :func:`load_bulletin_files`)."""
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    ensure_bulletin_tables(store)
    files = Mg.new_files(Tb.read_table(spark, input_folder, "landing_files"), store.read(LOG_TABLE))
    return load_bulletin_files(spark, files, _cells(spark, input_folder), store, now, landing_dir, archive_dir)


def resume_bulletin_ingestion_job(spark: SparkSession, input_folder: str, store_root: str, now: dt.datetime,
                                  retry_failed: bool = False, landing_dir: str | None = None,
                                  archive_dir: str | None = None) -> DataFrame:
    """Finish files a stopped run left in ``processing`` (and optionally ``failed``), plus new ones.

    Keys already stored are skipped whatever file stored them, and row_count
    is counted from the table, so running the job twice equals running it once.
    """
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    ensure_bulletin_tables(store)
    log = store.read(LOG_TABLE)
    listing = Tb.read_table(spark, input_folder, "landing_files").where(F.col("file_name").endswith(".xls"))
    statuses = ["processing", "failed"] if retry_failed else ["processing"]
    unfinished = listing.join(log.where(F.col("status").isin(statuses)).select("file_name"), "file_name", "left_semi")
    files = Mg.new_files(listing, log).unionByName(unfinished)
    return load_bulletin_files(spark, files, _cells(spark, input_folder), store, now, landing_dir, archive_dir,
                               count_from_table=True)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_bulletins(spark: SparkSession, folder: str) -> DataFrame:
    """Load each new landed bulletin once, with per-row rejects, a log and archive flags."""
    return ingest_bulletins_job(spark, folder, work_dir(spark, "bulletin-load"), _now())


def resume_bulletin_ingestion(spark: SparkSession, folder: str, retry_failed: bool = False) -> DataFrame:
    """Finish bulletin files left in processing by a stopped run, without inserting twice."""
    return resume_bulletin_ingestion_job(spark, folder, work_dir(spark, "bulletin-resume"), _now(), retry_failed)


# --- expected results of the deterministic bulletin jobs, as DuckDB SQL ----------------------

_SHEET_CTES = """
cols AS (
  SELECT file_name, unnest(range(1, max(col_idx) + 1)) AS col_idx
  FROM bulletin_cells GROUP BY file_name HAVING max(col_idx) >= 1
),
hdr AS (
  SELECT c.file_name, c.col_idx,
    (SELECT h.value FROM bulletin_cells h WHERE h.file_name = c.file_name AND h.row_idx = 0
       AND h.value IS NOT NULL AND h.col_idx <= c.col_idx ORDER BY h.col_idx DESC LIMIT 1) AS title,
    (SELECT h.value FROM bulletin_cells h WHERE h.file_name = c.file_name AND h.row_idx = 2
       AND h.value IS NOT NULL AND h.col_idx <= c.col_idx ORDER BY h.col_idx DESC LIMIT 1) AS city
  FROM cols c
),
kept AS (
  SELECT file_name, col_idx, city,
         row_number() OVER (PARTITION BY file_name, city ORDER BY col_idx) - 1 AS k
  FROM hdr WHERE title = 'Boletín diario de precios mayoristas'
),
resolved AS (
  SELECT file_name, col_idx, city_raw, regexp_replace(city_raw, '\\.1$', '') AS city_name,
         CASE WHEN ends_with(city_raw, '.1') THEN 'variation' ELSE 'price' END AS metric
  FROM (SELECT file_name, col_idx, CASE WHEN k = 0 THEN city ELSE city || '.' || k END AS city_raw FROM kept)
),
products AS (
  SELECT file_name, row_idx, value AS raw_name, regexp_replace(value, '[ *]+$', '') AS product_name
  FROM bulletin_cells WHERE row_idx >= 3 AND col_idx = 0 AND value IS NOT NULL
),
melted AS (
  SELECT p.file_name, p.row_idx, r.col_idx, p.product_name, r.city_raw, r.city_name, r.metric, c.value
  FROM products p JOIN resolved r USING (file_name)
  LEFT JOIN bulletin_cells c ON c.file_name = p.file_name AND c.row_idx = p.row_idx AND c.col_idx = r.col_idx
),
pivoted AS (
  SELECT * FROM (
    SELECT file_name, product_name, city_name,
      arg_min(value, (col_idx, row_idx)) FILTER (WHERE metric = 'price' AND value IS NOT NULL) AS price_text,
      arg_min(value, (col_idx, row_idx)) FILTER (WHERE metric = 'variation' AND value IS NOT NULL) AS variation_text
    FROM melted GROUP BY file_name, product_name, city_name)
  WHERE price_text IS NOT NULL OR variation_text IS NOT NULL
),
months(month_name, month_no) AS (VALUES ('enero', 1), ('febrero', 2), ('marzo', 3), ('abril', 4),
  ('mayo', 5), ('junio', 6), ('julio', 7), ('agosto', 8), ('septiembre', 9), ('octubre', 10),
  ('noviembre', 11), ('diciembre', 12)),
date_parts AS (
  SELECT f.file_name, d.value AS date_text,
         regexp_extract(d.value, '([0-9]{1,2}) de ([\\pL\\pN_]+) de ([0-9]{4})', ['d', 'm', 'y']) AS g
  FROM (SELECT DISTINCT file_name FROM bulletin_cells) f
  LEFT JOIN bulletin_cells d ON d.file_name = f.file_name AND d.row_idx = 1 AND d.col_idx = 0
),
dates AS (
  SELECT file_name, date_text, report_date,
         CASE WHEN coalesce(g.d, '') = '' THEN 'no_match' WHEN month_no IS NULL THEN 'unknown_month'
              WHEN report_date IS NULL THEN 'bad_day' END AS problem
  FROM (
    SELECT dp.*, m.month_no,
           try_strptime(g.y || '-' || m.month_no || '-' || g.d, '%Y-%m-%d')::DATE AS report_date
    FROM date_parts dp LEFT JOIN months m ON m.month_name = lower(g.m))
),
parsed AS (
  SELECT p.file_name AS source_file, p.product_name, p.city_name,
         CASE WHEN d.problem IS NULL THEN d.report_date END AS report_date,
         CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN price_text::DOUBLE END AS price,
         CASE WHEN regexp_full_match(variation_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN variation_text::DOUBLE END AS variation,
         price_text
  FROM pivoted p JOIN dates d USING (file_name)
  WHERE d.problem IS NULL AND p.city_name IS NOT NULL
    AND regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]+)?')
),
new_files AS (
  SELECT * FROM landing_files l WHERE ends_with(file_name, '.xls')
    AND NOT EXISTS (SELECT 1 FROM ingestion_log g WHERE g.file_name = l.file_name)
),
parsed_new AS (SELECT * FROM parsed WHERE source_file IN (SELECT file_name FROM new_files)),
classified AS (
  SELECT *,
    CASE WHEN EXISTS (SELECT 1 FROM wholesale_prices w WHERE w.product_name = n.product_name
                        AND w.city_name = n.city_name AND w.report_date = n.report_date)
           OR source_file > min(source_file) OVER (PARTITION BY product_name, city_name, report_date)
         THEN 'skipped' ELSE 'new' END AS outcome
  FROM parsed_new n
),
decided AS (
  SELECT *,
    CASE WHEN outcome = 'new' AND (TRY_CAST(price_text AS DECIMAL(38, 10)) IS NULL
              OR abs(round(TRY_CAST(price_text AS DECIMAL(38, 10)), 2)) >= 100000000) THEN 'price_overflow'
         WHEN outcome = 'new' AND (length(product_name) > 255 OR length(city_name) > 255
              OR length(source_file) > 255) THEN 'text_too_long' END AS reason
  FROM classified
)"""

RESOLVE_HEADERS_SQL = "WITH" + _SHEET_CTES + "\nSELECT file_name, col_idx, city_raw, city_name, metric FROM resolved"
MELT_CELLS_SQL = "WITH" + _SHEET_CTES + "\nSELECT file_name, row_idx, col_idx, product_name, city_raw, value FROM melted"
PIVOT_METRICS_SQL = "WITH" + _SHEET_CTES + "\nSELECT * FROM pivoted"
REPORT_DATES_SQL = "WITH" + _SHEET_CTES + """
SELECT file_name, date_text, CASE WHEN problem IS NULL THEN report_date END AS report_date, problem FROM dates"""
PRODUCT_NAMES_SQL = "WITH" + _SHEET_CTES + """
SELECT file_name, product_name, list_sort(list_distinct(list(raw_name))) AS raw_names, count(*) AS n_rows
FROM products GROUP BY file_name, product_name"""
PARSE_BULLETINS_SQL = "WITH" + _SHEET_CTES + """
SELECT source_file, product_name, city_name, report_date, price, variation FROM parsed"""
NEW_FILES_SQL = "WITH" + _SHEET_CTES + "\nSELECT file_name, size_bytes, modified_at FROM new_files"
NEW_ROWS_SQL = "WITH" + _SHEET_CTES + """
SELECT source_file, product_name, city_name, report_date, outcome FROM classified"""
ROW_REJECTS_SQL = "WITH" + _SHEET_CTES + """
SELECT source_file, product_name, city_name, report_date, price, reason FROM decided WHERE reason IS NOT NULL"""
LOAD_SUMMARY_SQL = "WITH" + _SHEET_CTES + """,
per_file AS (
  SELECT source_file AS file_name, count(*) AS parsed,
         count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         arg_min(reason, (product_name, city_name)) FILTER (WHERE reason IS NOT NULL) AS first_error
  FROM decided GROUP BY source_file
)
SELECT f.file_name, p.parsed::INT AS parsed, (p.parsed - p.skipped - p.rejected)::INT AS loaded,
       p.skipped::INT AS skipped, p.rejected::INT AS rejected,
       CASE WHEN p.parsed IS NULL THEN 'failed' WHEN p.rejected > 0 THEN 'completed_with_errors'
            ELSE 'success' END AS status,
       p.first_error
FROM new_files f LEFT JOIN per_file p USING (file_name)"""
KEY_CONFLICTS_SQL = "WITH" + _SHEET_CTES + """
SELECT product_name, city_name, report_date, list_sort(list_distinct(list(source_file))) AS files,
       min(source_file) AS winner, min(price) <> max(price) AS prices_differ
FROM parsed_new GROUP BY product_name, city_name, report_date
HAVING count(DISTINCT source_file) > 1"""
WHOLESALE_KEY_CHECK_SQL = """
SELECT product_name, city_name, report_date, count(*) AS n_rows,
       list_sort(list_distinct(list(source_file))) AS source_files
FROM wholesale_prices
WHERE product_name IS NOT NULL AND city_name IS NOT NULL AND report_date IS NOT NULL
GROUP BY product_name, city_name, report_date HAVING count(*) > 1"""
INGEST_BULLETINS_SQL = LOAD_SUMMARY_SQL.replace(
    """SELECT f.file_name, p.parsed::INT AS parsed, (p.parsed - p.skipped - p.rejected)::INT AS loaded,
       p.skipped::INT AS skipped, p.rejected::INT AS rejected,
       CASE WHEN p.parsed IS NULL THEN 'failed' WHEN p.rejected > 0 THEN 'completed_with_errors'
            ELSE 'success' END AS status,
       p.first_error""",
    """SELECT f.file_name,
       CASE WHEN p.parsed IS NULL THEN 'failed' WHEN p.rejected > 0 THEN 'completed_with_errors'
            ELSE 'success' END AS status,
       (p.parsed - p.skipped - p.rejected)::INT AS row_count, p.skipped::INT AS skipped,
       p.rejected::INT AS rejected, p.parsed IS NOT NULL AS archived""",
)

BULLETIN_PRICE_CHANGES_SQL = """
SELECT * FROM (
  SELECT product_name, city_name, report_date, price,
         lag(report_date) OVER w AS previous_date, lag(price) OVER w AS previous_price,
         price - lag(price) OVER w AS change,
         CASE WHEN lag(price) OVER w <> 0
              THEN (price - lag(price) OVER w)::DOUBLE / (lag(price) OVER w)::DOUBLE END AS change_ratio
  FROM wholesale_prices
  WINDOW w AS (PARTITION BY product_name, city_name ORDER BY report_date)
) WHERE previous_date IS NOT NULL"""

BULLETIN_CITY_PRICE_SPREAD_SQL = """
SELECT product_name, report_date, count(*) AS n_cities, min(price) AS min_price, max(price) AS max_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price
FROM wholesale_prices GROUP BY product_name, report_date"""
