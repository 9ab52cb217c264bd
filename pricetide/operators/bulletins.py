"""Wholesale price bulletins: wide spreadsheet grids to long price rows.

A sheet arrives as a cell table ``(file_name, row_idx, col_idx, value)``.
Rows 0-2 are headers (title, report date, city over each pair of columns,
the second cell blank as merged), row 3 names the metrics, and product rows
follow.  Every step is a join, window or aggregation keyed by file and
column or by file and row, so many files are parsed in one distributed plan
and a broken file is data, not an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.scalars import (
    decimal_text_to_double,
    parse_spanish_date,
    strip_footnote,
    strip_repeat_suffix,
)

# Title of the daily wholesale bulletin, the only sheet layout that is loaded.
BULLETIN_TITLE = "Boletín diario de precios mayoristas"
HEADER_ROWS = 3  # title, date, cities; metric names sit in row 3 with the products
PRICE, VARIATION = "price", "variation"
KEY = ["product_name", "city_name", "report_date"]


def _sheet_columns(cells: DataFrame) -> DataFrame:
    """City, metric and date line of every data column under the bulletin title, in one pass over the cells."""

    def header(row: int) -> F.Column:
        return F.max(F.when(F.col("row_idx") == row, F.col("value")))

    present = cells.groupBy("file_name", "col_idx").agg(
        header(0).alias("_title"), header(1).alias("_line"), header(2).alias("_city")
    )
    along = Window.partitionBy("file_name").orderBy("col_idx")
    filled = present.select(
        "file_name",
        F.last("_title", ignorenulls=True).over(along).alias("_title"),
        F.last("_city", ignorenulls=True).over(along).alias("_city"),
        F.max(F.when(F.col("col_idx") == 0, F.col("_line"))).over(along).alias("date_text"),
        # A column without any cell looks like the one to its left.
        F.sequence("col_idx", F.coalesce(F.lead("col_idx").over(along) - 1, F.col("col_idx"))).alias("_columns"),
    )
    kept = filled.where(F.col("_title") == BULLETIN_TITLE).select(
        "file_name", F.explode("_columns").alias("col_idx"), "_city", "date_text"
    ).where(F.col("col_idx") >= 1)
    k = F.row_number().over(Window.partitionBy("file_name", "_city").orderBy("col_idx")) - 1
    raw = F.when(k == 0, F.col("_city")).otherwise(F.concat(F.col("_city"), F.lit("."), k.cast("string")))
    return kept.select("file_name", "col_idx", raw.alias("city_raw"), "date_text").select(
        "file_name",
        "col_idx",
        "city_raw",
        strip_repeat_suffix("city_raw").alias("city_name"),
        F.when(F.col("city_raw").endswith(".1"), F.lit(VARIATION)).otherwise(F.lit(PRICE)).alias("metric"),
        "date_text",
    )


def resolve_headers(cells: DataFrame) -> DataFrame:
    """City and metric of every data column of every bulletin sheet.

    Blank header cells take the value to their left; only columns under the
    bulletin title are kept.  Repeated cities along row 2 become ``City``,
    ``City.1``, ``City.2``: the first is the price, ``.1`` the variation, and
    a third column becomes the price of a city named ``City.2``.
    """
    return _sheet_columns(cells).drop("date_text")


def filled_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """The cells with text of every product row, each with its product and what ``columns`` says of its column."""
    row = Window.partitionBy("file_name", "row_idx")
    name = F.max(F.when(F.col("col_idx") == 0, F.col("value"))).over(row)
    return (
        cells.where((F.col("row_idx") >= HEADER_ROWS) & F.col("value").isNotNull())
        .select("file_name", "row_idx", "col_idx", "value", name.alias("_name"))
        .where(F.col("_name").isNotNull() & (F.col("col_idx") >= 1))
        .withColumn("product_name", strip_footnote("_name")).drop("_name")
        .join(columns, ["file_name", "col_idx"])
    )


def product_rows(cells: DataFrame) -> DataFrame:
    """Rows 3 and later with a non-blank first cell, with the cleaned product name."""
    return cells.where(
        (F.col("row_idx") >= HEADER_ROWS) & (F.col("col_idx") == 0) & F.col("value").isNotNull()
    ).select("file_name", "row_idx", F.col("value").alias("raw_name"), strip_footnote("value").alias("product_name"))


def melt_cells(cells: DataFrame) -> DataFrame:
    """Wide to long: one row per product row and data column, blanks kept as NULL."""
    headers = resolve_headers(cells)
    widths = headers.groupBy("file_name").agg(F.max("col_idx").alias("_width"))
    products = product_rows(cells).join(widths, "file_name")
    grid = products.select(
        "file_name", "row_idx", "product_name",
        F.explode(F.sequence(F.lit(1), F.col("_width"))).alias("col_idx"),
    ).join(headers, ["file_name", "col_idx"])
    values = cells.where(F.col("row_idx") >= HEADER_ROWS).select("file_name", "row_idx", "col_idx", "value")
    return grid.join(values, ["file_name", "row_idx", "col_idx"], "left").select(
        "file_name", "row_idx", "col_idx", "product_name", "city_raw", "city_name", "metric", "value"
    )


def pivot_metrics(melted: DataFrame, *of_file: str) -> DataFrame:
    """Per file, product and city: the first non-blank price and variation text.

    "First" is by column, then row, and happens before any number conversion,
    so text such as ``n.d.`` wins over a later number.  The columns ``of_file``
    have one value per file and are kept.
    """
    order = F.struct("col_idx", "row_idx")

    def first_of(metric: str) -> F.Column:
        take = (F.col("metric") == metric) & F.col("value").isNotNull()
        return F.min_by(F.when(take, F.col("value")), F.when(take, order))

    pivoted = melted.groupBy("file_name", "product_name", "city_name", *of_file).agg(
        first_of(PRICE).alias("price_text"), first_of(VARIATION).alias("variation_text")
    )
    return pivoted.where(F.col("price_text").isNotNull() | F.col("variation_text").isNotNull())


def report_dates(cells: DataFrame) -> DataFrame:
    """Report date of every file from its row-1 date line, or why it cannot be read."""
    files = cells.select("file_name").distinct()
    line = cells.where((F.col("row_idx") == 1) & (F.col("col_idx") == 0)).select(
        "file_name", F.col("value").alias("date_text")
    )
    date, problem = parse_spanish_date("date_text")
    return files.join(line, "file_name", "left").select(
        "file_name", "date_text", date.alias("report_date"), problem.alias("problem")
    )


def product_names(cells: DataFrame) -> DataFrame:
    """Cleaned product names per file with the distinct raw spellings merged into each."""
    return product_rows(cells).groupBy("file_name", "product_name").agg(
        F.sort_array(F.collect_set("raw_name")).alias("raw_names"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def parse_bulletins(cells: DataFrame, keep_text: bool = False) -> DataFrame:
    """Long price rows per file, product and city, with the report date.

    Files without the bulletin title, without a valid date or without any
    priced row yield nothing.  Prices and variations are numbers; other text
    is NULL and rows without a price are dropped.  ``keep_text`` adds the
    original price text (for exact money rounding on load).
    """
    dated = _sheet_columns(cells).withColumn("report_date", parse_spanish_date("date_text")[0]).drop("date_text")
    filled = filled_cells(cells, dated.where(F.col("report_date").isNotNull()))
    parsed = pivot_metrics(filled, "report_date").select(
        F.col("file_name").alias("source_file"),
        "product_name",
        "city_name",
        "report_date",
        decimal_text_to_double("price_text").alias("price"),
        decimal_text_to_double("variation_text").alias("variation"),
        "price_text",
    ).where(F.col("price").isNotNull() & F.col("city_name").isNotNull())
    return parsed if keep_text else parsed.drop("price_text")


def price_changes(prices: DataFrame) -> DataFrame:
    """Per product and city, each report's price against the previous report date's price.

    A key holds one row per report date, so each window partition is bounded
    by the number of report dates, not by the size of the table.
    """
    w = Window.partitionBy("product_name", "city_name").orderBy("report_date")
    prev_date = F.lag("report_date").over(w)
    prev_price = F.lag("price").over(w)
    stepped = prices.select(
        "product_name", "city_name", "report_date", "price",
        prev_date.alias("previous_date"), prev_price.alias("previous_price"),
    )
    return stepped.where(F.col("previous_date").isNotNull()).select(
        "product_name", "city_name", "report_date", "price", "previous_date", "previous_price",
        (F.col("price") - F.col("previous_price")).alias("change"),
        F.when(F.col("previous_price") != 0,
               (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double"))
        .alias("change_ratio"),
    )


def city_price_spread(prices: DataFrame) -> DataFrame:
    """Per product and report date: how many cities priced it, and the lowest, highest and median price."""
    return prices.groupBy("product_name", "report_date").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.median(F.col("price").cast("double")).alias("median_price"),
    )
