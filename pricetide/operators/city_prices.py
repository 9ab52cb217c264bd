"""Stored city prices compared: between the two price tables, over the months, and with what others paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.scalars import col_
from pricetide.session import materialise

DAYS, LEAST_PEERS, FACTOR = 15, 5, 2
#: Prices are counted in bands, of which each ends about 1.6 % above its start.
BANDS_PER_E = 64


def plain_name(name: Column | str) -> Column:
    """A name in lower case without blanks around it, for matching names of different tables."""
    return F.trim(F.lower(col_(name)))


def combine_prices(feed: DataFrame, bulletins: DataFrame) -> DataFrame:
    """One row for each product, city and day with the price of either table and their difference.

    The newest known price counts where several rows of a table meet: by
    ``created_at``, then id, in the feed; by id in the bulletins.  Rows with a NULL
    name, city or date are left out.  Both tables go through one aggregation, so
    nothing is joined.
    """
    none = F.lit(None)
    feed = feed.select(
        plain_name("product_name").alias("product"), plain_name("city_name").alias("city"), F.col("capture_date").alias("price_date"),
        F.col("average_price").alias("feed"), none.cast("decimal(10,2)").alias("bulletin"), "created_at", "id",
    )
    bulletins = bulletins.select(
        plain_name("product_name").alias("product"), plain_name("city_name").alias("city"), F.col("report_date").alias("price_date"),
        none.cast("decimal(10,2)").alias("feed"), F.col("price").alias("bulletin"), none.cast("timestamp").alias("created_at"), "id",
    )

    def newest(price: str) -> Column:
        return F.max_by(price, F.when(F.col(price).isNotNull(), F.struct("created_at", "id"))).alias(f"{price}_price")

    keys = ["product", "city", "price_date"]
    prices = feed.unionByName(bulletins).dropna(subset=keys).groupBy(*keys).agg(newest("feed"), newest("bulletin"))
    return prices.withColumn("difference", (F.col("feed_price") - F.col("bulletin_price")).cast("decimal(11,2)"))


def price_index(prices: DataFrame) -> DataFrame:
    """A chained monthly index for each city, in which every product is compared with itself only.

    ``change`` is the geometric mean of the price ratios of all products priced in
    this month and in the city's month before it; 100 is the level of the first
    month.  A month without such products keeps the level.
    """
    used = prices.where("product_code is not null and city_name is not null and capture_date is not null and average_price > 0")
    monthly = used.groupBy(
        plain_name("city_name").alias("city"), F.trunc("capture_date", "month").alias("month"), "product_code"
    ).agg((F.sum("average_price").cast("double") / F.count("*")).alias("price"))
    product = Window.partitionBy("city", "product_code").orderBy("month")
    steps = monthly.select(
        "city", "month", F.lag("month").over(product).alias("since"), F.ln(F.col("price") / F.lag("price").over(product)).alias("growth")
    )
    # From here on a city has one row for each pair of months.
    by_start = steps.groupBy("city", "month", "since").agg(F.count("growth").alias("n"), F.sum("growth").alias("growth"))
    months = by_start.groupBy("city", "month").agg(F.max_by(F.struct("since", "n", "growth"), "since").alias("last"))
    city = Window.partitionBy("city").orderBy("month")
    months = months.withColumn("matched", F.col("last.since") == F.lag("month").over(city))
    growth = F.when(F.col("matched"), F.col("last.growth") / F.col("last.n"))
    return months.select(
        "city", "month", F.when(F.col("matched"), F.col("last.n")).otherwise(0).alias("n_products"), F.exp(growth).alias("change"),
        (100 * F.exp(F.sum(F.coalesce(growth, F.lit(0.0))).over(city))).alias("price_index"),
    )


def _middle_bands(counts: DataFrame, days: int, least_peers: int) -> DataFrame:
    """For each product and day: the bands that hold the three middle prices of the days around it.

    ``rank`` is the place of the first of the three, and ``below`` the number of
    prices in lower bands.  A day is one row with its counts by band, so a product
    has as many rows as its history has days.
    """
    by_band = counts.groupBy("product_code", "capture_date", "band").agg(F.sum("n").alias("n"))
    by_day = by_band.groupBy("product_code", "capture_date").agg(F.collect_list(F.struct("band", "n")).alias("bands"))
    around = Window.partitionBy("product_code").orderBy(F.unix_date("capture_date")).rangeBetween(-days, days)
    near = by_day.select(
        "product_code", "capture_date", F.array_sort(F.flatten(F.collect_list("bands").over(around))).alias("bands")
    ).withColumn("total", F.aggregate("bands", F.lit(0).cast("long"), lambda sum_, b: sum_ + b["n"]))
    near = near.where(F.col("total") > least_peers).withColumn("rank", F.floor((F.col("total") - 2) / 2))

    def count(state: Column, b: Column) -> Column:
        upto = state["upto"] + b["n"]
        holds = (upto > F.col("rank")) & (state["upto"] <= F.col("rank") + 2)
        known = F.array_contains(state["middle"], b["band"])
        return F.struct(
            upto.alias("upto"),
            F.when(holds & ~known, F.concat(state["middle"], F.array(b["band"]))).otherwise(state["middle"]).alias("middle"),
        )

    start = F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast("array<int>").alias("middle"))
    near = near.withColumn("middle", F.aggregate("bands", start, count)["middle"])
    lower = F.filter("bands", lambda b: b["band"] < F.col("middle")[0])
    below = F.aggregate(lower, F.lit(0).cast("long"), lambda sum_, b: sum_ + b["n"])
    return near.select("product_code", "capture_date", "total", "rank", "middle", below.alias("below"))


def find_suspicious_prices(prices: DataFrame, days: int = DAYS, least_peers: int = LEAST_PEERS, factor: int = FACTOR) -> DataFrame:
    """Prices over ``factor`` times, or under one ``factor``-th of, what the product cost around the same date.

    ``typical_price`` is the median of all other prices of the product, anywhere,
    at most ``days`` days away; there must be ``least_peers`` of them.  Rows with a
    NULL product, date or price are left out.

    The median without a row's own price is among the three middle prices of the
    whole period, so those are found once for each product and day.  Counts by
    band of prices tell in which bands they lie, and only prices in these bands are
    put in order; neither a frequent product nor a busy day gathers in one task.
    """
    used = prices.dropna(subset=["product_code", "capture_date", "average_price"])
    price, key = F.col("average_price").cast("double"), ["product_code", "capture_date"]
    band = F.floor(BANDS_PER_E * F.signum(price) * F.log1p(F.abs(price))).cast("int")
    counts = materialise(used.groupBy(*key, "average_price").agg(F.count("*").alias("n")).withColumn("band", band))
    middle = materialise(_middle_bands(counts, days, least_peers))

    wanted = middle.select("product_code", F.col("capture_date").alias("centre"), "rank", "below", F.explode("middle").alias("band"))
    wanted = wanted.withColumn("capture_date", F.explode(F.sequence(F.date_sub("centre", days), F.date_add("centre", days))))
    near = wanted.join(counts, [*key, "band"]).groupBy("product_code", "centre", "rank", "below", "average_price").agg(F.sum("n").alias("n"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("product_code", "centre").orderBy("average_price"))

    def placed(k: int) -> Column:
        at = F.col("rank") + k
        return F.max(F.when((F.col("upto") > at) & (F.col("upto") - F.col("n") <= at), F.col("average_price"))).alias(f"middle_{k}")

    medians = near.withColumn("upto", upto).groupBy("product_code", F.col("centre").alias("capture_date")).agg(*map(placed, range(3)))
    medians = medians.join(middle.select(*key, (F.col("total") - 1).alias("n_peers")), key)

    def peer(k: int) -> Column:
        """The k-th middle price once the row's own is taken out."""
        return F.when(F.col(f"middle_{k}") < F.col("average_price"), F.col(f"middle_{k}")).otherwise(F.col(f"middle_{k + 1}"))

    twice = peer(0) + F.when(F.col("n_peers") % 2 == 1, peer(0)).otherwise(peer(1))
    far = (2 * F.col("average_price") > factor * F.col("twice")) | (2 * factor * F.col("average_price") < F.col("twice"))
    return used.join(medians, key).withColumn("twice", twice).where(far).select(
        "id", "product_code", "product_name", "city_name", "capture_date", "average_price", "n_peers",
        (F.col("twice").cast("double") / 2).alias("typical_price"),
    )
