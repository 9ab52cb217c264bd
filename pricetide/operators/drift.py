"""How far the distribution of features in use is from that of the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import materialise

#: Values of a feature are compared in so many ranges, each in a task of its own.
RANGES = 256


def _long(rows: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    named = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return rows.select(*keep, F.inline(F.array(*named))).where("value is not null")


def _before(count: str, within: Sequence[str]) -> Column:
    """Running sum of a count over the ranges before this one."""
    order = Window.partitionBy(*within).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(order), F.lit(0))


def feature_drift(served: DataFrame, training: DataFrame, features: Sequence[str], group: str) -> DataFrame:
    """(group, feature, n_served, served_mean, training_mean, ks), the last the largest gap between the two distributions.

    The gap (Kolmogorov and Smirnov's) is exact: the largest difference, over all
    x, of the shares of values at or below x.  It is reached at a served value or
    just below one, so only there is it taken.  Equal values are counted first,
    and running counts are summed over ranges of values, so that neither a
    frequent value nor a feature gathers in one task.  NULL values and groups are
    left out; without training rows mean and gap are NULL.
    """
    features = list(features)
    served, training = materialise(served.select(group, *features).dropna(subset=[group])), materialise(training.select(*features))
    bounds = [sorted(set(b)) for b in training.approxQuantile(features, [k / RANGES for k in range(1, RANGES)], 0.001)]
    known = F.create_map(*[x for f, b in zip(features, bounds) for x in (F.lit(f), F.array(*map(F.lit, b)).cast("array<double>"))])

    given = _long(training, features).groupBy("feature", "value").agg(F.count("*").alias("n_training"))
    asked = _long(served, features, group).groupBy("feature", "value", group).agg(F.count("*").alias("n"))
    # One row for each value: how often training has it, and how often each group.
    values = materialise(
        asked.groupBy("feature", "value").agg(F.collect_list(F.struct(group, "n")).alias("groups"))
        .join(given, ["feature", "value"], "full").withColumn("n_training", F.coalesce("n_training", F.lit(0)))
        .withColumn("range", F.size(F.filter(known[F.col("feature")], lambda b: b < F.col("value"))))
    )
    in_range = Window.partitionBy("feature", "range").orderBy("value")
    starts = values.groupBy("feature", "range").agg(F.sum("n_training").alias("sum"))
    ranked = (
        values.withColumn("upto", F.sum("n_training").over(in_range)).where("groups is not null")
        .join(starts.select("feature", "range", _before("sum", ["feature"]).alias("start")), ["feature", "range"])
        .select("feature", "range", "value", (F.col("start") + F.col("upto")).alias("training_upto"), "n_training", F.inline("groups"))
    )
    group_starts = ranked.groupBy(group, "feature", "range").agg(F.sum("n").alias("sum"))
    in_group = Window.partitionBy(group, "feature", "range").orderBy("value")
    counted = ranked.withColumn("upto", F.sum("n").over(in_group)).join(
        group_starts.select(group, "feature", "range", _before("sum", [group, "feature"]).alias("start")), [group, "feature", "range"]
    ).withColumn("served_upto", F.col("start") + F.col("upto"))

    means = _long(served, features, group).groupBy(group, "feature").agg(F.count("*").alias("n_served"), F.avg("value").alias("served_mean"))
    totals = _long(training, features).groupBy("feature").agg(F.count("*").alias("total"), F.avg("value").alias("training_mean"))
    shares = counted.join(means.join(totals, "feature", "left"), [group, "feature"])
    at = F.col("served_upto") / F.col("n_served") - F.col("training_upto") / F.col("total")
    below = (F.col("served_upto") - F.col("n")) / F.col("n_served") - (F.col("training_upto") - F.col("n_training")) / F.col("total")
    return shares.groupBy(group, "feature", "n_served", "served_mean", "training_mean").agg(
        F.max(F.greatest(F.abs(at), F.abs(below))).alias("ks")
    )
