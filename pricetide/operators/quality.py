"""Data-quality rules for the lab-sample classifier, evaluated per lot in one aggregation.

Rules, in order: the lot is not empty; the required columns exist; none of
them is NULL or NaN; min(alcohol) > 10 and max(magnesium) < 200, both strict.
Each lot's aggregates are computed once (with partial aggregation) and the
rule rows are derived from that single row per lot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.scalars import is_missing, nan_to_null
from pricetide.operators.indicators import number_series

REQUIRED = ["alcohol", "malic_acid", "ash", "magnesium", "target"]
ALCOHOL_MIN = 10.0  # min(alcohol) must be strictly above
MAGNESIUM_MAX = 200.0  # max(magnesium) must be strictly below
RULES = ["not_empty", "required_columns", "no_nulls", "alcohol_min", "magnesium_max"]


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    numeric = dict(df.dtypes)[column] in ("double", "float")
    return is_missing(c) if numeric else c.isNull()


def _clean(c: str) -> Column:
    return nan_to_null(c)


def required_columns(spark: SparkSession, df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """One row per required column: whether the table has a column of exactly that name."""
    present = set(df.columns)
    return spark.createDataFrame([(c, c in present) for c in required], "column_name string, present boolean")


def null_counts(df: DataFrame, group: str = "lot_id", required: Sequence[str] = REQUIRED) -> DataFrame:
    """Per group and required column: rows where the value is NULL or NaN (0 when none)."""
    cols = [c for c in required if c in df.columns]
    per_lot = df.groupBy(group).agg(*[F.count_if(_missing(df, c)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols])
    return per_lot.select(group, F.inline(pairs))


def bounds(df: DataFrame, group: str = "lot_id") -> DataFrame:
    """Per group: min alcohol and max magnesium over real values, and whether each bound holds."""
    agg = df.groupBy(group).agg(
        F.min(_clean("alcohol")).alias("min_alcohol"), F.max(_clean("magnesium")).alias("max_magnesium")
    )
    return agg.select(
        group, "min_alcohol", "max_magnesium",
        F.coalesce(F.col("min_alcohol") > ALCOHOL_MIN, F.lit(False)).alias("alcohol_ok"),
        F.coalesce(F.col("max_magnesium") < MAGNESIUM_MAX, F.lit(False)).alias("magnesium_ok"),
    )


def gate(df: DataFrame, group: str = "lot_id", required: Sequence[str] = REQUIRED) -> DataFrame:
    """All five rules per group: observed value, pass flag and the first failing rule."""
    cols = [c for c in required if c in df.columns]
    nulls = sum((F.count_if(_missing(df, c)) for c in cols), F.lit(0))
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        nulls.cast("double").alias("nulls"),
        (F.min(_clean("alcohol")) if "alcohol" in cols else F.lit(None).cast("double")).alias("amin"),
        (F.max(_clean("magnesium")) if "magnesium" in cols else F.lit(None).cast("double")).alias("mmax"),
    )
    checks = [
        (F.col("n"), F.col("n") > 0),
        (F.lit(float(len(cols))), F.lit(len(cols) == len(required))),
        (F.col("nulls"), F.col("nulls") == 0),
        (F.col("amin"), F.coalesce(F.col("amin") > ALCOHOL_MIN, F.lit(False))),
        (F.col("mmax"), F.coalesce(F.col("mmax") < MAGNESIUM_MAX, F.lit(False))),
    ]
    rules = F.array(*[
        F.struct(F.lit(i + 1).alias("rule_no"), F.lit(name).alias("rule"),
                 observed.cast("double").alias("observed"), passed.alias("passed"))
        for i, (name, (observed, passed)) in enumerate(zip(RULES, checks))
    ])
    first_fail = F.array_min(F.transform(F.filter(rules, lambda r: ~r["passed"]), lambda r: r["rule_no"]))
    return agg.select(group, F.inline(rules), first_fail.alias("_first")).select(
        group, "rule_no", "rule", "observed", "passed",
        F.coalesce(F.col("rule_no") == F.col("_first"), F.lit(False)).alias("first_failure"),
    )


def gate_outcome(gate_rows: DataFrame, group: str = "lot_id") -> DataFrame:
    """Per group: the first failing rule, or NULL when the gate passes."""
    return gate_rows.groupBy(group).agg(
        F.min_by(F.when(~F.col("passed"), F.col("rule")), F.when(~F.col("passed"), F.col("rule_no"))).alias(
            "failed_rule"
        )
    )


def random_split(df: DataFrame, key: str = "sample_id", group: str = "lot_id", test_size: float = 0.3,
                 seed: int = 42, blocks: int = 64) -> DataFrame:
    """Seeded, unstratified split: per group exactly ceil(test_size * n) rows are test.

    Rows are ranked by a hash of (seed, key), so the split depends only on the
    seed and the key, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = number_series(df.withColumn("_h", F.struct(h.alias("h"), F.col(key).alias("k"))), [group], "_h",
                           F.pmod(h, F.lit(blocks)))
    n_test = F.ceil(F.lit(test_size) * F.col("_n"))
    return ranked.withColumn(
        "split", F.when(F.col("_pos") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_pos", "_n")
