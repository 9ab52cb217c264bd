"""Lab-sample classifier jobs: quality gate per lot, seeded split, logistic regression, scoring.

The gate is one aggregation per lot.  Per-lot models are fitted together in
one grouped job (a task per lot); each is logged as a run in the
wine_classification experiment with its model saved under the run.  The
single model over all clean samples is an MLlib pipeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.scalars import is_missing
from pricetide.operators import grouped_fit as G
from pricetide.operators import models as Md
from pricetide.operators import quality as Q
from pricetide.operators import runs as R
from pricetide.session import materialise, shared_root, work_dir
from pricetide.sources import tables as Tb
from pricetide.sources.store import TableStore, path_exists

FEATURES = Tb.LAB_FEATURES
RUNS_TABLE = "runs"


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return Tb.read_table(spark, folder, "lab_samples")


def _given_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The samples with the columns that their file has, so that a missing one is seen."""
    given = spark.read.parquet(Tb.table_path(folder, "lab_samples")).columns
    samples = _samples(spark, folder)
    return samples.select(*[c for c in samples.columns if c in given])


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The five data-quality rules per lot, with observed values and the first failure."""
    return Q.gate(_given_samples(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the lab sample table has every column the classifier needs."""
    return Q.required_columns(spark, _given_samples(spark, folder))


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or NaN) values per lot and required column."""
    return Q.null_counts(_samples(spark, folder))


def check_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per lot: alcohol strictly above 10 and magnesium strictly below 200."""
    return Q.bounds(_samples(spark, folder))


def random_split(spark: SparkSession, folder: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of every lot, exact test counts."""
    return Q.random_split(_samples(spark, folder), test_size=test_size, seed=seed).select(
        "sample_id", "lot_id", "split"
    )


def complete_rows(df: DataFrame) -> DataFrame:
    cond = F.col("target").isNotNull()
    for c in FEATURES:
        cond = cond & ~is_missing(c)
    return df.where(cond)


def fit_logistic_classifier(spark: SparkSession, folder: str, c: float = 1.0, max_iter: int = 3000) -> DataFrame:
    """One multinomial logistic regression on all clean samples of passing lots; per-class results."""
    samples = _samples(spark, folder)
    passing = Q.gate_outcome(Q.gate(_given_samples(spark, folder))).where(F.col("failed_rule").isNull()).select("lot_id")
    train = complete_rows(samples.join(passing, "lot_id", "left_semi"))
    shared_root(spark)
    train = train.checkpoint()
    n = train.count()
    model = Md.logistic_estimator(FEATURES, n, c, max_iter).fit(train)
    path = Md.save_model(model, f"{work_dir(spark, 'lab-model')}/model")
    scored = Md.load_model(path).transform(train)
    return scored.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction").cast("int") == F.col("target")).cast("double")).alias("accuracy"),
    )


def train_validated_classifier_job(spark: SparkSession, input_folder: str, store_root: str, now: dt.datetime,
                                   test_size: float = 0.3, seed: int = 42, c: float = 1.0,
                                   max_iter: int = 3000) -> DataFrame:
    """Gate every lot; fit and evaluate a logistic regression per passing lot; log each run.

    All lots are fitted together, large ones in blocks (see
    :mod:`pricetide.operators.grouped_fit`); each model is written under a
    folder named by its run and each run is appended to the runs table, all
    from Spark without a per-lot loop on the driver.
    """
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    samples = _samples(spark, input_folder)
    split = Q.random_split(samples, test_size=test_size, seed=seed)
    missing_other = F.lit(False)
    for col in FEATURES:
        missing_other = missing_other | is_missing(col)
    per_lot = split.groupBy("lot_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if(missing_other).alias("_gaps"),
    )
    status = materialise(Q.gate_outcome(Q.gate(_given_samples(spark, input_folder))).join(per_lot, "lot_id", "left").select(
        "lot_id", "failed_rule", "n_train", "n_test",
        F.when(F.col("failed_rule").isNotNull(), F.lit("gate_failed"))
        .when((F.col("_gaps") > 0) | (F.col("n_train") == 0), F.lit("train_failed"))
        .otherwise(F.lit("trained")).alias("status"),
    ))
    trained = split.join(status.where(F.col("status") == "trained").select("lot_id"), "lot_id", "left_semi")
    models_root = f"{store_root}/models"
    # One salt per job keeps run ids unique across jobs and stable if a task is recomputed.
    run_id = F.md5(F.concat_ws("|", F.lit(R.new_run_id()), F.col("group_id").cast("string")))
    fitted = materialise(
        G.fit_groups(trained.withColumnRenamed("lot_id", "group_id"), "group_id", FEATURES, c=c, max_iter=max_iter)
        .withColumn("run_id", run_id)
    )
    fitted.write.mode("overwrite").partitionBy("run_id").parquet(models_root)
    stamp = F.lit(now).cast("timestamp")
    runs = fitted.select(
        "run_id",
        F.lit(R.WINE_EXPERIMENT).alias("experiment"),
        F.concat(F.lit("lot_"), F.col("group_id").cast("string")).alias("run_name"),
        F.lit(None).cast("string").alias("parent_run_id"),
        stamp.alias("start_time"), stamp.alias("end_time"), F.lit("FINISHED").alias("status"),
        F.create_map(
            F.lit("model_type"), F.lit("LogisticRegression"), F.lit("lot_id"), F.col("group_id").cast("string"),
            F.lit("C"), F.lit(str(c)), F.lit("max_iter"), F.lit(str(max_iter)),
        ).alias("params"),
        F.create_map(F.lit("accuracy"), F.col("accuracy")).alias("metrics"),
        F.create_map().cast("map<string,string>").alias("tags"),
        F.concat(F.lit(models_root + "/run_id="), F.col("run_id")).alias("model_path"),
    )
    store.append(RUNS_TABLE, runs)
    is_trained = F.col("status") == "trained"
    accuracies = fitted.select(F.col("group_id").alias("lot_id"), "accuracy")
    return status.join(accuracies, "lot_id", "left").select(
        "lot_id", "status", "failed_rule",
        F.when(is_trained, F.col("n_train")).cast("bigint").alias("n_train"),
        F.when(is_trained, F.col("n_test")).cast("bigint").alias("n_test"),
        F.when(is_trained, F.col("accuracy")).alias("accuracy"),
    )


def train_validated_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per lot: gate, then a logistic regression on a seeded 70/30 split with holdout accuracy."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return train_validated_classifier_job(spark, folder, work_dir(spark, "lab-training"), now)


def predict_lab_samples(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame:
    """Predicted class for every sample with the newest finished wine_classification model.

    The model is either a saved MLlib pipeline or a per-lot coefficient model
    written by the grouped training job; the chosen run's coefficients are
    small and become one column expression.
    """
    row = R.latest_finished_run(runs).first()
    if row is None or not row["model_path"]:
        raise LookupError("no finished wine_classification run with a saved model")
    path = row["model_path"]
    samples = _samples(spark, folder)
    complete = complete_rows(samples.withColumn("target", F.lit(0)))
    if path_exists(spark, f"{path}/metadata"):
        scored = Md.load_model(path).transform(complete).select(
            "sample_id", F.col("prediction").cast("int").alias("prediction")
        )
    else:
        model = spark.read.parquet(path).first()
        scored = complete.select(
            "sample_id",
            G.predicted_class(model["classes"], model["intercepts"], model["coefficients"], FEATURES).alias(
                "prediction"
            ),
        )
    return samples.select("sample_id", "lot_id").join(scored, "sample_id", "left")


# --- expected results as DuckDB SQL -------------------------------------------------------------

QUALITY_GATE_SQL = """
WITH agg AS (
  SELECT lot_id, count(*)::DOUBLE AS n,
    (count(*) FILTER (WHERE alcohol IS NULL OR isnan(alcohol)) + count(*) FILTER (WHERE malic_acid IS NULL OR isnan(malic_acid))
     + count(*) FILTER (WHERE ash IS NULL OR isnan(ash)) + count(*) FILTER (WHERE magnesium IS NULL OR isnan(magnesium))
     + count(*) FILTER (WHERE target IS NULL))::DOUBLE AS nulls,
    min(alcohol) FILTER (WHERE NOT isnan(alcohol)) AS amin,
    max(magnesium) FILTER (WHERE NOT isnan(magnesium)) AS mmax
  FROM lab_samples GROUP BY lot_id
),
rules AS (
  SELECT lot_id, 1 AS rule_no, 'not_empty' AS rule, n AS observed, n > 0 AS passed FROM agg
  UNION ALL SELECT lot_id, 2, 'required_columns', 5.0, true FROM agg
  UNION ALL SELECT lot_id, 3, 'no_nulls', nulls, nulls = 0 FROM agg
  UNION ALL SELECT lot_id, 4, 'alcohol_min', amin, coalesce(amin > 10, false) FROM agg
  UNION ALL SELECT lot_id, 5, 'magnesium_max', mmax, coalesce(mmax < 200, false) FROM agg
)
SELECT lot_id, rule_no, rule, observed, passed,
       coalesce(rule_no = min(CASE WHEN NOT passed THEN rule_no END) OVER (PARTITION BY lot_id), false) AS first_failure
FROM rules"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT c.column_name, c.column_name IN (SELECT column_name FROM (DESCRIBE lab_samples)) AS present
FROM (VALUES ('alcohol'), ('malic_acid'), ('ash'), ('magnesium'), ('target')) AS c(column_name)"""

CHECK_NULLS_SQL = """
SELECT lot_id, column_name, missing FROM (
  SELECT lot_id,
    count(*) FILTER (WHERE alcohol IS NULL OR isnan(alcohol)) AS alcohol,
    count(*) FILTER (WHERE malic_acid IS NULL OR isnan(malic_acid)) AS malic_acid,
    count(*) FILTER (WHERE ash IS NULL OR isnan(ash)) AS ash,
    count(*) FILTER (WHERE magnesium IS NULL OR isnan(magnesium)) AS magnesium,
    count(*) FILTER (WHERE target IS NULL) AS target
  FROM lab_samples GROUP BY lot_id
) UNPIVOT (missing FOR column_name IN (alcohol, malic_acid, ash, magnesium, target))"""

CHECK_BOUNDS_SQL = """
SELECT lot_id, min(alcohol) FILTER (WHERE NOT isnan(alcohol)) AS min_alcohol,
       max(magnesium) FILTER (WHERE NOT isnan(magnesium)) AS max_magnesium,
       coalesce(min(alcohol) FILTER (WHERE NOT isnan(alcohol)) > 10, false) AS alcohol_ok,
       coalesce(max(magnesium) FILTER (WHERE NOT isnan(magnesium)) < 200, false) AS magnesium_ok
FROM lab_samples GROUP BY lot_id"""
