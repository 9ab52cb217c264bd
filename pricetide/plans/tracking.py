"""Experiment-tracking jobs over the runs table: pick the serving run, the best trials, log a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import runs as R
from pricetide.session import work_dir
from pricetide.sources import tables as Tb
from pricetide.sources.store import TableStore

RUNS_TABLE = "runs"


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return Tb.read_table(spark, folder, "runs")


def latest_tagged_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run whose model scoring uses: newest production candidate of the trend experiment."""
    return R.latest_tagged_run(_runs(spark, folder))


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Per tuning study: the trial with the highest holdout accuracy and its hyperparameters."""
    return R.best_trials(_runs(spark, folder))


def log_training_run_job(spark: SparkSession, input_folder: str, store_root: str, experiment: str,
                         run_name: str, params: dict | None = None, metrics: dict | None = None,
                         tags: dict | None = None, parent_run_id: str | None = None,
                         model_path_root: str | None = None) -> DataFrame:
    """Append one FINISHED run (fresh 32-hex run_id) to the runs table; returns the table after.

    When ``model_path_root`` is given, the model location is a folder named by the run.
    """
    store = TableStore(spark, store_root, seed=input_folder, schemas=Tb.SCHEMAS)
    run_id = R.new_run_id()
    path = f"{model_path_root.rstrip('/')}/{run_id}/model" if model_path_root else None
    run = R.run_row(spark, experiment, run_name, params, metrics, tags, parent_run_id, path, run_id)
    return spark.read.schema(Tb.RUNS).parquet(store.append(RUNS_TABLE, run))


def log_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Record the selection of the latest study's best trial as a run; the runs table after.

    The new run carries the winning trial's parameters, its accuracy as a
    metric and the study as its parent.
    """
    runs = _runs(spark, folder)
    best = R.best_trials(runs).join(
        R.latest_study(runs).withColumnRenamed("run_id", "study_run_id"), "study_run_id"
    ).first()
    params = dict(best["params"]) if best else {}
    metrics = {"accuracy": best["accuracy"]} if best and best["accuracy"] is not None else {}
    tags = {"selected_trial": best["trial"]} if best else {}
    root = work_dir(spark, "tracking")
    return log_training_run_job(
        spark, folder, root, R.TREND_EXPERIMENT, "best_trial_selection", params, metrics, tags,
        parent_run_id=best["study_run_id"] if best else None, model_path_root=f"{root}/models",
    )


LATEST_TAGGED_RUN_SQL = """
SELECT run_id, start_time, model_path FROM runs
WHERE experiment = 'bitcoin_trading_optimization' AND tags['model_type'] = 'production_candidate'
ORDER BY start_time DESC, run_id LIMIT 1"""

BEST_TRIAL_SQL = """
SELECT study_run_id, run_id, trial, accuracy, params FROM (
  SELECT parent_run_id AS study_run_id, run_id, TRY_CAST(tags['trial'] AS INT) AS trial,
         metrics['accuracy'] AS accuracy, params,
         row_number() OVER (PARTITION BY parent_run_id
                            ORDER BY metrics['accuracy'] DESC, TRY_CAST(tags['trial'] AS INT) NULLS LAST, run_id) AS rk
  FROM runs WHERE parent_run_id IS NOT NULL AND map_contains(metrics, 'accuracy')
) WHERE rk = 1"""
