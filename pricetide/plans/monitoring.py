"""Jobs that tell whether the trend model can still be trusted: backtest and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.operators import bars as B
from pricetide.operators import indicators as I
from pricetide.operators import models as Md
from pricetide.operators.boosting import Fit, predict_next_period
from pricetide.operators.drift import feature_drift
from pricetide.plans.scoring import last_feature_rows
from pricetide.session import materialise
from pricetide.sources.tables import read_table

#: The history is cut into so many stretches of equally many hours; all but the first are predicted.
STRETCHES = 6


def walk_forward(bars: DataFrame, settings: dict = Md.DEFAULT_TREND_PARAMS, stretches: int = STRETCHES, seed: int = 42) -> DataFrame:
    """Accuracy and growth per stretch (``fold``) and symbol, predicted by a model of everything before.

    A feature row can be learnt from once its symbol's next bar is known, since
    that bar decides its label; so a row at the end of a stretch waits for the next
    one.  ``signal_growth`` is what a unit grows to if it is only invested in hours
    that the model predicts to rise, ``hold_growth`` if it always is.  Models of all
    stretches are grown together.
    """
    table = I.indicator_table(bars).where(F.col("_pos") >= I.WARMUP)
    # One row an hour: a few thousand a year, however many symbols there are.
    hours = table.select("open_time").distinct()
    number = F.row_number().over(Window.orderBy("open_time")) - 1
    periods = materialise(hours.withColumn("period", F.floor(stretches * number / F.count("*").over(Window.partitionBy())).cast("int")))
    rows = materialise(table.join(periods, "open_time"))
    following = rows.select("symbol", (F.col("_pos") - 1).alias("_pos"), F.col("close").alias("next_close"), F.col("period").alias("known"))
    gain = F.coalesce(F.try_divide("next_close", "close"), F.lit(1.0))
    labelled = materialise(
        rows.join(following, ["symbol", "_pos"], "left").select("symbol", *I.FEATURE_ORDER, "target", "period", "known", gain.alias("gain"))
    )
    counts = dict(labelled.where("known is not null").groupBy("known").count().collect())
    learnt = {k: sum(n for known, n in counts.items() if known < k) for k in range(1, stretches)}
    folds = [k for k, n in learnt.items() if n]
    if not folds:
        return labelled.sparkSession.createDataFrame([], _BACKTEST)
    predicted = predict_next_period(labelled, [Fit(settings, k) for k in folds], I.FEATURE_ORDER, ["symbol", "gain"], seed)
    of_fold = F.element_at(F.array(*[F.struct(F.lit(k).alias("fold"), F.lit(learnt[k]).cast("long").alias("n")) for k in folds]), F.col("model") + 1)
    return predicted.groupBy(of_fold.alias("fold"), "symbol").agg(
        F.count("*").alias("n_test"), F.avg((F.col("target") == F.col("prediction")).cast("int")).alias("accuracy"),
        F.product(F.when(F.col("prediction") == 1, F.col("gain")).otherwise(1.0)).alias("signal_growth"), F.product("gain").alias("hold_growth"),
    ).select("fold.fold", "symbol", F.col("fold.n").alias("n_train"), "n_test", "accuracy", "signal_growth", "hold_growth")


_BACKTEST = "fold int, symbol string, n_train long, n_test long, accuracy double, signal_growth double, hold_growth double"


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The trend model refitted on past bars only, against holding, for five later stretches of the downloaded bars."""
    return walk_forward(B.ingest_bars(read_table(spark, folder, "klines")))


def scoring_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how far the features of scored requests are from those of the training bars."""
    requests = read_table(spark, folder, "score_requests")
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")), "month")
    served = last_feature_rows(requests).join(requests.select("request_id", month.alias("month")), "request_id")
    training = I.trend_features(B.ingest_bars(read_table(spark, folder, "klines")), label=False)
    return feature_drift(served, training, I.FEATURE_ORDER, "month")
