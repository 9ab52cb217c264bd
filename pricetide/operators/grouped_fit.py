"""Many classifiers at once: one multinomial logistic regression per group, fitted together.

Rows are laid out in blocks of bounded size, so a large group is spread over
many tasks and thousands of small ones share a task.  In each round every block
gives the gradient and Hessian of its own rows; these are summed per group, and
all groups take their next Newton step.  The objective is MLlib's (and the
usual library default): mean log loss plus an L2 penalty 1/(2 C n) on the
weights, intercepts unpenalised and centred, features unscaled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import materialise

BLOCK_ROWS = 4096
#: Groups whose sums a task holds before it passes them on.
_HELD_GROUPS = 1000
#: A Newton step that promises less than this gain in the objective is the last one.
_LEAST_GAIN = 1e-12

_STATE = (
    "group_id bigint, n_train bigint, n_test bigint, classes array<int>, "
    "weights array<double>, loss double, step array<double>, gain double, scale double, done boolean"
)

# Tasks run in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _with_ones(x: np.ndarray, n_rows: int) -> np.ndarray:
    return np.hstack([np.reshape(x, (n_rows, -1)), np.ones((n_rows, 1))])


def loss_terms(x: np.ndarray, y: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log loss, gradient and Hessian summed over the rows, one after the other in a flat array."""
    x = _with_ones(x, len(y))
    z = x @ weights.reshape(len(classes), -1).T
    z = z - z.max(axis=1, keepdims=True)
    log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
    p, is_class = np.exp(log_p), y[:, None] == classes[None, :]
    weighted = (p[:, :, None] * x[:, None, :]).reshape(len(y), -1)
    hessian = -(weighted.T @ weighted)
    width = x.shape[1]
    for k in range(len(classes)):
        own = slice(k * width, (k + 1) * width)
        hessian[own, own] += weighted[:, own].T @ x
    return np.concatenate([[-log_p[is_class].sum()], ((p - is_class).T @ x).ravel(), hessian.ravel()])


def _summed_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The loss terms of each group's blocks in this task, already summed."""
    sums: dict[int, np.ndarray] = {}

    def held() -> pd.DataFrame:
        return pd.DataFrame({"group_id": list(sums), "terms": list(sums.values())})

    for batch in batches:
        for row in batch.itertuples():
            terms = loss_terms(row.x, row.y, row.classes, row.weights - row.scale * row.step)
            sums[row.group_id] = sums[row.group_id] + terms if row.group_id in sums else terms
            if len(sums) >= _HELD_GROUPS:
                yield held()
                sums.clear()
    # Without rows, pandas would take the empty list of terms for numbers.
    if sums:
        yield held()


def next_step(state: pd.Series, terms: np.ndarray, c: float) -> dict:
    """Judge the point a group tried, then shorten the step or take the next one from there."""
    n, n_classes = state["n_train"], len(state["classes"])
    tried = (state["weights"] - state["scale"] * state["step"]).reshape(n_classes, -1)
    penalty = np.full_like(tried, 1.0 / (c * n))
    penalty[:, -1] = 0.0
    loss = terms[0] / n + 0.5 * (penalty * tried**2).sum()
    if loss > state["loss"] - 1e-4 * state["scale"] * state["gain"] + _LEAST_GAIN:
        return {"scale": state["scale"] / 2}
    gradient = terms[1 : 1 + tried.size] / n + (penalty * tried).ravel()
    hessian = terms[1 + tried.size :].reshape(tried.size, -1) / n + np.diag(penalty.ravel())
    step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    gain = float(gradient @ step)
    done = gain < _LEAST_GAIN
    if done:
        tried = tried - step.reshape(tried.shape)
    tried[:, -1] -= tried[:, -1].mean()
    return {"weights": tried.ravel(), "loss": loss, "step": step, "gain": gain, "scale": 1.0, "done": done}


def _advance(states: pd.DataFrame, terms: pd.DataFrame, c: float) -> pd.DataFrame:
    """One group's state after a round; a finished group has no terms and stays."""
    if len(terms):
        state = states.iloc[0]
        states = pd.DataFrame([{**state, **next_step(state, np.sum(list(terms["terms"]), axis=0), c)}])
    return states


def _right_answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        right = [
            int((row.classes[np.argmax(_with_ones(row.x, len(row.y)) @ row.weights.reshape(len(row.classes), -1).T, axis=1)]
                 == row.y).sum())
            for row in batch.itertuples()
        ]
        yield pd.DataFrame({"group_id": batch["group_id"], "right": right})


def _blocks(rows: DataFrame, sizes: DataFrame, features: Sequence[str], label: str, split: str) -> DataFrame:
    """(group_id, split, block, x, y): about ``BLOCK_ROWS`` rows of a group in each row."""
    n = F.when(F.col(split) == "train", F.col("n_train")).otherwise(F.col("n_test"))
    row = F.struct(F.col(label).cast("int").alias("y"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    block = F.pmod(F.xxhash64(*rows.columns), F.ceil(n / BLOCK_ROWS))
    placed = rows.join(sizes, "group_id").select("group_id", F.col(split).alias("split"), block.alias("block"), row.alias("row"))
    return placed.groupBy("group_id", "split", "block").agg(F.collect_list("row").alias("rows")).select(
        "group_id", "split", "block", F.flatten("rows.x").alias("x"), F.col("rows.y").alias("y")
    )


def _at_blocks(states: DataFrame, blocks: DataFrame, split: str) -> DataFrame:
    """Each block of a split with its group's state; the join spreads a large group by block."""
    last = F.ceil(F.col(f"n_{split}") / BLOCK_ROWS) - 1
    spread = states.where(last >= 0).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    return blocks.where(F.col("split") == split).join(spread, ["group_id", "block"])


def fit_groups(rows: DataFrame, group: str, features: Sequence[str], label: str = "target",
               split: str = "split", c: float = 1.0, max_iter: int = 3000) -> DataFrame:
    """One model per group from its train rows, scored on its test rows.

    Returns (group_id, n_train, n_test, accuracy, classes, intercepts,
    coefficients).  Every group needs a train row; without test rows the
    accuracy is NaN.  Features and labels must not be missing.
    """
    rows = rows.withColumn("group_id", F.col(group).cast("bigint"))
    in_train = F.col(split) == "train"
    sizes = materialise(rows.groupBy("group_id").agg(
        F.count_if(in_train).alias("n_train"), F.count_if(~in_train).alias("n_test"),
        F.array_sort(F.collect_set(F.when(in_train, F.col(label).cast("int")))).alias("classes"),
    ))
    blocks = materialise(_blocks(rows, sizes.drop("classes"), features, label, split))
    zeros = F.array_repeat(F.lit(0.0), F.size("classes") * (len(features) + 1))
    states = sizes.select(
        "*", zeros.alias("weights"), F.lit(float("inf")).alias("loss"), zeros.alias("step"),
        F.lit(0.0).alias("gain"), F.lit(1.0).alias("scale"), F.lit(False).alias("done"),
    )
    for _ in range(max_iter):
        open_ = states.where("NOT done")
        if open_.isEmpty():
            break
        terms = _at_blocks(open_, blocks, "train").select("group_id", "x", "y", "classes", "weights", "scale", "step").mapInPandas(
            _summed_terms, "group_id bigint, terms array<double>"
        )
        states = materialise(
            states.groupBy("group_id").cogroup(terms.groupBy("group_id"))
            .applyInPandas(lambda s, t: _advance(s, t, c), _STATE)
        )
    right = _at_blocks(states, blocks, "test").select("group_id", "x", "y", "classes", "weights").mapInPandas(
        _right_answers, "group_id bigint, right bigint"
    ).groupBy("group_id").agg(F.sum("right").alias("right"))
    width = len(features) + 1
    per_class = F.transform(F.sequence(F.lit(0), F.size("classes") - 1), lambda k: F.slice("weights", k * width + 1, width))
    return states.join(right, "group_id", "left").select(
        "group_id", "n_train", "n_test",
        F.coalesce(F.try_divide("right", "n_test"), F.lit(float("nan"))).alias("accuracy"), "classes",
        F.transform(per_class, lambda w: F.get(w, F.lit(width - 1))).alias("intercepts"),
        F.transform(per_class, lambda w: F.slice(w, 1, width - 1)).alias("coefficients"),
    )


def predicted_class(classes: list[int], intercepts: list[float], weights: list[list[float]],
                    features: Sequence[str]) -> Column:
    """Spark expression of the class with the largest score (first on ties), from a collected model."""
    scores = [
        sum((F.col(f) * float(wj) for f, wj in zip(features, row)), F.lit(float(b)))
        for b, row in zip(intercepts, weights)
    ]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    out = F.lit(None).cast("int")
    for cls, s in reversed(list(zip(classes, scores))):
        out = F.when(s == best, F.lit(int(cls))).otherwise(out)
    return out
