"""A text quality classifier: a support vector machine over naive Bayes features.

A text is the set of its n-grams: of words, and of word shapes (letter case,
last sign, whether the word repeats the one before).  Each n-gram counts with the
logarithm of how much more often it occurs in good than in bad texts.  On these
features a linear model with hinge loss is fitted by dual coordinate descent, and
its margins are turned into probabilities on labelled texts that it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.words import find_words, list_column, mix, text_bytes, text_slices
from pricetide.session import materialise

#: Labelled texts that the model is fitted on at most, and the n-grams that they may have together.
SAMPLE_ROWS, SAMPLE_FEATURES = 12_000, 40_000_000
#: Of the sample, every fourth text only serves to turn margins into probabilities.
HELD_BACK = 4
ACCEPTED = 0.7
#: N-grams are hashed to so many features, for words and for shapes.
FEATURES = 1 << 17
WORD_NGRAMS, SHAPE_NGRAMS = (1, 2), (1, 2, 3, 4)
_COST, _EPOCHS = 1.0, 12


def _classes() -> np.ndarray:
    """Digits, capital and small letters and characters beyond ASCII as classes, every other byte as itself."""
    table = np.arange(256, dtype=np.uint64)
    for k, (first, last) in enumerate((("0", "9"), ("A", "Z"), ("a", "z"))):
        table[ord(first) : ord(last) + 1] = 256 + k
    table[128:] = 258
    return table


_CLASSES = _classes()


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every n-gram that occurs in a text, each once, in order; shapes follow after words."""
    words, (data, _) = find_words(texts, lower=True), text_bytes(texts)
    n = len(words.hashes)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    again = np.zeros(n, bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    shape = np.zeros(n, np.uint64)
    for place in (words.starts, np.minimum(words.starts + 1, words.ends - 1), words.ends - 1):
        shape = shape * np.uint64(512) + _CLASSES[data[place]]
    shapes = mix(shape * np.uint64(2) + again + np.uint64(1))
    keys = [np.zeros(0, np.int64)]
    for hashes, sizes, block in ((words.hashes, WORD_NGRAMS, 0), (shapes, SHAPE_NGRAMS, 1)):
        grams = type(words)(words.starts, words.ends, words.offsets, hashes)
        for size in sizes:
            at = grams.whole(size)
            if len(at):
                feature = mix(grams.windows(size)[at] + np.uint64(size)) % np.uint64(FEATURES)
                keys.append(doc[at] * (2 * FEATURES) + block * FEATURES + feature.astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys // (2 * FEATURES), keys % (2 * FEATURES)


def _scaled(doc: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Values that give the words and the shapes of each text the length 1."""
    group = 2 * doc + (feature >= FEATURES)
    return 1 / np.sqrt(np.bincount(group)[group]) if len(group) else np.zeros(0)


@dataclass
class QualityModel:
    """``weights`` hold both the log-count ratios and the fitted model; a margin m has the chance 1 / (1 + exp(-slope m - shift))."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, doc: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(doc, self.weights[feature] * _scaled(doc, feature), n) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for batch in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            margins = self.margins(*ngram_features(batch.column("text")), batch.num_rows)
            parts.append(1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30))))
        return np.concatenate(parts)


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, one text's dual variable at a time."""
    weights, bias = np.zeros(2 * FEATURES), 0.0
    duals = np.zeros(len(texts))
    lengths = np.array([values @ values + 1 for _, values in texts])
    random = np.random.default_rng(5)
    for _ in range(_EPOCHS):
        for i in random.permutation(len(texts)):
            features, values = texts[i]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / lengths[i], 0.0), _COST)
            step, duals[i] = (dual - duals[i]) * signs[i], dual
            if step:
                weights[features] += step * values
                bias += step
    return weights, bias


def _chances(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method."""
    inputs, beta = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(beta @ inputs, -30, 30)))
        slope = inputs @ (good - chance) - 0.01 * beta
        curve = (inputs * (chance * (1 - chance))) @ inputs.T + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def fit(features: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """A model from the features of labelled texts.  Without texts of both kinds, every score is the smoothed share of good ones."""
    held = np.arange(len(features)) % HELD_BACK == HELD_BACK - 1
    if not 0 < good[~held].sum() < (~held).sum():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(2 * FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    values = [_scaled(np.zeros(len(f), np.int64), f) for f in features]
    counts = [np.ones(2 * FEATURES), np.ones(2 * FEATURES)]
    for i in np.flatnonzero(~held):
        counts[good[i]][features[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    inputs = [(f, ratios[f] * v) for f, v in zip(features, values)]
    weights, bias = _descend([inputs[i] for i in np.flatnonzero(~held)], 2.0 * good[~held] - 1)
    margins = np.array([weights[f] @ v + bias for f, v in inputs])
    return QualityModel(weights * ratios, bias, *_chances(margins[held], good[held]))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        doc, feature = ngram_features(batch.column("text"))
        counts = np.bincount(doc, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("label"), list_column(feature.astype(np.int32), counts)], ["place", "label", "features"]
        )


def _fit_sample(table: pa.Table) -> pa.Table:
    table = table.sort_by([("place", "ascending"), ("label", "ascending")])
    lists = table.column("features").combine_chunks()
    features = np.split(lists.flatten().to_numpy(), np.cumsum(np.diff(lists.offsets.to_numpy()))[:-1])
    model = fit(features, table.column("label").to_numpy().astype(np.int64))
    return pa.table({"weights": [model.weights.astype(np.float32).tobytes()], "bias": [model.bias], "slope": [model.slope], "shift": [model.shift]})


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """A model fitted on at most ``sample_rows`` of the labels (id, quality 0 or 1), chosen by their ids' hashes.

    Of very long texts fewer are taken, so that all have ``SAMPLE_FEATURES`` n-grams
    at most and fit into one task.  Labels without an id or quality or without a document are passed over.
    """
    chosen = (
        labels.where(f"`{id_column}` IS NOT NULL AND quality IN (0, 1)")
        .select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("label"), F.xxhash64(id_column).alias("place"))
        .orderBy("place", "label").limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = materialise(
        texts.join(F.broadcast(chosen), "id").select("place", "label", "text")
        .mapInArrow(_sample_features, "place long, label int, features array<int>")
    )
    upto = F.sum(F.size("features")).over(Window.orderBy("place"))
    beyond = sample.select("place", upto.alias("upto")).where(F.col("upto") > SAMPLE_FEATURES).agg(F.min("place")).first()[0]
    fitted = (
        (sample if beyond is None else sample.where(F.col("place") < beyond))
        .groupBy().applyInArrow(_fit_sample, "weights binary, bias double, slope double, shift double").first()
    )
    if fitted is None:
        return fit([], np.zeros(0, np.int64))
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"], fitted["slope"], fitted["shift"])


def quality_scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to its scores, 0 to 1, higher for better texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's labels are kept from the fit, to measure it: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that hasn't seen the held-out labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    score = quality_scorer(spark, fit_quality_model(docs, labels))
    return (
        docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
    )
