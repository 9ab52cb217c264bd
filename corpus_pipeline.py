"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes the session, the documents
that the stage before it kept and the folder with the other tables, and returns
a DataFrame; all but the last return documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.decontamination import remove_benchmark_passages
from pricetide.llm.line_dedup import remove_repeated_lines
from pricetide.llm.near_dedup import near_duplicates
from pricetide.llm.packing import pack_documents
from pricetide.llm.quality import ACCEPTED, fit_quality_model, held_out, quality_scorer
from pricetide.session import work_dir


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame], removed: str) -> DataFrame:
    """The columns of ``docs`` after a change of texts, with lengths brought up to date; documents with nothing left go.

    The other columns have plain numbers as names meanwhile, so that none is taken for a result of the change.
    """
    numbers = {name: f"_{k}" for k, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    cut = F.col(removed) > 0
    found = change(docs.withColumnsRenamed(numbers)).where(~cut | (F.length(F.trim("text")) > 0))
    columns = {name: F.col(numbers.get(name, name)) for name in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(cut, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*[column.alias(name) for name, column in columns.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labels accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    score = quality_scorer(spark, fit_quality_model(docs, labels))
    return docs.where(score(F.col("text")) >= ACCEPTED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document has too."""
    return _changed(docs, remove_repeated_lines, "removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies; repeated rows count once."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _changed(docs, lambda texts: remove_benchmark_passages(texts, benchmark), "n_hit")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared work folder and read again."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/stage-{number}")
        docs = spark.read.parquet(f"{target}/stage-{number}")
    return docs
