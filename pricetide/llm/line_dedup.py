"""Removal of repeated runs of lines, found by winnowing line hashes.

A run is long enough to count with three lines, or with fewer if they hold
fifty words.  From each shortest such run the line with the smallest hash is
selected as fingerprint.  Equal runs select equal fingerprints, so a repeated
run is always among the places where a repeated fingerprint is extended, up and
down, to the runs it was selected from.  The shortest runs are taken from each
line on and up to each line: together they cover every line of a longer run,
down to short ones at its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.words import find_words, free_name, mix, text_bytes, text_slices
from pricetide.session import materialise

RUN_LINES = 3
RUN_WORDS = 50
_NOT_LINE_END = np.arange(256) != ord("\n")


def _shortest(doc: np.ndarray, n_words: np.ndarray, run_lines: int, run_words: int) -> np.ndarray:
    """Lines in the shortest run that counts from each line on; 0 if the text ends before."""
    size, total, open_ = np.ones(len(doc), np.int64), n_words.copy(), np.arange(len(doc))
    for k in range(1, run_lines):
        open_ = open_[(total[open_] < run_words) & (open_ + k < len(doc))]
        open_ = open_[doc[open_ + k] == doc[open_]]
        total[open_] += n_words[open_ + k]
        size[open_] = k + 1
    return np.where((total >= run_words) | (size == run_lines), size, 0)


def _runs(batches: Iterator[pa.RecordBatch], run_lines: int, run_words: int) -> Iterator[pa.RecordBatch]:
    """The shortest runs that count from each line on and up to each line, with fingerprints; blank lines are passed over."""
    for batch in text_slices(batches):
        texts = batch.column("text")
        data, offsets = text_bytes(texts)
        lines, words = find_words(texts, _NOT_LINE_END), find_words(texts)
        before = np.searchsorted(words.starts, np.append(lines.starts, len(data)))
        n_words = np.searchsorted(words.starts, lines.ends) - before[:-1]
        ends = np.flatnonzero(data == ord("\n"))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(lines.offsets))
        number = np.searchsorted(ends, lines.starts) - np.searchsorted(ends, offsets[doc])
        full = n_words > 0
        doc, number, n_words, hashes = doc[full], number[full], n_words[full], lines.hashes[full]
        on, up = _shortest(doc, n_words, run_lines, run_words), _shortest(doc[::-1], n_words[::-1], run_lines, run_words)[::-1]
        first, last = np.flatnonzero(on), np.flatnonzero(up)
        starts, sizes = np.concatenate([first, last - up[last] + 1]), np.concatenate([on[first], up[last]])
        starts, sizes = np.divmod(np.unique(starts * (run_lines + 1) + sizes), run_lines + 1)
        run, least = hashes[starts], hashes[starts]
        for k in range(1, run_lines):
            longer = np.flatnonzero(sizes > k)
            added = hashes[starts[longer] + k]
            run[longer] = mix(run[longer]) + added
            least[longer] = np.minimum(least[longer], added)
        rows = pa.array(doc[starts])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(rows), batch.column("doc_id").take(rows), pa.array(number[starts]),
             pa.array(number[starts + sizes - 1]), pa.array(least.view(np.int64)), pa.array(mix(run).view(np.int64))],
            ["row", "doc_id", "line", "last", "fingerprint", "run"],
        )


def remove_repeated_lines(
    docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with all columns, repeated runs of lines cut from the text, and ``removed_lines`` (how many).

    A line goes if it belongs to a run that also starts earlier: in a document
    of smaller id (rows with equal ids in the order of their texts' hashes,
    null ids last), or further up in its own.  Short lines that stand alone
    among others stay, however common.  A text without repeated lines is
    unchanged, null stays null, and a text with nothing left is empty.  Fully
    repeated rows all keep the lines that one of them keeps.  The result column
    gets an underscore if the name is taken.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("doc_id"), F.col(text_column).alias("text"),
    )
    runs = materialise(
        rows.select("row", "doc_id", "text").mapInArrow(
            lambda b: _runs(b, run_lines, run_words),
            "row long, doc_id long, line long, last long, fingerprint long, run long",
        )
    )
    places = F.struct("doc_id", "row", "line")
    repeated = (
        runs.groupBy("fingerprint").agg(F.min(places).alias("first"), F.max(places).alias("latest"))
        .where("first != latest").select("fingerprint")
    )
    matched = runs.join(repeated, "fingerprint")
    first = matched.groupBy("run").agg(F.min(places).alias("first"), F.max(places).alias("latest")).where("first != latest")
    later = matched.join(first, "run").where(places > F.col("first"))
    cuts = later.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("line", "last")))).alias("cut"))
    # Kept numbers come from one hashed difference, so a long text with many cut lines costs no more than its length.
    lines = F.split("text", "\n", -1)
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform("cut", lambda i: i.cast("int")))
    left = F.get(F.transform(
        F.array(F.struct(lines.alias("lines"), numbers.alias("kept"))),
        lambda text: F.array_join(F.transform(text["kept"], lambda i: F.get(text["lines"], i)), "\n"),
    ), F.lit(0))
    return (
        rows.join(cuts, "row", "left")
        .select(
            F.col("doc").withField(text_column, F.when(F.col("cut").isNull(), F.col("text")).otherwise(left)).alias("doc"),
            F.coalesce(F.size("cut"), F.lit(0)).alias("removed"),
        )
        .select("doc.*", F.col("removed").alias(free_name(docs, "removed_lines")))
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has too."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "removed_lines")
