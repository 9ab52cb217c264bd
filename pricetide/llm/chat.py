"""Conversations as training text, with marks on what a model is to generate.

Turns are written by a template (see ``templates``).  Its control strings may
occur in what people wrote; they are escaped there, so that the text can be
read back and no message can pretend to be another turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.templates import compile_template

TURN, ROLE_END, TURN_END = CONTROL_STRINGS = ("### ", ":\n", "</turn>\n")
TEMPLATE = (
    "{% for message in messages %}### {{ message.role | escape }}:\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
#: A longer conversation goes on in a further row.
PART_CHARS = 1_000_000

_ESCAPES = {"\\": "\\\\"} | {control: f"\\{k}" for k, control in enumerate(CONTROL_STRINGS)}
_CONTROLS = re.compile("|".join(map(re.escape, _ESCAPES)))
_PLAIN = {escaped: plain for plain, escaped in _ESCAPES.items()}
_ESCAPED = re.compile(r"\\.")


def escape(text: str) -> str:
    """The text with backslashes and control strings replaced by a backslash and one more character."""
    return _CONTROLS.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[0]], text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _formatted(batches: Iterator[pa.RecordBatch], template: str) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, {"escape": escape})

    def part(conv_id: int | None, number: int, texts: list[str], spans: list[tuple[int, int]]) -> pa.RecordBatch:
        marks = pa.array([[{"start": a, "end": b} for a, b in spans]], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays(
            [pa.array([conv_id], pa.int64()), pa.array([number], pa.int64()), pa.array(["".join(texts)]), marks],
            ["conv_id", "part", "text", "generated"],
        )

    for conv_id, messages in groupby(_rows(batches), key=lambda row: row["conv_id"]):
        number, at, texts, spans = 0, 0, [], []
        for text, generated in render(messages):
            if at + len(text) > PART_CHARS and at:
                yield part(conv_id, number, texts, spans)
                number, at, texts, spans = number + 1, 0, [], []
            if generated:
                spans.append((at, at + len(text)))
            texts.append(text)
            at += len(text)
        yield part(conv_id, number, texts, spans)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, part, text, generated) from rows of conv_id, turn, role and text.

    ``generated`` are the spans, in characters of ``text``, that stand in the
    template's generation blocks.  Turns come in order, turns of equal number by
    role and text; a null role or text is empty, and rows without a conversation
    id are one conversation.  Messages are read one by one and a very long
    conversation is written in several parts, so no task holds it whole.
    """
    empty = F.lit("")
    return (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
        )
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            lambda b: _formatted(b, template),
            "conv_id long, part long, text string, generated array<struct<start:long,end:long>>",
        )
    )


def _turns_read(parts: Iterator[dict]) -> dict:
    """Counts and digests of the turns and the generated texts of one conversation."""
    turns, loss, rest = sha256(), sha256(), ""
    found = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        found["formatted_chars"] += len(part["text"])
        for span in part["generated"]:
            generated = unescape(part["text"][span["start"] : span["end"]])
            loss.update(generated.encode())
            found["loss_chars"] += len(generated)
        *whole, rest = (rest + part["text"]).split(TURN_END)
        for turn in whole:
            role, _, text = turn.removeprefix(TURN).partition(ROLE_END)
            turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            found["n_turns"] += 1
    return found | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}


def read_back(formatted: DataFrame) -> DataFrame:
    """What the texts of ``format_conversations`` hold, read from them alone.

    For every conversation the number of turns, a digest of role and text of
    each, and number of characters and digest of all generated text.  The parts
    of a conversation have to follow each other, as they are written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id} | _turns_read(parts)], schema)

    names = ("conv_id", "n_turns", "loss_chars", "formatted_chars")
    schema = pa.schema([(n, pa.int64()) for n in names] + [("turns_sha256", pa.string()), ("loss_sha256", pa.string())])
    return formatted.mapInArrow(read, ", ".join(f"{n} long" for n in names) + ", turns_sha256 string, loss_sha256 string")
