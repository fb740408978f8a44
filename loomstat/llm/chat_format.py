"""Turn conversations into training examples, one per assistant reply.

Each assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trained on.  So every reply is learned exactly
once, from the context it was given in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

#: A turn is written as OPEN, role, MIDDLE, text, CLOSE.  Escaped texts hold no "<", so none of these can occur in them.
OPEN, MIDDLE, CLOSE = "<turn ", ">\n", "</turn>\n"


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def unescape(text: str) -> str:
    return text.replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted text was made of."""
    turns = (turn[len(OPEN) :].split(MIDDLE, 1) for turn in formatted.split(CLOSE)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(turns: DataFrame, max_chars_per_batch: int = 1 << 24) -> DataFrame:
    """Training examples of the conversations in `turns` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), formatted, and loss_start and loss_end:
    the code points of `formatted` to train on, the reply without its markers.
    Turns after the last reply, and conversations without a reply, end in one
    example with nothing to train on, so that no turn is lost.

    Null roles and texts count as empty.  Rows with equal turn numbers are taken
    in the order of role and text, null turns first; repeated rows are turns of
    their own.  A conversation is read as a stream: memory holds its text and a
    batch of examples, which together exceed `max_chars_per_batch` by one example at most.
    The examples of one conversation are adjacent and in order within a partition.
    """
    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    names = ["conv_id", "example", "formatted", "loss_start", "loss_end"]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, pieces, size, number, open_turns = None, [], 0, 0, False
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv_id != conv or not pieces:
                    if open_turns:
                        yield conv, number, "".join(pieces), 0, 0
                    conv, pieces, size, number = conv_id, [], 0, 0
                head, body = f"{OPEN}{escape(role)}{MIDDLE}", escape(text)
                pieces = ["".join(pieces), head, body, CLOSE] if len(pieces) > 256 else [*pieces, head, body, CLOSE]
                start = size + len(head)
                size = start + len(body) + len(CLOSE)
                open_turns = role != "assistant"
                if not open_turns:
                    yield conv, number, "".join(pieces), start, start + len(body)
                    number += 1
        if open_turns:
            yield conv, number, "".join(pieces), 0, 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows, chars = [], 0
        for row in examples(batches):
            rows.append(row)
            chars += len(row[2])
            if chars >= max_chars_per_batch:
                yield packed(rows)
                rows, chars = [], 0
        if rows:
            yield packed(rows)

    return ordered.mapInArrow(run, "conv_id long, example long, formatted string, loss_start long, loss_end long")


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation, computed from nothing but its formatted examples.

    n_turns and turns_sha256 (role and text of each turn, each followed by a line
    feed) come from the last example, which holds all turns; loss_chars and
    loss_sha256 from the text that the examples train on, in order;
    formatted_chars is the length of all examples.  `examples` must come straight
    from `format_conversations`, whose order within partitions this relies on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        conv, last, trained, loss_chars, chars = None, None, None, 0, 0

        def summary() -> pa.RecordBatch:
            turns = read_turns(last)
            digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
            row = (conv, len(turns), digest, loss_chars, trained.hexdigest(), chars)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for conv_id, number, formatted, start, end in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if number == 0:
                    if last is not None:
                        yield summary()
                    conv, trained, loss_chars, chars = conv_id, hashlib.sha256(), 0, 0
                text = unescape(formatted[start:end])
                trained.update(text.encode())
                last, loss_chars, chars = formatted, loss_chars + len(text), chars + len(formatted)
        if last is not None:
            yield summary()

    return examples.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
