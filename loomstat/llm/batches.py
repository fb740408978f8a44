"""Run a text function over a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def map_texts(
    docs: DataFrame, start: Callable[[], Callable[[list[str]], list[tuple]]], fields: dict[str, str],
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of `docs`: its id and the `fields` (name to type) computed from its text.

    ``start()`` runs once per task and returns a function from a list of texts
    to a list of tuples.  A null text is passed on as the empty text.
    """
    types = [ARROW[t] for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = compute([t or "" for t in batch.column(1).to_pylist()])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *fields])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"`{n}` {t}" for n, t in fields.items())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], list[bool]]], text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all columns, whose text passes the test that ``start()`` returns."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for batch in batches:
            yield batch.filter(pa.array(test([t or "" for t in batch.column(place).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def rewrite_texts(docs: DataFrame, rewrite: Callable[[str], str], text_col: str = "text") -> DataFrame:
    """`docs` with every text replaced by ``rewrite(text)``; null texts stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else rewrite(t) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
