"""Helpers shared by the text operators: nested input rows and text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nested(docs: DataFrame, **columns: Column) -> DataFrame:
    """The input row as one struct ``doc`` beside computed columns, so that no names clash."""
    return docs.select(F.struct("*").alias("doc"), *(c.alias(name) for name, c in columns.items()))


def unnested(df: DataFrame, *results: str) -> DataFrame:
    """Input columns and result columns side by side.

    An input column that bears a result's name is kept under ``<name>_input``.
    """
    fields = df.schema["doc"].dataType.fieldNames()
    kept = [F.col("doc")[f].alias(f"{f}_input" if f in results else f) for f in fields]
    return df.select(*kept, *results)


def map_texts(
    docs: DataFrame, schema: str, rows: Callable[[list[str | None]], Iterable[tuple]], key: str = "doc_id"
) -> DataFrame:
    """One result row per document: its key, then what ``rows`` returns for its text.

    ``rows`` receives the whole texts of a slice of documents and returns as many tuples.
    ``schema`` names the result columns; the key keeps its own type.
    """
    columns = docs.select(F.col(key), F.lit(None).cast(f"struct<{schema}>").alias("r")).select(key, "r.*").schema
    names = columns.fieldNames()[1:]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(columns)
        for part in slices(batches):
            found = list(zip(*rows(part.column(1).to_pylist()), strict=True)) or [()] * len(names)
            arrays = [pa.array(v, out.field(i + 1).type) for i, v in enumerate(found)]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(out.field(0).type), *arrays], schema=out)

    return docs.select(key, "text").mapInArrow(convert, columns)


def filter_texts(docs: DataFrame, keep: Callable[[list[str | None]], Iterable[bool]]) -> DataFrame:
    """The documents, with all their columns, whose text ``keep`` accepts."""
    at = docs.columns.index("text")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(list(keep(part.column(at).to_pylist())), pa.bool_()))

    return docs.mapInArrow(convert, docs.schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
