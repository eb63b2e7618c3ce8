"""Add columns to documents in Arrow batches, so ids and further columns stay exactly as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that are worked on at once.
SLICE_BYTES = 4 << 20


def _slices(batch: pa.RecordBatch, texts: list[str]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of ``batch`` with about SLICE_BYTES of text each; a longer text is a part of its own."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= SLICE_BYTES:
            yield batch.slice(first, i + 1 - first), texts[first:i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield batch.slice(first), texts[first:]


def with_text_columns(docs: DataFrame, schema: str, work: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``docs`` without its text, and with the columns of ``schema`` that are worked out from it.

    ``work`` is called once a task and returns a function from texts to one array per new column. A
    null text counts as empty. Columns of ``docs`` whose names clash with new ones are replaced.
    """
    added = T._parse_datatype_string(schema)
    taken = {"text", *(name.lower() for name in added.names)}
    kept = [c for c in docs.columns if c.lower() not in taken]
    result = T.StructType([docs.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add = work()
        for batch in batches:
            *_, text = batch.columns
            texts = [value or "" for value in text.to_pylist()]
            for part, some in _slices(batch, texts):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *add(some)], names=result.names)

    return docs.select(*[docs[c] for c in kept], docs["text"]).mapInArrow(run, result)
