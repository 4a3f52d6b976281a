"""Helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are handled in runs of about this many bytes, so that working arrays stay in the CPU's cache.
RUN_BYTES = 1 << 20


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, bytes)`` for runs of whole texts in UTF-8.

    ``offsets`` has one entry more than the run has texts and starts at 0. A
    null counts as an empty text. A text longer than ``run_bytes`` is a run of
    its own.
    """
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, so that what is made from one stays small too."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose rows take ``lengths`` values each, in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def add_columns(docs: DataFrame, text: str, fields: str, make: Callable[[pa.Array], list[pa.Array]],
                keep_text: bool = True) -> DataFrame:
    """Add the columns ``fields`` (as DDL) that ``make`` computes from the texts of a batch.

    Other columns stay as they are; an input column that has the name of a new
    one is replaced. Without ``keep_text`` the texts don't travel back.
    """
    added = StructType.fromDDL(fields)
    docs = docs.drop(*[name for name in added.names if name != text])
    kept = [c for c in docs.columns if keep_text or c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column(c) for c in kept] + make(batch.column(text))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *added.names])

    return docs.mapInArrow(run, StructType([*docs.select(kept).schema.fields, *added.fields]))
