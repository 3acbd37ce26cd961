"""Texts in Arrow batches, in slices small enough for numpy work arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innkeep.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Bytes of text worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of at most ``SLICE_BYTES`` in ``column``, texts or
    lists of 4-byte numbers, or of one row."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        ends = np.concatenate([[0], np.cumsum(values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) * 4])
    else:
        ends = text_bytes(values)[1]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each begins (and the last ends).
    A null text is an empty one."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:][:len(values) + 1]
    data = values.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and ends[-1] else np.zeros(0, np.uint8)
    return flat, ends - ends[0]


def map_slices(df: DataFrame, function: Callable, column: str, schema: list[str]) -> DataFrame:
    """``df.mapInArrow`` over slices.  ``function()`` is called once per task and returns what
    turns a slice into a list of arrays, one for each "name type" of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = function()
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays(work(part), names=names)

    fields = ", ".join(schema)
    names = df.sparkSession.createDataFrame([], fields).columns
    return df.mapInArrow(run, fields)
