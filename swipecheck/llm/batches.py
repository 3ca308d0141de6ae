"""Run a function over document texts in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if row > start and total + size > max_bytes:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def release_memory() -> None:
    """Give freed memory back to the system: a worker outlives its task and stands beside the executor's own memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of ``docs`` (which has a ``text`` column); it returns the output columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=max_bytes):
            yield pa.RecordBatch.from_pydict(function(part))
            pa.default_memory_pool().release_unused()
        release_memory()

    return docs.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Rows of ``docs``, with all their columns, for whose ``text`` the function returns true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=max_bytes):
            yield part.filter(pa.array(keep(part.column("text"))))
            pa.default_memory_pool().release_unused()
        release_memory()

    return docs.mapInArrow(run, docs.schema)
