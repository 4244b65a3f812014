"""Distributed element-wise summation of a large fixed-size array over all rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PAGE_CELLS = 2**12
_PAGE_SCHEMA = "page int, dtype string, cells binary"

BatchAccumulator = Callable[[Iterable[pa.RecordBatch], np.ndarray], None]


def sum_arrays(
    df: DataFrame, accumulate: BatchAccumulator, size: int, dtype: type = np.float64
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialized array and return the element-wise total.

    Partial sums are split into pages and reduced on the executors, so the driver collects only one array.
    """
    n_pages = -(-size // _PAGE_CELLS)

    def merge_pages(batches: Iterable[pa.RecordBatch], sums: np.ndarray) -> None:
        for batch in batches:
            for page, page_dtype, cells in zip(
                batch["page"].to_pylist(), batch["dtype"].to_pylist(), batch["cells"]
            ):
                sums[page * _PAGE_CELLS : (page + 1) * _PAGE_CELLS] += np.frombuffer(
                    cells.as_buffer(), page_dtype
                )

    def sum_partition(
        batches: Iterator[pa.RecordBatch], accumulator: BatchAccumulator
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, dtype)
        accumulator(batches, sums)
        pages = (
            sums[page * _PAGE_CELLS : (page + 1) * _PAGE_CELLS]
            for page in range(n_pages)
        )
        if nonzero_pages := [
            (page, _downcast_integers(cells))
            for page, cells in enumerate(pages)
            if cells.any()
        ]:
            page_ids, dtypes, buffers = zip(
                *(
                    (page, cells.dtype.str, cells.tobytes())
                    for page, cells in nonzero_pages
                )
            )
            yield pa.record_batch(
                {
                    "page": pa.array(page_ids, pa.int32()),
                    "dtype": dtypes,
                    "cells": buffers,
                }
            )

    partial_sums = df.mapInArrow(
        partial(sum_partition, accumulator=accumulate), _PAGE_SCHEMA
    ).repartition("page")
    totals = np.zeros(size, dtype)
    merge_pages(
        partial_sums.mapInArrow(
            partial(sum_partition, accumulator=merge_pages), _PAGE_SCHEMA
        )
        .toArrow()
        .to_batches(),
        totals,
    )
    return totals


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest signed dtype that fits, to reduce data transfer."""
    return (
        values.astype(np.min_scalar_type(-1 - np.abs(values).max()))
        if values.dtype.kind == "i"
        else values
    )
