"""Embeddings in whole numbers, so that scores and distances are exact and equal on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
# Components beyond this size, after scaling, are no longer safe to multiply and add up in 64 bits.
LARGEST = 1 << 26
# Up to here, doubles hold every whole number.
EXACT_DOUBLES = 1 << 53


def whole_numbers(embedding: Column | str) -> Column:
    """Every component times 256, rounded down, as an ``array<int>``.

    NULL for a null vector and for one with a component that is null, not finite, or
    262,144 or more in size.
    """
    values = (F.col(embedding) if isinstance(embedding, str) else embedding).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / SCALE))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * SCALE).cast("int")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, through doubles where these are exact."""
    largest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < EXACT_DOUBLES:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T
