"""Embeddings as vectors of whole numbers, so that products and distances are
exact and do not depend on the order of summation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
#: Larger components count as this, so that sums over a thousand of their products fit 64 bits.
LARGEST = 1 << 26
_EXACT = 2.0**53


def is_finite(vector: Column) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def whole(vector: Column) -> Column:
    """``floor(256 * x)`` of each component, as integers."""
    scaled = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * SCALE))
    return F.transform(vector, lambda x: F.floor(scaled(x)).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column of equally long vectors as the rows of a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0, np.int32), *(p.flatten().to_numpy(zero_copy_only=False) for p in parts)]).reshape(-1, width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``."""
    most = (np.abs(a).max(initial=0) * 1.0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < _EXACT:  # every partial sum is a whole number that doubles hold
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T
