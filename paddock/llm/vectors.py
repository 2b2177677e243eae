"""Columns of vectors: which ones are complete, and their exchange with NumPy as packed bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Complete vectors as rows of doubles. All must be of one length."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError(f"vectors of {lengths.min()} and {lengths.max()} components in one table")
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(vectors), -1)


def pack(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)
    return pa.array([r.tobytes() for r in rows] if width else [b""] * len(rows), pa.binary())


def unpack(values: pa.Array, kind: str) -> np.ndarray:
    """Rows of numbers from the bytes that ``pack`` made."""
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1) if len(values) else np.empty((0, 0), kind)
