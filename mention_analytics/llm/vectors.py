"""Columns of embedding vectors as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def whole_vectors(column: pa.Array, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``column`` that hold a vector of finite numbers, and floor(``scale`` * x) for its components x.

    Nulls, and vectors with a null, infinite or undefined component, are left
    out.  Vectors shorter than the longest one are filled up with 0.
    """
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(np.maximum(sizes, 0)))
    bad = np.append(0, np.cumsum(~np.isfinite(values)))[ends]
    good = (sizes >= 0) & (bad[1:] == bad[:-1])
    out = np.zeros((int(good.sum()), int(max(sizes[good], default=0))), np.int64)
    inside = np.arange(out.shape[1]) < sizes[good][:, None]
    out[inside] = np.floor(values[np.repeat(good, np.maximum(sizes, 0))] * scale)
    return np.flatnonzero(good), out
