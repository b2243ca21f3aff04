"""Embedding vectors as whole numbers, so that sums and products of any size are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, limit: int, column: str = "embedding") -> DataFrame:
    """`vec_id` and `x`: each entry times `scale`, rounded down.

    Vectors that are null, or hold a null, NaN or infinite entry or one whose result reaches `limit`,
    are left out.
    """
    usable = F.coalesce(F.forall(column, lambda c: F.abs(c.cast("double")) < limit / scale), F.lit(False))
    entries = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(usable).select("vec_id", entries.alias("x"))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    size = np.diff(offsets)
    out = np.zeros((len(size), int(size.max(initial=0))), flat.dtype)
    out[np.arange(out.shape[1]) < size[:, None]] = flat
    return out
