"""Columns of vectors, as Spark expressions and as matrices inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for a vector that is not null and has no null or non-finite component."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return v.isNotNull() & finite


def counted_steps(vector: Column | str, steps: int, start: int = 0) -> Column:
    """Components as whole numbers of steps of 1 / `steps`, rounded down, from `start` on."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.transform(v, lambda c: F.floor(F.lit(float(steps)) * c.cast("double")) + F.lit(start).cast("long"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
