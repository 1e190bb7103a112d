"""Vectors as whole numbers, so that sums and products are exact wherever they are computed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sound(column: str, scale: int) -> Column:
    """True for vectors without null or non-finite components whose products, after scaling, fit in 64 bits."""
    largest = F.array_max(F.transform(column, lambda x: F.abs(x.cast("double"))))  # NaN counts as the largest number
    return F.forall(column, lambda x: x.isNotNull()) & (largest * scale < F.sqrt(F.lit(2.0**60) / F.size(column)))


def whole_numbers(column: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * scale))


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
