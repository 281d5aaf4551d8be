"""Vectors with whole-number entries, on which sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: Column, scale: int) -> Column:
    """Entries as floor(scale * entry); null if the vector is null, empty or has an entry that is null or not finite."""
    entries = vector.cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.abs(c) < float("inf"))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(entries, lambda c: F.floor(c * scale)))


def common_length(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (of equally common ones the largest); 0 without vectors."""
    sizes = rows.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
