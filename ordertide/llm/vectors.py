"""Vectors of whole numbers, made from embeddings so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest component: products of vectors of up to 8,192 such components fit into 64 bits.
LARGEST = 1 << 24


def whole_vectors(table: DataFrame, vector: str, scale: int, keep: list[Column], size: int | None = None) -> DataFrame:
    """Rows with the columns ``keep`` and ``parts``: every component times ``scale``, rounded down.

    Rows whose vector is null, empty or not of ``size`` components, or holds a null or
    a number that is not finite, are left out.  A component beyond ``LARGEST`` is an
    error, because exact results would no longer fit into a bigint.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    right_size = F.size(vector) == size if size else F.size(vector) > 0
    rows = table.where(F.col(vector).isNotNull() & right_size & finite)

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit(f"a vector component times {scale} is beyond {LARGEST}")).cast("int")
        return F.when(F.abs(x.cast("double") * scale) < LARGEST, scaled.cast("int")).otherwise(too_large)

    return rows.select(*keep, F.transform(vector, whole).alias("parts"))


def matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 0).astype(dtype)


def list_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))
