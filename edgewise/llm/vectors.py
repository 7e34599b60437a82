"""Embedding columns as whole-number vectors, in matrices of one length each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 2.0 ** 61


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int,
                  shift: int = 0) -> DataFrame:
    """``id`` and ``x``, each component ``c`` turned into ``floor(scale * c) + shift``.

    Vectors that are null or hold a null or non-finite component are left out.
    Numbers beyond 2**61 either way are cut to that.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c)
                      & (F.abs(c.cast("double")) < float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda c: F.floor(F.greatest(F.lit(-LIMIT), F.least(
            F.lit(LIMIT), scale * c.cast("double")))) + shift).alias("x"))


def matrices(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch, one matrix for each length that occurs."""
    vectors = batch.column(column)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        part = vectors if len(rows) == len(sizes) else vectors.take(pa.array(rows))
        yield rows, part.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
