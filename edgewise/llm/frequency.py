"""How often hashed features occur, over all documents, in a table of fixed size.

A feature's 64-bit hash names one of 2**18 buckets, or of as many as asked for.  The count of a bucket is
the number of (document, feature) pairs that fall into it, so it never lies
below the feature's own document count, and rare features share a low level
that rises evenly with the corpus: frequent features stand out at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import slices

BUCKET_BITS = 18


def bucket(hashes: np.ndarray, bits: int = BUCKET_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def bucket_counts(texts: DataFrame, features: Callable[[pa.Array], np.ndarray],
                  bits: int = BUCKET_BITS) -> np.ndarray:
    """Counts by bucket of what ``features`` finds in the ``text`` column.

    ``features`` returns the hashes of all texts of an array, each once per text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for part in slices(batch):
                counts += np.bincount(bucket(features(part.column("text")), bits),
                                      minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])],
                                         ["bucket", "n"])

    total = (texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # at most 2**bits rows
    counts = np.zeros(1 << bits, np.int64)
    counts[total["bucket"].to_numpy()] = total["n"].to_numpy()
    return counts
