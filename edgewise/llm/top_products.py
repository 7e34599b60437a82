"""Exact search for the vectors with the largest inner products.

Vectors are indexed in blocks.  A component is a posting, and its impact is its
absolute value, quantised to powers of two.  A search applies the postings of
the highest impact to the scores of all its queries first, then those of the
next, and so on.  What is left of a vector can change its score by no more than
the length of that rest times the length of the query.  When this bound proves
that few vectors can still be among the best, those are scored exactly and the
others are done with; no vector is dropped without that proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.llm.joins import saved
from edgewise.llm.vectors import matrices, whole_vectors
from edgewise.session import new_work_dir

SCALE = 256

#: Vectors in a block of the index, and queries that search it together.
BLOCK_ROWS = 8_192
QUERY_ROWS = 512

#: Impact levels end once at most this share of a block's vectors is possible.
POSSIBLE_SHARE = 0.02

_PACKED = "dims int, ids binary, vectors binary"
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _narrow(x: np.ndarray) -> np.ndarray:
    """``x`` in two bytes a number if they hold it, else in eight."""
    return x.astype(np.int16) if np.abs(x).max(initial=0) < 1 << 15 else x


def _unpack(ids: pa.Scalar, vectors: pa.Scalar, dims: int) -> tuple[np.ndarray, np.ndarray]:
    ids, packed = np.frombuffer(ids.as_buffer(), np.int64), vectors.as_buffer()
    kind = np.int16 if len(packed) == 2 * dims * len(ids) else np.int64
    return ids, np.frombuffer(packed, kind).reshape(len(ids), dims).astype(np.int64)


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors (``id``, ``x``) in blocks of at most ``rows`` of one length: ``dims, ids, vectors``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(dims: int, take: int) -> pa.RecordBatch:
            ids, x = (np.concatenate(part) for part in zip(*waiting[dims]))
            waiting[dims] = [(ids[take:], x[take:])]
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([ids[:take].tobytes()], pa.binary()),
                 pa.array([_narrow(x[:take]).tobytes()], pa.binary())], ["dims", "ids", "vectors"])

        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for at, x in matrices(batch):
                waiting.setdefault(x.shape[1], []).append((ids[at], x.astype(np.int64, copy=False)))
                while sum(len(i) for i, _ in waiting[x.shape[1]]) >= rows:
                    yield block(x.shape[1], rows)
        for dims, parts in waiting.items():
            left = sum(len(i) for i, _ in parts)
            if left:
                yield block(dims, left)

    return vectors.select(F.col("id").cast("bigint"), "x").mapInArrow(join, _PACKED)


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``x`` for each query: query id, id and score, ties to smaller ids."""
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    whole = np.sqrt((x.astype(float) ** 2).sum(axis=1))
    # Whole numbers below 2**24 are exact in single precision.
    kind = np.float32 if lengths.max() * whole.max() < 1 << 23 else np.float64
    slack = 2 + 1e-9 * lengths.max() * whole.max()
    asked, scores = queries.astype(kind).T, np.zeros((len(x), len(queries)), kind)
    own = ids[:, None] == query_ids if np.isin(query_ids, ids).any() else None
    impact = np.frexp(np.abs(x).astype(float))[1]
    places = min(k, len(x))
    level = int(impact.max(initial=0))
    possible = np.ones(scores.shape, bool)
    while level > 0:
        # Postings of one or more levels, down to where their rest is worth a look.
        rest = None
        while level > 0 and (rest is None or np.median(rest) > 0.05 * np.median(whole)):
            segment = np.where(impact == level, x, 0)
            scores += segment.astype(kind) @ asked
            level -= 1
            rest = np.sqrt((np.where(impact <= level, x, 0).astype(float) ** 2).sum(axis=1))
        if own is not None:
            scores[own] = -np.inf
        spread = np.outer(rest, lengths).astype(kind)
        sure = np.partition(scores - spread, len(x) - places, axis=0)[len(x) - places]
        possible = scores + spread >= sure - slack
        if possible.mean() <= POSSIBLE_SHARE:
            break
    if own is not None:
        possible &= ~own
    query, at = np.nonzero(possible.T)
    exact = np.concatenate([np.einsum("ij,ij->i", x[at[s:s + 65_536]], queries[query[s:s + 65_536]])
                            for s in range(0, len(at), 65_536)] or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[at], -exact, query))
    query, at, exact = query[order], at[order], exact[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], ids[at[best]], exact[best]


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` other rows with the largest inner products.

    Components are turned into ``floor(256 * c)`` first; scores must fit 64 bits.
    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id; a query with fewer than ``k`` others gets them all.

    Vectors that are null or hold null or non-finite components take no part,
    and vectors of different lengths are never compared.  Rows with the query's
    own id are no candidates.  A repeated query is answered once, a repeated
    candidate is found as often as it occurs.  Other columns are ignored.  Queries are spread over the tasks in groups of
    ``QUERY_ROWS``, each of which meets every block of the index once.
    """
    work = new_work_dir(rows.sparkSession, "top-products")
    index = saved(pack(whole_vectors(rows, id_col, vector_col, SCALE), BLOCK_ROWS), f"{work}/index")
    asked = whole_vectors(queries, id_col, vector_col, SCALE).groupBy("id").agg(F.min("x").alias("x"))
    asked = saved(asked, f"{work}/asked")
    groups = -(-asked.count() // QUERY_ROWS) or 1
    asked = saved(pack(asked.repartition(groups), QUERY_ROWS), f"{work}/queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims, *packed = (batch.column(c)[row] for c in
                                 ("dims", "ids", "vectors", "query_ids", "queries"))
                found = search_block(*_unpack(*packed[:2], dims.as_py()),
                                     *_unpack(*packed[2:], dims.as_py()), k)
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found],
                                                 ["query_id", "vec_id", "score"])

    # The group number keeps the join from having one key only.
    group = F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("group")
    asked = asked.select("dims", group, F.col("ids").alias("query_ids"),
                         F.col("vectors").alias("queries"))
    pairs = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(
        asked, ["dims", "group"])
    found = pairs.mapInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
