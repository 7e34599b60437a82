"""Document fingerprints from the terms of medium frequency.

A fingerprint hashes a document's distinct terms whose document frequency lies
in a band: frequent terms say little, rare ones are often noise.  One hash over
all of them changes with every single term, so randomised subsets of the
lexicon are hashed as well, each keeping every term with the same chance, from
all terms down to one in some thousands.  The more alike two documents are, the
more of the subsets see the same terms in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.llm.arrow_text import NON_ALPHANUMERIC, flat_bytes, mix, slices, words
from edgewise.llm.frequency import bucket, bucket_counts

BITS = 20
#: Smallest and largest share of documents that have a term of the band.
BAND = (0.0005, 0.05)
#: Subsets of level j keep one term in 2**j.
LEVELS = 14
SUBSETS_PER_LEVEL = 12
_SEEDS = mix(np.arange(1, SUBSETS_PER_LEVEL + 1, dtype=np.uint64))


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct terms, and which text each is from."""
    w = words(*flat_bytes(texts), separators=NON_ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), w.counts)
    own = w.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    first = np.unique(own, return_index=True)[1]
    return w.hashes[first], text[first]


def term_shares(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Share of all documents that have a term, by bucket of the term's hash."""
    texts = docs.select(docs[text_col].alias("text"))
    counts = bucket_counts(texts, lambda batch: _distinct_terms(batch)[0], BITS)
    return (counts / max(texts.count(), 1)).astype(np.float32)


def fingerprints(texts: pa.Array, shares: np.ndarray) -> list[str]:
    """The number of terms used, then a four-digit hash for every subset (0000: no term)."""
    n = len(texts)
    terms, text = _distinct_terms(texts)
    share = shares[bucket(terms, BITS)]
    within = (share >= BAND[0]) & (share <= BAND[1])
    within |= (np.bincount(text[within], minlength=n) == 0)[text]
    terms, text = terms[within], text[within]
    values = (mix(terms + np.uint64(7)) >> np.uint64(32)).astype(np.float64)
    slots = np.zeros((n, SUBSETS_PER_LEVEL, LEVELS), np.uint16)
    edges = np.uint64(1) << np.arange(64 - LEVELS + 1, 64, dtype=np.uint64)
    for k, seed in enumerate(_SEEDS):
        level = LEVELS - 1 - np.searchsorted(edges, mix(terms ^ seed), side="right")
        place = text * LEVELS + level
        sums = np.bincount(place, weights=values, minlength=n * LEVELS).reshape(n, LEVELS)
        sizes = np.bincount(place, minlength=n * LEVELS).reshape(n, LEVELS)
        # A term kept on one level is kept on every denser one.
        sums, sizes = (np.cumsum(x[:, ::-1], axis=1)[:, ::-1] for x in (sums, sizes))
        hashed = mix(sums.astype(np.uint64) + np.uint64(k)) >> np.uint64(48)
        slots[:, k] = np.where(sizes > 0, np.maximum(hashed, np.uint64(1)), np.uint64(0))
    count = np.bincount(text, minlength=n)
    return [f"{c:08x}{row.astype('>u2').tobytes().hex()}" for c, row in zip(count, slots)]


def alike(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1 (equal).

    Counts the subsets that see the same terms among those that see any, on the
    levels that keep about one term of such documents.
    """
    if one == other:
        return 1.0
    size = (int(one[:8], 16) + int(other[:8], 16)) / 2
    a, b = (np.frombuffer(bytes.fromhex(x[8:]), ">u2").reshape(-1, LEVELS) for x in (one, other))
    densest = min(max(int(np.log2(max(size, 1))), 0), LEVELS - 4)
    a, b = a[:, densest:densest + 4], b[:, densest:densest + 4]
    seen = (a > 0) | (b > 0)
    return float(((a == b) & seen).sum() / max(seen.sum(), 1))


def add_fingerprints(docs: DataFrame, shares: np.ndarray, columns: dict[str, str],
                     near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with a fingerprint column for each text column, as ``columns`` names them.

    ``near`` adds columns that say how alike (:func:`alike`) two of the
    fingerprints are.  The text columns go, all others stay.  Equal texts have equal fingerprints;
    null and empty texts have that of no terms; a text without a term in the
    band is hashed over all its terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shares)
    near = near or {}
    kept = [c for c in docs.columns if c not in columns]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                prints = {name: fingerprints(part.column(c), shared.value)
                          for c, name in columns.items()}
                likeness = [pa.array(map(alike, prints[a], prints[b]), pa.float64())
                            for a, b in near.values()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept),
                     *(pa.array(x, pa.string()) for x in prints.values()), *likeness],
                    [*kept, *prints, *near])

    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    schema += [f"`{c}` string" for c in columns.values()] + [f"`{c}` double" for c in near]
    return docs.mapInArrow(task, ", ".join(schema))
