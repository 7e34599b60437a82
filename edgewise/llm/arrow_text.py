"""Arrow text columns as flat bytes, and vectorised words and shingles over them.

Python tasks receive Arrow batches.  The helpers here cut a batch into slices
of bounded text size and find, hash and combine the words of a whole slice
with a few numpy passes, so no Python loop runs per word and the memory of a
task does not depend on how many documents a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

#: Bytes that separate words: space and tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but letters and digits (after lower-casing).
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` holding about ``max_bytes`` of text each.

    A single longer text makes a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each text in it (n + 1).

    A null text counts as empty.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    where = np.frombuffer(offsets, np.int64 if wide else np.int32)
    where = where[texts.offset:texts.offset + n + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[where[0]:where[-1]]
    return flat, where - where[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def _powers(size_log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte step and of its inverse modulo 2**64."""
    n = 1 << size_log2
    inverse = pow(int(_STEP), -1, 1 << 64)
    up, down = np.full(n, _STEP), np.full(n, np.uint64(inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20210601).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes |= np.uint64(1)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def prefix_hashes(flat: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums from which :func:`span_hashes` hashes any span."""
    up, _ = _powers(max(16, int(len(flat)).bit_length()))
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_byte_codes(fold_case)[flat] * up[:len(flat)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes give equal hashes."""
    _, down = _powers(max(16, int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of a slice in order: ``first[d]:first[d + 1]`` are document d's."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(flat: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES,
          fold_case: bool = True) -> Words:
    """Maximal runs of non-separator bytes; a run never crosses two documents."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    if fold_case:
        is_word[ord("A"):ord("Z") + 1] = is_word[ord("a"):ord("z") + 1]
    inside = is_word[flat]
    if len(flat) == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(flat))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(prefix_hashes(flat, fold_case), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def word_windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words, by the index of its first.

    Returns the indexes (of windows inside one document) and the hashes.
    """
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = w.hashes[:n].copy()
    for k in range(1, size):
        total *= _WORD_STEP
        total += w.hashes[k:n + k]
    whole = np.ones(n, bool)
    for k in range(1, size):
        last = w.first[1:-1] - k
        whole[last[(last >= 0) & (last < n)]] = False
    index = np.flatnonzero(whole)
    return index, mix(total[index])


def shingle_sets(w: Words, size: int) -> list[np.ndarray]:
    """Each document's distinct ``size``-word shingles, as sorted hashes.

    A document with fewer words has its whole word sequence as its one
    shingle; one without words has none.
    """
    index, hashes = word_windows(w, size)
    cut = np.searchsorted(index, w.first)
    out = []
    for d, n in enumerate(w.counts):
        if n >= size:
            out.append(np.unique(hashes[cut[d]:cut[d + 1]]))
        elif n:
            whole = np.uint64(n)
            for h in w.hashes[w.first[d]:w.first[d + 1]]:
                whole = np.uint64((int(whole) * int(_WORD_STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
