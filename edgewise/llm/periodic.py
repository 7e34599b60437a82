"""Periodic runs: stretches of a text in which the same few words come again and again.

A run has a smallest period ``q`` (words ``q`` apart are identical), is at least
six words and four periods long, and cannot be extended on either side.

Two places with the same words, ``q`` apart, lie on the diagonal of lag ``q``,
and a run is a long unbroken piece of it.  Inside a run of period ``q`` at least
``3 * q`` words are matched by those one period later, so windows of ``k`` words
find it, for the power of two ``k`` with ``k / 2 < q <= k``.  Such a window is at
least as long as the period and therefore comes again exactly one period later,
never sooner: pairing each window with its next occurrence in the document is
enough, and the number of pairs grows with the text, not with its square.
Pairs on one lag that touch what is already covered extend it; a piece is
complete when the next pair begins beyond.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import SPACES, Words, flat_bytes, mix, slices, words

MIN_WORDS = 6
MIN_PERIODS = 4

#: A longer text is read in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
SLICE_BYTES = 1 << 19

_STEP = np.uint64(0x9FB21C651E98DF25)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _words(flat: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of a slice; a single long text is read piece by piece."""
    if len(flat) <= PIECE_BYTES:
        return words(flat, offsets, fold_case=False)
    spaces = np.flatnonzero(np.isin(flat, np.frombuffer(SPACES, np.uint8)))
    cuts = spaces[np.unique(np.searchsorted(spaces, np.arange(PIECE_BYTES, len(flat), PIECE_BYTES))
                            .clip(max=len(spaces) - 1))] if len(spaces) else []
    cuts = np.unique([0, *cuts, *offsets])
    found = [words(flat[a:b], np.array([0, b - a]), fold_case=False)
             for a, b in zip(cuts[:-1], cuts[1:])]
    starts = np.concatenate([w.starts + a for w, a in zip(found, cuts)])
    return Words(starts, np.concatenate([w.ends + a for w, a in zip(found, cuts)]),
                 np.concatenate([w.hashes for w in found]), np.searchsorted(starts, offsets))


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run, by start and period.

    ``hashes`` names the words of all documents in a row, of which
    ``first[d]:first[d + 1]`` are document d's; starts count from the row's first.
    """
    n, counts = len(hashes), np.diff(first)
    last = np.repeat(first[1:], counts)
    size = np.repeat(counts, counts)
    bits = np.uint64(max(1, int(n).bit_length()))
    place = np.arange(n)
    window, k, found = hashes, 1, [np.zeros((0, 3), np.int64)]
    while True:
        at = place[(place + k <= last) & (size >= max(MIN_WORDS, MIN_PERIODS * (k // 2 + 1)))]
        if len(at) == 0:
            runs = np.concatenate(found)
            return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        # One number holds a window's hash and its place, so that sorting lines up occurrences.
        key = np.sort((window[at] << bits) | at.astype(np.uint64))
        at = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        key >>= bits
        lag = np.diff(at)
        pair = np.flatnonzero((key[1:] == key[:-1]) & (lag <= k) & (2 * lag > k))
        pair = pair[last[at[pair]] == last[at[pair + 1]]]
        at, lag = at[pair], lag[pair]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        if len(at):
            begins = np.flatnonzero(np.r_[True, (np.diff(lag) > 0) | (np.diff(at) > k)])
            ends = np.r_[begins[1:], len(at)] - 1
            length = at[ends] + k + lag[begins] - at[begins]
            run = np.stack([at[begins], length, lag[begins]], axis=1)
            found.append(run[length >= np.maximum(MIN_WORDS, MIN_PERIODS * lag[begins])])
        longer = window.copy()
        longer[:n - k] = mix(window[:n - k] * _STEP + window[k:])
        window, k = longer, 2 * k


def _collapse(flat: np.ndarray, w: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words, one space apart, without those that only repeat a run's first period."""
    steps = np.zeros(len(w.starts) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    cut = np.searchsorted(kept, w.first)
    inner = np.ones(len(kept), bool)
    inner[cut[1:][np.diff(cut) > 0] - 1] = False  # no space after a text's last word
    used = np.zeros(len(flat) + 1, np.int8)
    used[w.starts[kept]] += 1
    used[w.ends[kept]] -= 1
    used = np.cumsum(used[:-1], dtype=np.int8).astype(bool)
    gaps = w.ends[kept][inner]  # the separator that follows a word turns into the space
    used[gaps] = True
    out = flat.copy()
    out[gaps] = 0x20
    sizes = np.r_[0, np.cumsum(w.ends[kept] - w.starts[kept] + inner)]
    return pa.LargeStringArray.from_buffers(
        len(w.first) - 1, pa.py_buffer(sizes[cut].astype(np.int64)),
        pa.py_buffer(out[used])).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    Returns one row per row of ``docs``: the id, ``runs`` (``start`` and
    ``length`` in words from 0, and ``period``, by start and period) and
    ``collapsed``, the words joined by one space.  Of each run only the first
    period stays, unless another run drops it.  Words are separated by spaces,
    tabs and line ends and compared by case.  Null and empty texts have no runs
    and collapse to an empty text; repeated rows are answered separately, and
    other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                flat, offsets = flat_bytes(part.column("text"))
                w = _words(flat, offsets)
                runs = find_runs(w.hashes, w.first)
                cut = np.searchsorted(runs[:, 0], w.first)
                starts = runs[:, 0] - np.repeat(w.first[:-1], np.diff(cut))
                items = pa.StructArray.from_arrays(
                    [pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                    fields=list(_RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), items),
                     _collapse(flat, w, runs)], ["id", "runs", "collapsed"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return found.mapInArrow(
        find, f"id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
              "collapsed string").withColumnRenamed("id", id_col)


def summarise_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: how many runs it has, the longest one, and digests of all runs and of what is left.

    Of equally long runs the first counts, then the one of the smallest period.
    ``exponent_milli`` says how often it repeats, in thousandths.  The digest of
    runs covers a line ``start,length,period`` for each.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, id_col, text_col).withColumn(
        "longest", F.when(F.size("runs") > 0, longest))
    length = -F.col("longest.order")
    return found.select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
