"""Quality rules from lines that many documents of one host share.

Lines are normalised and hashed, and each hash is counted once per distinct
document of its host.  Lines in a large share of the host's documents are
boilerplate and do not count as text; a document left with too few of its words
is rejected.  Rules on a document's own words and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import (flat_bytes, mix, prefix_hashes, slices, span_hashes,
                                     word_windows, words)
from edgewise.llm.joins import saved, sized
from edgewise.session import new_work_dir

SYMBOLS = b"#*$%&|<>"
#: A line in a larger share of one host's distinct documents than this is boilerplate,
MAX_SHARE = 0.05
#: unless it is in no more documents than this, which on a small host may be chance.
MAX_DOCUMENTS = 5
#: A document must keep at least this share of its words.
MIN_KEPT = 0.5

_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
_STEP = np.uint64(0x9FB21C651E98DF25)


def _per_document(offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each document has."""
    sums = np.append(0, np.cumsum(marks, dtype=np.int64))
    return np.diff(sums[offsets])


def _own(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes made different for every document of a slice."""
    return hashes ^ mix((doc.astype(np.uint64) + np.uint64(1)) * _STEP)


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """Word, symbol and repetition counts of each text, and its normalised lines.

    A line is normalised to its words in lower case; ``lines`` holds each
    distinct one that has words, with how many words of the text lie in it.
    """
    flat, offsets = flat_bytes(texts)
    n = len(texts)
    w = words(flat, offsets, fold_case=False)
    in_word = np.zeros(len(flat) + 1, np.int64)
    np.add.at(in_word, w.starts, 1)
    np.add.at(in_word, w.ends, -1)
    characters = (np.cumsum(in_word[:-1]) > 0) & ((flat & 0xC0) != 0x80)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    index, windows = word_windows(w, 5)
    window_doc = np.searchsorted(w.first, index, side="right") - 1
    _, inverse, count = np.unique(_own(windows, window_doc), return_inverse=True,
                                  return_counts=True)
    again = index[count[inverse] > 1]
    cover = np.zeros(len(w.starts) + 6, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 5, -1)
    repeated = np.append(0, np.cumsum(np.cumsum(cover[:len(w.starts)]) > 0))

    breaks = np.flatnonzero(flat == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(flat)]
    ends = np.append(starts[1:], len(flat))
    ends = ends - (flat[ends - 1] == 0x0A) if len(starts) else ends[:0]
    first = np.searchsorted(w.starts, starts)
    size = np.searchsorted(w.starts, ends) - first
    starts, ends, first, size = (x[size > 0] for x in (starts, ends, first, size))
    doc = np.searchsorted(offsets, starts, side="right") - 1
    exact = _own(span_hashes(prefix_hashes(flat), starts, ends), doc)
    distinct = np.unique(exact, return_index=True)[1]

    folded = words(flat, offsets, fold_case=True).hashes
    step = np.full(len(folded) + 1, _STEP)
    step[0] = 1
    back = np.full(len(folded) + 1, np.uint64(pow(int(_STEP), -1, 1 << 64)))
    back[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(folded * np.multiply.accumulate(step)[:-1]))
    line = mix((sums[first + size] - sums[first]) * np.multiply.accumulate(back)[first]
               + size.astype(np.uint64))
    _, kept, group = np.unique(_own(line, doc), return_index=True, return_inverse=True)
    total = np.bincount(group, weights=size, minlength=len(kept)).astype(np.int64)
    order = np.argsort(kept)
    kept, total = kept[order], total[order]
    at = np.searchsorted(doc[kept], np.arange(n + 1))
    lines = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(line[kept].view(np.int64)), pa.array(total)], ["line", "words"]))

    sums = prefix_hashes(flat)
    return {
        "text_hash": pa.array(span_hashes(sums, offsets[:-1], offsets[1:]).view(np.int64)),
        "n_words": pa.array(w.counts.astype(np.int64)),
        "word_chars": pa.array(_per_document(offsets, characters)),
        "n_symbols": pa.array(_per_document(offsets, symbol[flat])),
        "n_dup_lines": pa.array(np.bincount(doc, minlength=n) - np.bincount(doc[distinct],
                                                                            minlength=n)),
        "n_repeat_words": pa.array(np.diff(repeated[w.first])),
        "lines": lines,
    }


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", max_documents: int = MAX_DOCUMENTS,
                    min_kept: float = MIN_KEPT, max_share: float = MAX_SHARE) -> DataFrame:
    """One row per document: its counts, ``removed_words``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than 20% of the words lie in
    five-word runs that occur twice or more in the text.  ``removed_words`` lie
    in lines that more than ``max_documents`` distinct texts of the host have,
    and more than ``max_share`` of them; exact copies of a text count as one
    document.  A null text has no words and fails; documents with a null host
    form one host; repeated rows are judged each; other columns are not read.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measure(part.column("text"))
                found["lines"] = found["lines"].cast(_LINES)
                yield pa.RecordBatch.from_pydict(
                    {id_col: part.column("id"), "host": part.column("host")} | found)

    source = docs.select(docs[id_col].alias("id"), docs[host_col].alias("host"),
                         docs[text_col].cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    work = new_work_dir(docs.sparkSession, "line-quality")
    measured = saved(source.mapInArrow(
        task, f"`{id_col}` {kinds['id']}, host {kinds['host']}, text_hash bigint, "
        + ", ".join(f"{c} bigint" for c in counts)
        + ", lines array<struct<line: bigint, words: bigint>>"), f"{work}/measured")

    lines = (measured.select("host", "text_hash", F.explode("lines").alias("l"))
             .select("host", "text_hash", "l.line", "l.words").distinct())
    hosts = saved(measured.select("host", "text_hash").distinct().groupBy(
        F.col("host").alias("sized_host")).agg(F.count("*").alias("size")), f"{work}/hosts")
    common = (lines.groupBy("host", "line").count().where(F.col("count") > max_documents)
              .join(sized(hosts), F.col("host").eqNullSafe(F.col("sized_host")))
              .where(F.col("count") > max_share * F.col("size"))
              .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")))
    removed = (lines.join(common, F.col("host").eqNullSafe(F.col("common_host"))
                          & (F.col("line") == F.col("common_line")))
               .groupBy(F.col("host").alias("of_host"), F.col("text_hash").alias("of_text"))
               .agg(F.sum("words").alias("removed_words")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (measured.drop("lines")
            .join(removed, F.col("host").eqNullSafe(F.col("of_host"))
                  & (F.col("text_hash") == F.col("of_text")), "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .select(id_col, *counts, failed.alias("base_failed"),
                    (~failed & (left >= min_kept * F.col("n_words"))).alias("kept"),
                    "removed_words"))
