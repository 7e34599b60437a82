"""Long repeated byte strings found by a merge sort of suffixes, and removed.

A byte is removed if some string of ``length`` bytes around it also starts
elsewhere in the corpus.  Sorting every suffix would multiply the corpus by
hundreds, so suffixes start at anchors only: of every string of ``length``
bytes, the place whose next ``SEED`` bytes have the smallest hash.  Equal
strings have their anchors at equal places, so no repeat is missed.

Anchors whose surroundings occur twice as a whole are settled by counting.  For
the others the suffixes are sorted within each task and sent on as front-coded
runs: of each suffix only what follows the prefix shared with its predecessor.
The runs are merged by a loser tree that knows these shared lengths and never
compares a known prefix again.  What it finds shared between neighbours tells
how far each repeat reaches to the right, and sorting what stands before the
anchors how far it reaches to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import flat_bytes, mix, prefix_hashes, slices, span_hashes
from edgewise.llm.joins import saved, sized
from edgewise.session import new_work_dir

SEED = 100
#: Bytes of suffixes a task sorts into one set of runs.
RUN_BYTES = 8 << 20


def find_anchors(flat: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Places of the anchors of all strings of ``length`` bytes inside one text."""
    n = len(flat) - SEED + 1
    window = length - SEED + 1
    if n < window:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    place_bits = np.uint64(int(n).bit_length())
    keys = span_hashes(prefix_hashes(flat), at, at + SEED)
    keys = keys >> place_bits << place_bits | at.astype(np.uint64)  # ties: the first place
    rows = -(-n // window)
    blocks = np.full(rows * window, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = keys
    blocks = blocks.reshape(rows, window)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(to_right[:n - window + 1], from_left[window - 1:n])
    inside = np.ones(len(smallest), bool)
    for edge in offsets[1:-1]:  # strings that would cross into the next text
        inside[max(edge - length + 1, 0):edge] = False
    chosen = smallest[inside] & ((np.uint64(1) << place_bits) - np.uint64(1))
    return np.unique(chosen).astype(np.int64)


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    size = min(len(a), len(b)) - known
    differ = (int.from_bytes(a[known:known + size]) ^ int.from_bytes(b[known:known + size]))
    return known + size - (differ.bit_length() + 7) // 8


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Of each sorted suffix, the length shared with the one before it, and the rest."""
    shared = [shared_length(a, b) for a, b in zip([b"", *suffixes], suffixes)]
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes], list]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded sorted runs of ``(shared lengths, rests, values)``.

    Yields, in order, the length shared with the suffix before, the suffix and
    its value.  Every candidate carries the length it shares with the last
    suffix given out: of two, the one that shares more comes first, and only if
    both share the same are bytes compared, from there on.
    """
    def read(run: tuple[list[int], list[bytes], list]) -> Iterator[tuple[int, bytes, object]]:
        suffix = b""
        for shared, rest, value in zip(*run):
            suffix = suffix[:shared] + rest
            yield shared, suffix, value

    def play(a: list, b: list) -> tuple[list, list]:
        """Winner and loser; the loser then carries what it shares with the winner."""
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = shared_length(a[1], b[1], a[0])
        if a[1][n:n + 1] <= b[1][n:n + 1]:
            b[0] = n
            return a, b
        a[0] = n
        return b, a

    size = 1 << max(len(runs) - 1, 0).bit_length()
    sources = [read(run) for run in runs] + [iter(())] * (size - len(runs))
    ended = (0, None, None)
    tree: list = [None] * size
    level = [[*next(source, ended), k] for k, source in enumerate(sources)]
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * k], level[2 * k + 1]) for k in range(half)]
        tree[half:2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while winner[1] is not None:
        yield winner[0], winner[1], winner[2]
        k = winner[3]
        winner, node = [*next(sources[k], ended), k], (size + k) // 2
        while node:
            winner, tree[node] = play(winner, tree[node])
            node //= 2


def reaches(shared: list[int], before: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far left and right of its anchor each sorted suffix is covered by repeats.

    ``shared`` has the length each suffix shares with the one before; ``before``
    the bytes before each anchor, last byte first.  A stretch of suffixes that
    all share ``depth`` bytes repeats if two of them also share the
    ``length - depth`` bytes before.
    """
    left, right = np.zeros(len(shared), np.int64), np.zeros(len(shared), np.int64)
    todo = [(0, len(shared))]
    while todo:
        lo, hi = todo.pop()
        if hi - lo < 2:
            continue
        inner = np.asarray(shared[lo + 1:hi])
        depth = int(inner.min())
        if depth >= SEED:
            order = sorted(range(lo, hi), key=before.__getitem__)
            near = [shared_length(before[a], before[b]) for a, b in zip(order, order[1:])]
            most = np.maximum([0, *near], [*near, 0])
            order, enough = np.array(order), most + depth >= length
            own = order[enough]
            left[own] = np.maximum(left[own], most[enough])
            right[own] = np.maximum(right[own], depth)
        cuts = [lo, *(np.flatnonzero(inner == depth) + lo + 1).tolist(), hi]
        todo += zip(cuts, cuts[1:])
    return left, right


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``at`` (byte), ``seed`` and ``around`` (hashes of the seed and the surroundings)."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                flat, offsets = flat_bytes(part.column("text"))
                at = find_anchors(flat, offsets, length)
                doc = np.searchsorted(offsets, at, side="right") - 1
                lo = np.maximum(offsets[doc], at - length + SEED)
                hi = np.minimum(offsets[doc + 1], at + length)
                sums = prefix_hashes(flat)
                around = mix(span_hashes(sums, lo, hi) + (at - lo).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(doc)), pa.array(at - offsets[doc]),
                     pa.array(span_hashes(sums, at, at + SEED).view(np.int64)),
                     pa.array(around.view(np.int64))], ["doc", "at", "seed", "around"])
    return docs.mapInArrow(task, "doc bigint, at bigint, seed bigint, around bigint")


def _sorted_runs(docs: DataFrame, length: int) -> DataFrame:
    """Front-coded runs of the suffixes at the places ``at`` of each text, by ``bucket``."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0

        def flush() -> pa.RecordBatch:
            rows = []
            for bucket, found in held.items():
                found.sort()
                shared, rests = front_code([suffix for suffix, _, _ in found])
                rows.append({"bucket": bucket, "shared": shared, "rests": rests,
                             "before": [b for _, b, _ in found],
                             "around": [a for _, _, a in found]})
            return pa.RecordBatch.from_pylist(rows, pa.schema([
                ("bucket", pa.int32()), ("shared", pa.list_(pa.int32())),
                ("rests", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
                ("around", pa.list_(pa.int64()))]))

        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places")):
                raw = text.as_buffer().to_pybytes()
                for place in places.as_py():
                    at = place["at"]
                    before = raw[max(at - length + SEED, 0):at][::-1]
                    held.setdefault(place["seed"] % buckets, []).append(
                        (raw[at:at + length], before, place["around"]))
                    size += 2 * length
                if size > RUN_BYTES:
                    yield flush()
                    held, size = {}, 0
        if held:
            yield flush()
    return docs.mapInArrow(task, "bucket int, shared array<int>, rests array<binary>, "
                                 "before array<binary>, around array<bigint>")


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """``around`` with ``reach_left`` and ``reach_right`` for every suffix that repeats."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        merged = merge_runs([(r["shared"], r["rests"], list(zip(r["before"], r["around"])))
                             for r in rows])
        shared, values = [], []

        def settle() -> pa.RecordBatch:
            left, right = reaches(shared, [b for b, _ in values], length)
            found = np.flatnonzero(right)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array([a for _, a in values], np.int64)[found]),
                 pa.array(left[found]), pa.array(right[found])],
                ["around", "reach_left", "reach_right"])

        for n, _, value in merged:
            if n < SEED and values:  # suffixes with another beginning follow
                yield settle()
                shared, values = [], []
            shared.append(n)
            values.append(value)
        if values:
            yield settle()
    return runs.repartition("bucket").mapInArrow(
        task, "around bigint, reach_left bigint, reach_right bigint")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400) -> DataFrame:
    """Every document without the bytes that lie in a repeated string of ``length`` bytes.

    Texts are UTF-8 bytes; strings do not cross documents, may overlap, and are
    judged on the texts as given, so of several copies none is left.  Returns
    the id column, ``n_bytes``, ``kept`` (binary, as a cut may fall inside a
    character) and ``spans`` (start and end of each removed run).  A null text
    counts as empty; repeated rows are copies of each other; other columns are
    not read.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be at least {2 * SEED}")
    work = new_work_dir(docs.sparkSession, "repeats")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[id_col], text).alias("doc"),
                        text.alias("text"))
    anchors = saved(_anchor_table(texts.select("doc", "text"), length), f"{work}/anchors")
    # Saved before the join, which can then split a seed that very many places have.
    several = saved(anchors.groupBy("seed").agg(F.count("*").alias("n"), F.min("around").alias("lo"),
                                                F.max("around").alias("hi")).where("n > 1")
                    .select("seed", (F.col("lo") < F.col("hi")).alias("mixed")), f"{work}/seeds")
    anchors = saved(anchors.join(several, "seed"), f"{work}/several")

    kinds = saved(anchors.groupBy("seed", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one"),
        F.first("mixed").alias("mixed")), f"{work}/kinds")
    places = saved(kinds.where("mixed").groupBy(F.col("one.doc").alias("of")).agg(F.collect_list(
        F.struct("one.at", "seed", "around")).alias("places")), f"{work}/places")
    chosen = texts.join(sized(places), F.col("doc") == F.col("of")).select("text", "places")
    merged = saved(_merged(_sorted_runs(chosen, length), length), f"{work}/merged")
    whole = kinds.where("n > 1").select("around", F.lit(length - SEED).alias("reach_left"),
                                        F.lit(length).alias("reach_right"))
    reach = whole.union(merged).groupBy("around").agg(
        F.max("reach_left").alias("reach_left"), F.max("reach_right").alias("reach_right"))
    spans = saved(anchors.join(reach, "around").groupBy(F.col("doc").alias("of")).agg(
        F.collect_set(F.struct((F.col("at") - F.col("reach_left")).alias("start"),
                               (F.col("at") + F.col("reach_right")).alias("end"))).alias("found")),
        f"{work}/spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text, found in zip(part.column("text"), part.column("found").to_pylist()):
                    raw = np.frombuffer(text.as_buffer(), np.uint8)
                    if not found:
                        rows.append((len(raw), raw.tobytes(), []))
                        continue
                    change = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(change, [max(s["start"], 0) for s in found], 1)
                    np.add.at(change, [min(s["end"], len(raw)) for s in found], -1)
                    gone = np.cumsum(change) > 0  # the entry after the last byte is never removed
                    edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist()
                    rows.append((len(raw), raw[~gone[:-1]].tobytes(),
                                 [{"start": a, "end": b} for a, b in edges]))
                n_bytes, kept, removed = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(n_bytes, pa.int64()), pa.array(kept, pa.binary()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()),
                                                          ("end", pa.int64())])))],
                    [id_col, "n_bytes", "kept", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(sized(spans), F.col("doc") == F.col("of"), "left").select(
        "id", "text", "found").mapInArrow(cut, f"`{id_col}` {kind}, n_bytes bigint, kept binary, "
                                               "spans array<struct<start: bigint, end: bigint>>")
