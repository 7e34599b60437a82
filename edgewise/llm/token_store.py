"""Token-id files with random access to any token.

Ids are stored as directly addressable codes: the lowest byte of every id forms
the first level, the next byte of those ids that need one the second level, and
so on.  A bitmap per level says which ids go on, and a rank directory over that
bitmap leads from an id's place on one level to its place on the next, so a
single id is read without decoding its neighbours.

A token file is a Parquet folder, so it can lie in any store that Spark
reaches.  Each row is a shard of whole documents, in ascending order of id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import slices
from edgewise.llm.bpe import codec, read_tokenizer

#: Ids per shard; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 18
#: Bits of a continuation bitmap that one entry of its rank directory covers.
RANK_BLOCK = 512

_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()),
                              ("ranks", pa.binary())]))


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of directly addressable codes for ``ids`` (unsigned 32-bit)."""
    levels = []
    while not levels or len(ids):
        more = ids > 0xFF
        per_block = np.add.reduceat(more, np.arange(0, len(ids), RANK_BLOCK), dtype=np.int64) \
            if len(ids) else np.zeros(0, np.int64)
        levels.append({"chunks": ids.astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(per_block) - per_block).astype("<u4").tobytes()})
        ids = ids[more] >> np.uint32(8)
    return levels


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a shard."""
    deeper = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids),
                             bitorder="little").view(bool)
        ids[more] |= deeper << np.uint32(8)
        deeper = ids
    return deeper


def token_at(levels: list[dict[str, bytes]], index: int) -> int:
    """One id of a shard, by its place, reading a few bytes per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][index] << 8 * depth
        if not level["more"][index >> 3] >> (index & 7) & 1:
            break
        block = index // RANK_BLOCK
        before = int.from_bytes(level["more"][block * RANK_BLOCK // 8:index // 8 + 1], "little")
        before &= (1 << index % RANK_BLOCK) - 1
        index = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") \
            + before.bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode every document, append ``end_id`` to each, and write a token file.

    Documents lie in ascending order of ``id_col`` (null first).  A null or
    empty text has the end id alone; repeated rows are written each; other
    columns are not read.  An existing folder at ``path`` is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = codec(shared.value), TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        start = size = 0

        def flush() -> pa.RecordBatch:
            names = pa.concat_arrays([x[0] for x in held])
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                pa.array([size], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                pa.array([np.concatenate([x[1] for x in held])], pa.list_(pa.int32())),
                pa.array([pack_ids(np.concatenate([x[2] for x in held]))], _LEVELS),
            ], ["part", "start", "n_tokens", "ids", "sizes", "levels"])

        for batch in batches:
            for piece in slices(batch):
                ids, at = coder.encode(piece.column("text"))
                ids = np.insert(ids, at[1:], end_id).astype(np.uint32)
                held.append((piece.column("id"), np.diff(at) + 1, ids))
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield flush()
                    held, start, size = [], start + size, 0
        if held:
            yield flush()

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    (source.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(pack, f"part int, start bigint, n_tokens bigint, ids array<{id_type}>, "
                       "sizes array<int>, levels array<struct<chunks: binary, more: binary, "
                       "ranks: binary>>")
     .write.parquet(path))


def _ids_before(shards: DataFrame) -> DataFrame:
    """``part, before``: the ids of all earlier parts.  One row per task that wrote the file,
    so it is small enough to broadcast at any size."""
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return shards.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(in_order), F.lit(0)).alias("before"))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a token file.

    Returns the id column, ``start`` (how many ids the file holds before the
    document) and ``ids`` (binary, little-endian unsigned 32-bit, with the end
    id).  An empty file gives no rows.
    """
    shards = spark.read.parquet(path)
    id_type = shards.schema["ids"].dataType.elementType.simpleString()
    columns = [id_col, "part", "start", "ids"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                raw = unpack_ids(row.column("levels")[0].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(row.column("sizes").flatten().to_numpy(), dtype=np.int64)
                at = [0, *(4 * ends).tolist()]
                yield pa.RecordBatch.from_arrays([
                    row.column("ids").flatten(),
                    pa.array(np.full(len(ends), row.column("part")[0].as_py(), np.int32)),
                    pa.array(np.append(0, ends[:-1]) + row.column("start")[0].as_py()),
                    pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                ], columns)

    stored = shards.select("ids", "part", "start", "sizes", "levels").mapInArrow(
        unpack, f"`{id_col}` {id_type}, part int, start bigint, ids binary")
    return stored.join(F.broadcast(_ids_before(shards)), "part").select(
        id_col, (F.col("before") + F.col("start")).alias("start"), "ids")


def read_tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``position, token`` for single places of a token file, counted from 0 over the whole file.

    Only shards that hold one of ``positions(position)`` have their ids read, and
    of those a few bytes for each place.  Places outside the file, null ones and
    repeated ones add no rows.
    """
    shards = spark.read.parquet(path)
    placed = shards.select("part", "start", "n_tokens").join(
        F.broadcast(_ids_before(shards)), "part").withColumn("first", F.col("before") + F.col("start"))
    # Shards and places meet by stretches of the file, each of which few shards touch.
    stretches = placed.where("n_tokens > 0").withColumn("stretch", F.explode(F.expr(
        f"sequence(first div {SHARD_TOKENS}, (first + n_tokens - 1) div {SHARD_TOKENS})")))
    wanted = positions.select(F.col("position").cast("bigint")).distinct().withColumn(
        "stretch", F.expr(f"position div {SHARD_TOKENS}"))
    asked = (wanted.join(stretches, "stretch")
             .where("position >= first and position < first + n_tokens")
             .groupBy("part", "start", "first").agg(F.collect_list("position").alias("positions")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first, places, levels = (batch.column(c)[k].as_py() for c in ("first", "positions", "levels"))
                yield pa.RecordBatch.from_arrays([
                    pa.array(places, pa.int64()),
                    pa.array([token_at(levels, p - first) for p in places], pa.int64()),
                ], ["position", "token"])

    return shards.select("part", "start", "levels").join(asked, ["part", "start"]).select(
        "first", "positions", "levels").mapInArrow(look_up, "position bigint, token bigint")
