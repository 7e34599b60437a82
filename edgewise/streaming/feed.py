"""Streaming versions of the feed jobs.

Pipeline::

    follow feed --(ingest: drop unknown ends, de-duplicate)--> edge table
                 \\--> rejects table
    edge table --(degree counts)--> degree table
    edge table --(hourly counts, 4-day watermark)--> finalised hours
    follow feed --(pair state)--> new friendships

Every query keeps its progress and state in a checkpoint folder, so a
restart neither loses nor repeats rows.  The ingest and hourly queries write
through Spark's file sink, which commits each micro-batch exactly once.  The
degree and friendship queries write one folder per batch id, overwriting that
folder if a batch is replayed; the current degree table is the latest row per
key (:func:`latest_rows`).

De-duplication has no time limit: an event counts once however far behind the
others it arrives.  Its state keeps every event id seen, spread over the state
partitions, so a large feed needs the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FOLLOW_EVENTS_SCHEMA = ("event_id bigint, src bigint, dst bigint, "
                        "followed_at timestamp, received_at timestamp")
EDGE_SCHEMA = "event_id bigint, src bigint, dst bigint, followed_at timestamp"


def read_follow_stream(spark: SparkSession, path: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """The follow feed's Parquet files as a stream, in file order.

    ``path`` is a folder or a glob; ``files_per_batch`` caps each micro-batch.
    """
    reader = spark.readStream.schema(FOLLOW_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, once: bool) -> StreamingQuery:
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_edges(events: DataFrame, edge_path: str, rejects_path: str,
                 checkpoint_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Append clean edge rows to ``edge_path`` and null-end rows to ``rejects_path``.

    Each event id reaches the edge table once, even when it arrives days behind
    the others, or its copy in a later batch or after a restart.  Returns the two running queries.
    """
    known = F.col("src").isNotNull() & F.col("dst").isNotNull()
    edges = (events.where(known)
             .dropDuplicates(["event_id"])
             .select("event_id", "src", "dst", "followed_at"))
    rejects = events.where(~known)
    q_edges = _start(edges.writeStream.format("parquet").outputMode("append")
                     .option("path", edge_path)
                     .option("checkpointLocation", f"{checkpoint_dir}/edges"), once)
    q_rejects = _start(rejects.writeStream.format("parquet").outputMode("append")
                       .option("path", rejects_path)
                       .option("checkpointLocation", f"{checkpoint_dir}/rejects"), once)
    return [q_edges, q_rejects]


def _batch_folders(table_path: str):
    """A foreachBatch writer: each batch's rows into ``batch_id=N``, replaced
    on replay, so a re-run batch never doubles its rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{table_path}/batch_id={batch_id}"))
    return write


def latest_rows(spark: SparkSession, table_path: str, keys: list[str],
                schema: str) -> DataFrame:
    """The current table behind an update-mode stream: per key, the row of
    the highest batch id."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table_path)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
            .drop("_n", "batch_id"))


def degree_counts_stream(edge_rows: DataFrame, table_path: str, checkpoint_dir: str,
                         once: bool = True) -> StreamingQuery:
    """Keep ``id, in_degree, out_degree, degree`` current as edges arrive."""
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(True).alias("outgoing")),
        F.struct(F.col("dst").alias("id"), F.lit(False).alias("outgoing"))))
    counts = (edge_rows.select(ends.alias("e")).select("e.*").groupBy("id")
              .agg(F.count_if(~F.col("outgoing")).alias("in_degree"),
                   F.count_if(F.col("outgoing")).alias("out_degree"))
              .withColumn("degree", F.col("in_degree") + F.col("out_degree")))
    return _start(counts.writeStream.outputMode("update")
                  .foreachBatch(_batch_folders(table_path))
                  .option("checkpointLocation", checkpoint_dir), once)


HOURLY_SCHEMA = "window_start timestamp, n_follows bigint"


def hourly_follows_stream(edge_rows: DataFrame, path: str, checkpoint_dir: str,
                          lateness: str = "4 days", once: bool = True) -> StreamingQuery:
    """Count follows per UTC hour of ``followed_at``, waiting ``lateness``
    for late events.

    Append mode: a window is written to ``path`` (exactly once, by the file
    sink) as soon as the watermark passes its end, i.e. once it can no
    longer change, and its state is then dropped, so state stays bounded.
    """
    counts = (edge_rows.withWatermark("followed_at", lateness)
              .groupBy(F.window("followed_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("n_follows"))
              .select(F.col("window.start").alias("window_start"), "n_follows"))
    return _start(counts.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", checkpoint_dir), once)


def _has_state(spark: SparkSession, checkpoint_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    state = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir}/state")
    fs = state.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(state)


def hourly_follows_table(spark: SparkSession, path: str, checkpoint_dir: str) -> DataFrame:
    """All hourly counts so far: the finalised windows written by
    :func:`hourly_follows_stream` plus the windows still open in its state,
    read with Spark's state data source."""
    done = spark.read.schema(HOURLY_SCHEMA).parquet(path)
    if not _has_state(spark, checkpoint_dir):
        return done
    state = spark.read.format("statestore").load(checkpoint_dir)
    count_field = state.schema["value"].dataType.fieldNames()[0]
    still_open = state.select(F.col("key.window.start").alias("window_start"),
                              F.col("value").getField(count_field).cast("long")
                              .alias("n_follows"))
    return done.unionByName(still_open)


FRIENDSHIP_SCHEMA = "a bigint, b bigint, formed_at timestamp"


def new_friendships_stream(events: DataFrame, path: str, checkpoint_dir: str,
                           once: bool = True) -> StreamingQuery:
    """Emit ``a, b, formed_at`` once per pair when its second direction arrives.

    The state keeps each pair's earliest receipt per direction.  A batch emits
    the pairs it touched that have both, less those that earlier batches
    emitted, into a folder of its own, which a replayed batch replaces.
    """
    forward = F.col("src") < F.col("dst")
    first = (events.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                          & (F.col("src") != F.col("dst")))
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.min(F.when(forward, F.col("received_at"))).alias("there"),
                  F.min(F.when(~forward, F.col("received_at"))).alias("back")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        formed = batch.where(F.col("there").isNotNull() & F.col("back").isNotNull()).select(
            "a", "b", F.greatest("there", "back").alias("formed_at"))
        if batch_id:
            earlier = (batch.sparkSession.read.schema(f"{FRIENDSHIP_SCHEMA}, batch_id bigint")
                       .parquet(path).where(F.col("batch_id") < batch_id))
            formed = formed.join(earlier, ["a", "b"], "left_anti")
        formed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _start(first.writeStream.outputMode("update").foreachBatch(emit)
                  .option("checkpointLocation", checkpoint_dir), once)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for one-shot queries to process everything available, then stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
