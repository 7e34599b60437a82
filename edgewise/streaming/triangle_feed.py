"""Triangle counts of every account, kept current as follow events arrive.

A batch adds its new links to a table of links, and the triangles that they
close to a table of counts.  Only triangles with a new link are looked for, so a
batch costs what its own links close and not what the whole graph holds.  A pair
that is linked already changes nothing, which makes redelivered events harmless
in any batch without remembering their ids.

Both tables are folders with one part per batch.  A replayed batch replaces its
part, so a restart neither loses nor repeats a link.  Every
:data:`BATCHES_PER_PART` batches a part also takes over all that came before it,
which bounds how many parts are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewise.operators.graph import edge_ends, link_degrees

#: Batches after which one part takes over all earlier ones.
BATCHES_PER_PART = 20
LINK_SCHEMA = "u bigint, v bigint"
COUNT_SCHEMA = "id bigint, n_triangles bigint"


def _parts(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """The rows of a table as they were before batch ``before``."""
    if not before:
        return spark.createDataFrame([], schema)
    whole = (before - 1) // BATCHES_PER_PART * BATCHES_PER_PART
    return spark.read.schema(schema).parquet(
        *(f"{path}/batch_id={k}" for k in range(whole, before)))


def closed_triangles(new: DataFrame, links: DataFrame) -> DataFrame:
    """``a, b, c`` of every triangle of ``links(u, v, is_new)`` with a side in ``new(u, v)``.

    Each new link looks for common neighbours among those of its end with fewer
    of them.  A triangle with several new sides is found from each, and kept only
    where it is found from the first of them.
    """
    ends = link_degrees(links)
    by_end = links.select(F.explode(F.array(
        F.struct(F.col("u").alias("x"), F.col("v").alias("z"), "is_new"),
        F.struct(F.col("v").alias("x"), F.col("u").alias("z"), "is_new"))).alias("e")).select("e.*")
    sized = (new.join(ends.select(F.col("id").alias("u"), F.col("k").alias("ku")), "u")
             .join(ends.select(F.col("id").alias("v"), F.col("k").alias("kv")), "v"))
    fewer = F.col("ku") <= F.col("kv")
    wedges = (sized.select(F.when(fewer, F.col("u")).otherwise(F.col("v")).alias("x"),
                           F.when(fewer, F.col("v")).otherwise(F.col("u")).alias("y"))
              .join(by_end, "x").where("z <> y"))

    def pair(p: str, q: str):
        return F.struct(F.least(p, q), F.greatest(p, q))

    third = links.select(F.col("u").alias("p"), F.col("v").alias("q"), F.col("is_new").alias("third_new"))
    closed = wedges.join(third, (F.least("y", "z") == F.col("p")) & (F.greatest("y", "z") == F.col("q")))
    first = ((~F.col("is_new") | (pair("x", "y") < pair("x", "z")))
             & (~F.col("third_new") | (pair("x", "y") < pair("y", "z"))))
    corners = F.sort_array(F.array("x", "y", "z"))
    return closed.where(first).select(*(corners[k].alias(c) for k, c in enumerate("abc")))


def _count_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's links to the tables below ``path``."""
    spark = batch.sparkSession
    links_path, counts_path, touched_path = (f"{path}/{t}" for t in ("links", "counts", "touched"))
    part = f"batch_id={batch_id}"
    # The batch's own pairs are written first, so that its events are read once.
    batch.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct(
        ).write.mode("overwrite").parquet(f"{touched_path}/{part}")
    touched = spark.read.schema(LINK_SCHEMA).parquet(f"{touched_path}/{part}")
    known = _parts(spark, links_path, LINK_SCHEMA, batch_id)
    new = touched.where("u < v").join(known, ["u", "v"], "left_anti")
    takes_over = batch_id % BATCHES_PER_PART == 0
    (known.unionByName(new) if takes_over else new).write.mode("overwrite").parquet(f"{links_path}/{part}")

    new = spark.read.schema(LINK_SCHEMA).parquet(f"{links_path}/{part}")
    if takes_over:
        new = new.join(known, ["u", "v"], "left_anti")
    links = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    counts = closed_triangles(new, links).select(
        F.explode(F.array("a", "b", "c")).alias("id"), F.lit(1).cast("bigint").alias("n_triangles"))
    seen = edge_ends(touched.toDF("src", "dst")).select("id", F.lit(0).cast("bigint").alias("n_triangles"))
    counts = counts.unionByName(seen)
    if takes_over:
        counts = counts.unionByName(_parts(spark, counts_path, COUNT_SCHEMA, batch_id))
    counts.groupBy("id").agg(F.sum("n_triangles").alias("n_triangles")).write.mode(
        "overwrite").parquet(f"{counts_path}/{part}")


def triangle_counts_stream(events: DataFrame, path: str, checkpoint_dir: str,
                           once: bool = True) -> StreamingQuery:
    """Keep the number of triangles through every account current below ``path``.

    ``events`` are follow events in any order; those with an unknown end are left
    out.  Read the counts with :func:`triangle_counts_table`.
    """
    known = events.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    writer = (known.select("src", "dst").writeStream.foreachBatch(partial(_count_batch, path))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if once else writer).start()


def triangle_counts_table(spark: SparkSession, path: str) -> DataFrame:
    """``id, n_triangles`` after the last finished batch, accounts without triangles included."""
    rows = spark.read.schema(f"{COUNT_SCHEMA}, batch_id bigint").parquet(f"{path}/counts")
    last = rows.agg(F.max("batch_id")).first()[0] or 0
    return (rows.where(F.col("batch_id") >= last // BATCHES_PER_PART * BATCHES_PER_PART)
            .groupBy("id").agg(F.sum("n_triangles").alias("n_triangles")))
