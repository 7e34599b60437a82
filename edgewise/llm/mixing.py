"""Mixing sources to target weights by systematic sampling.

Every source has a target size.  Within a source each document expects the same
number of copies, target over source size.  The expected copies are summed up
along the source's documents, one random offset is added, and a document is
taken once for every whole number its stretch of the sum crosses.  Neighbours
are alike in size, so what is taken is spread over all sizes and its total comes
near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.session import new_work_dir

#: Source weights in order of name, repeated as often as needed.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    The sources, by name with null last, have the weights in turn and share
    ``share`` times the size of all.  No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    # In order of the level at which a source reaches its limit, those before it have theirs.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = (F.sum("source_size").over(Window.partitionBy()) * share
            - F.sum("limit").over(by_level) + F.col("limit"))
    open_weight = (F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_level)
                   + F.col("weight"))
    levels = limited.withColumn("level", left / open_weight)
    # The level rises up to the first source that stays below its limit, and falls after it.
    final = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(
        "limit", final * F.col("weight")).alias("target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
             most: float = 2.0, seed: int = 42) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns the id column, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``, one row per id and source: rows with the same
    id and source are taken together, and ``size`` is their sum.  A null text
    has size 0; a null source is a source of its own; an empty table gives no
    rows.  The same input and seed give the same plan.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mixing")
    (docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                 word_count(docs[text_col]).alias("size"))
     .groupBy("id", "source").agg(F.sum("size").alias("size"))
     .write.parquet(f"{work}/sizes"))
    # Half of the documents in rising order of size, then the rest in falling order: both
    # ends are short documents, so what the offset adds or leaves out there is small.
    draw = F.xxhash64(F.lit(seed), "id")
    order = [draw > 0, F.when(draw > 0, -F.col("size")).otherwise(F.col("size")), draw, F.col("id")]
    (spark.read.parquet(f"{work}/sizes").repartitionByRange("source", *order)
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{work}/placed"))
    placed = spark.read.parquet(f"{work}/placed")

    # Cells: the documents of one source in one part of the order, a few per written part.
    cells = placed.groupBy("source", "part").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"))
    totals = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    rates = source_targets(totals, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", offset.alias("offset"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(F.lit(0.0)).alias("rate"))
    cells = (cells.select("source", F.col("part").alias("of_part"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
             .join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("source"))

    here = Window.partitionBy("part", "source").orderBy(*order)
    numbered = placed.withColumn("place", F.row_number().over(here))
    place = F.col("before") + F.col("place")
    crossed = (F.floor(place * F.col("rate") + F.col("offset"))
               - F.floor((place - 1) * F.col("rate") + F.col("offset")))
    return numbered.join(cells, (F.col("part") == F.col("of_part"))
                         & F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        crossed.cast("int").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", **options) -> DataFrame:
    """The mixed documents: each row as often as :func:`mix_plan` takes it."""
    plan = mix_plan(docs, id_col, text_col, source_col, **options).where("copies > 0").select(
        F.col(id_col).alias("taken_id"), F.col("source").alias("taken_source"),
        F.sequence(F.lit(1), "copies").alias("taken_copies"))
    taken = docs.join(plan, docs[id_col].eqNullSafe(plan["taken_id"])
                      & docs[source_col].eqNullSafe(plan["taken_source"]))
    names = {f"c{k}": c for k, c in enumerate(docs.columns)}
    return (taken.select(*(docs[c].alias(k) for k, c in names.items()),
                         F.explode(plan["taken_copies"]))
            .select(*(F.col(k).alias(c) for k, c in names.items())))
