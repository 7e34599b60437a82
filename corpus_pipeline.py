"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents its
predecessor kept, and returns a DataFrame that is written and read again as
the next one's input.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import bpe, jaccard_join, mixing, surrogates, toxicity
from edgewise.llm.joins import match_ids, saved
from edgewise.session import new_work_dir


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, which tells rows apart by id and text and is never null.

    Rows are in order of their ids, those without one last.
    """
    return docs.withColumn("row", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither their own label nor the nearest labelled examples mark as toxic."""
    work = new_work_dir(spark, "pipeline")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    index = toxicity.fit(docs, labels)
    index = replace(index, ids=[None] * len(index.ids))  # which examples voted is not needed
    rows = with_row(docs)
    scores = toxicity.score_documents(rows, index, id_col="row")
    rejected = saved(scores.where("predicted = 1").select(F.col("row").alias("id")).distinct(),
                     f"{work}/toxic")
    labelled = saved(labels.where("toxic = 1").select(F.col("doc_id").alias("id")).distinct(),
                     f"{work}/labelled")
    kept = match_ids(rows, "row", rejected, "left_anti").drop("row")
    return match_ids(kept, "doc_id", labelled, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of every group of near copies."""
    work, rows = new_work_dir(spark, "pipeline"), with_row(docs)
    found = saved(jaccard_join.near_duplicates(rows, id_col="row", size=5, percent=80),
                  f"{work}/found")
    copies = saved(found.where("component_id <> row").select(F.col("row").alias("id")).distinct(),
                   f"{work}/copies")
    kept = match_ids(rows, "row", copies, "left_anti")
    repeated = saved(found.where("component_id = row and n_shingles > 0").groupBy(
        F.col("row").alias("id")).count().where("count > 1").select("id"), f"{work}/repeated")
    if not repeated.isEmpty():
        kept = match_ids(kept, "row", repeated, "left_anti").union(
            match_ids(kept, "row", repeated).dropDuplicates(["row"]))
    return kept.drop("row")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts."""
    return surrogates.replace_private(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document taken, and the text they decode to."""
    return bpe.encode_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the corpus in ``{sf_dir}/documents.parquet``."""
    work = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
