"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads ``{data_dir}/documents.parquet``
(``doc_id``, ``text``, ``lang``, ``source``) whole and returns one row per
document, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import (bpe, jaccard_join, licenses, line_quality, mixing, repeats,
                          surrogates, token_store, top_products, toxicity, whitening)
from edgewise.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode_decode(read_table(spark, data_dir, "documents"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and whether it is kept; its source is its host."""
    return line_quality.judge_documents(read_table(spark, data_dir, "documents"))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token file and read back: place, size and checksum of each."""
    path = f"{new_work_dir(spark, 'token-store')}/tokens"
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their distinct four-word shingles."""
    return jaccard_join.near_duplicates(
        read_table(spark, data_dir, "documents"), size=4, percent=85)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and statements in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from labels outside a held-out third of the documents."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    index = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs, index).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted",
        "evidence")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many it has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_private(docs, count_col="n_entities")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth id."""
    rows = read_table(spark, data_dir, "embeddings")
    return top_products.top_products(rows, rows.where("vec_id % 50 = 0"), k=5)
