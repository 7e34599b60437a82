"""Licence scans by diagonal voting.

Every run of two words of every document is joined to the runs of the licence
templates.  A hit votes for the diagonal on which the template would lie, its
place in the document less its place in the template.  A phrase that is there
word for word gets all its votes on one diagonal; a statement with words added
or left out gets them on neighbouring ones, which are merged into a span and
accepted if the span covers enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import (NON_ALPHANUMERIC, flat_bytes, slices, word_windows, words)

GRAM = 2
#: Names that stand for a licence wherever their words are consecutive.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Statements recognised also when a few words differ.
STATEMENTS = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted": "bsd",
    "you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "gnu free documentation license": "gfdl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons zero": "cc0",
    "cc0 1 0 universal": "cc0",
    "license identifier apache 2 0": "apache",
    "license identifier mit": "mit",
    "license identifier isc": "isc",
    "license identifier gpl 2 0": "gpl",
    "license identifier gpl 3 0": "gpl",
    "license identifier bsd 2 clause": "bsd",
    "license identifier bsd 3 clause": "bsd",
    "license identifier mpl 2 0": "mpl",
    "license identifier epl 2 0": "epl",
    "license identifier cc0 1 0": "cc0",
}
#: Diagonals this close belong to one span.
SLACK = 3
#: Share of a statement's word pairs that a span must cover.
MIN_COVER = 0.8

#: Ends every document's list of runs and joins to a template of its own, so that a document
#: without any hit still has a row.
_END = np.int64(1)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word counts, hashes of all runs of words, and where each text's runs begin."""
    w = words(*flat_bytes(texts), separators=NON_ALPHANUMERIC)
    index, hashes = word_windows(w, GRAM)
    return w.counts, hashes.view(np.int64), np.searchsorted(index, w.first)


def _templates(spark: SparkSession, phrases: dict[str, str],
               statements: dict[str, str]) -> DataFrame:
    rows = [(int(_END), -1, 0, 0, None, False)]
    both = [(t, label, True) for t, label in phrases.items()]
    both += [(t, label, False) for t, label in statements.items()]
    _, hashes, first = _runs(pa.array([t for t, _, _ in both]))
    for k, (_, label, exact) in enumerate(both):
        own = hashes[first[k]:first[k + 1]].tolist()
        rows += [(h, k, place, len(own), label, exact) for place, h in enumerate(own)]
    return spark.createDataFrame(
        rows, "run bigint, template int, place int, runs int, label string, exact boolean")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES,
                  statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """The licences each document names or states.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case; templates are given in that form and have two words or more.  Returns
    the id column, ``n_words``; ``n_base``, ``first_word`` and ``last_word``
    (places of ``phrases``: how many, first and last start, null if none);
    ``base_labels`` and ``labels`` (of phrases alone, of both; distinct,
    sorted, joined by commas); ``score`` (best share of a template covered, 0
    without a licence) and ``spans`` (label, start and end word of each).  Null
    and empty texts have no words; repeated rows are scanned each.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                count, hashes, first = _runs(part.column("text"))
                hashes = np.insert(hashes, first[1:], _END)
                ends = pa.array((first + np.arange(len(first))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(count.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(hashes))], ["id", "n_words", "runs"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    # The templates are a parameter, so their table is small at any size of the corpus.
    templates = F.broadcast(_templates(docs.sparkSession, phrases, statements))
    hits = (source.mapInArrow(runs, f"id {id_type}, n_words bigint, runs array<bigint>")
            .withColumn("row", F.monotonically_increasing_id())
            .select("row", "id", "n_words", F.posexplode("runs").alias("at", "run"))
            .join(templates, "run"))

    document = ["row", "id", "n_words"]
    template = ["template", "label", "exact", "runs"]
    diagonals = (hits.withColumn("diagonal", F.col("at") - F.col("place"))
                 .groupBy(*document, *template, "diagonal")
                 .agg(F.collect_set("place").alias("places")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(
        F.col("exact"), 0).otherwise(SLACK)
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int"))
                                  .over(order))
             .groupBy(*document, *template, "span")
             .agg(F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
                  F.max(F.col("diagonal") + F.array_max("places") + GRAM - 1).alias("end"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered")))
    cover = F.col("covered") / F.col("runs")
    accepted = F.col("label").isNotNull() & (cover >= F.when(F.col("exact"), 1.0)
                                             .otherwise(MIN_COVER))
    base = accepted & F.col("exact")

    def joined(condition):
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(accepted).alias("labels"),
        F.coalesce(F.max(F.when(accepted, cover)), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(accepted, F.struct("start", "end", "label"))))
        .alias("spans"),
    ).drop("row").withColumnRenamed("id", id_col)
