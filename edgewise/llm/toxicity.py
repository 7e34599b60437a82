"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over the terms that tell toxic from
other examples: words; their first letters, which stand for inflected and
compound forms; and either of them used repeatedly, as a term of its own.  The most similar examples by exact cosine vote, weighted by
similarity.  They are found in an inverted index whose posting lists are cut
into blocks of examples with the largest weight of each: a block is scored only
if its bound exceeds the similarities already found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import (NON_ALPHANUMERIC, flat_bytes, mix, prefix_hashes, shingle_sets,
                                     slices, span_hashes, words)
from edgewise.llm.joins import match_ids, saved
from edgewise.session import new_work_dir

#: Labelled rows learnt from; of more, those with the smallest hash of their id.
MAX_EXAMPLES = 6_000
MAX_TERMS = 1_500
#: How many standard errors a term's share among toxic examples must lie above that of others.
MIN_DEVIATION = 5.0
#: A term must occur in this share of the toxic examples, and in three of them at least.
MIN_SHARE = 0.02
NEIGHBOURS = 25
BLOCK = 64
#: A vote of this weight goes to the share of toxic examples among those without any term.
PRIOR_WEIGHT = 0.25
#: Bytes of a word's beginning that make a term.
PREFIXES = (4, 5, 7)
#: Hashes kept of an example to tell near copies, which are this similar at least.
SKETCH = 256
NEAR_COPY = 0.8
#: A term that occurs this often in a text also counts as a repeated term.
REPEATED = 3
CUTOFF = 0.7


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` are in ``sorted_values``, and which of them are there."""
    if len(sorted_values) == 0:
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return place, sorted_values[place] == values


def _terms(texts: pa.Array, among: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """The distinct terms of each text and how often they occur.

    ``text`` numbers the texts in ascending order; ``base`` is the word or
    beginning that a repeated term comes from.  ``among`` limits the bases.
    """
    flat, offsets = flat_bytes(texts)
    w = words(flat, offsets, separators=NON_ALPHANUMERIC)
    of_word = np.repeat(np.arange(len(texts)), w.counts)
    sums, hashes, text = prefix_hashes(flat, fold_case=True), [w.hashes], [of_word]
    for size in PREFIXES:
        long = w.ends - w.starts > size
        starts = w.starts[long]
        hashes.append(mix(span_hashes(sums, starts, starts + size) + np.uint64(size)))
        text.append(of_word[long])
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    if among is not None:
        known = _find(among, hashes)[1]
        hashes, text = hashes[known], text[known]
    own = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, first, count = np.unique(own, return_index=True, return_counts=True)
    again = count >= REPEATED
    base = np.concatenate([hashes[first], hashes[first[again]]])
    term = np.concatenate([hashes[first], mix(hashes[first[again]] + np.uint64(REPEATED))])
    text = np.concatenate([text[first], text[first[again]]])
    order = np.argsort(text, kind="stable")
    return {"text": text[order], "base": base[order], "term": term[order],
            "n": np.concatenate([count, count[again]])[order]}


def _sketches(texts: pa.Array) -> list[np.ndarray]:
    """The smallest hashes of each text's distinct runs of five words, at most ``SKETCH``."""
    return [shingles[:SKETCH] for shingles in shingle_sets(words(*flat_bytes(texts)), 5)]


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated Jaccard similarity of two texts by their sketches."""
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    both = np.union1d(a, b)[:SKETCH]
    return np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both)


def _without_near_copies(ids: list, sketches: dict) -> list:
    """``ids`` in order, without those alike to an earlier one with the same smallest hash."""
    kept, families = [], {}
    for i in ids:
        family = families.setdefault(int(sketches[i][0]) if len(sketches[i]) else None, [])
        if not any(_likeness(sketches[i], other) >= NEAR_COPY for other in family):
            family.append(sketches[i])
            kept.append(i)
    return kept


def _document_counts(docs: DataFrame, text_col: str, names: np.ndarray,
                     bases: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each of the sorted terms occurs, and how many there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(names) + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for part in slices(batch):
                place, known = _find(names, _terms(part.column("text"), bases)["term"])
                counts += np.bincount(place[known], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["term", "n"])

    total = (docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, "term bigint, n bigint")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(names) + 1, np.int64)
    counts[total["term"].to_numpy()] = total["n"].to_numpy()
    return counts[:-1], int(counts[-1])


@dataclass
class ExampleIndex:
    """Posting lists of the examples: ``weights[term, example]``, in blocks of examples."""

    terms: np.ndarray
    bases: np.ndarray
    idf: np.ndarray
    ids: list
    toxic: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    prior: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines, best first; ties by example order."""
        bounds = weights @ self.block_max[terms]
        best, score = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for block in np.argsort(-bounds, kind="stable"):
            full = len(best) == NEIGHBOURS
            if bounds[block] <= 0 or full and bounds[block] < score[-1] - 1e-6:
                break
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            cosines = weights @ self.weights[terms, own]
            near = np.flatnonzero(cosines > 0)
            best = np.append(best, near + block * BLOCK)
            score = np.append(score, cosines[near])
            order = np.lexsort((best, -score))[:NEIGHBOURS]
            best, score = best[order], score[order]
        return best, score

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list]]:
        """Each text's share of toxic votes, and the ids of the examples that voted."""
        found = _terms(texts, self.bases)
        place, known = _find(self.terms, found["term"])
        of, term, count = found["text"][known], place[known], found["n"][known]
        scores, evidence = np.full(len(texts), self.prior), [[] for _ in range(len(texts))]
        cuts = np.searchsorted(of, np.arange(len(texts) + 1))
        for k in np.unique(of):
            own = slice(cuts[k], cuts[k + 1])
            weights = (1 + np.log(count[own])) * self.idf[term[own]]
            weights = (weights / np.linalg.norm(weights)).astype(np.float32)
            near, similar = self.nearest(term[own], weights)
            scores[k] = ((similar @ self.toxic[near] + PRIOR_WEIGHT * self.prior)
                         / (similar.sum() + PRIOR_WEIGHT))
            evidence[k] = [self.ids[i] for i in near]
        return np.clip(scores, 0, 1), evidence


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ExampleIndex:
    """Index up to ``MAX_EXAMPLES`` labelled documents (rows with a null label are left out).

    Of near copies one is an example; else their common words would look toxic.
    How rare a term is counts over all of ``docs``.
    """
    rows = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).cast("int").alias("toxic"))
    rows = rows.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
    rows = {r["id"]: r["toxic"] for r in rows.collect()}
    spark = docs.sparkSession
    work = new_work_dir(spark, "toxicity")
    id_type = labels.select(F.col(id_col).alias("id")).schema

    def table(ids: dict) -> DataFrame:
        return spark.createDataFrame(list(ids.items()), id_type.fromJson(id_type.jsonValue()).add(
            "toxic", "integer"))

    examples = match_ids(docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string")
                                     .alias("text")), "doc", table(rows).select("id"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _terms(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(found["text"])),
                     pa.array(found["base"].view(np.int64)), pa.array(found["term"].view(np.int64)),
                     pa.array(found["n"])], ["doc", "base", "term", "n"])

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array([s.tobytes() for s in _sketches(part.column("text"))],
                                                  pa.binary())], ["doc", "sketch"])

    kind = examples.schema["doc"].dataType.simpleString()
    examples = saved(examples, f"{work}/examples")
    found = saved(examples.mapInArrow(terms, f"doc {kind}, base bigint, term bigint, n bigint"),
                  f"{work}/terms")
    sketch = {r["doc"]: np.frombuffer(r["sketch"], np.uint64) for r in examples.mapInArrow(
        sketches, f"doc {kind}, sketch binary").dropDuplicates(["doc"]).collect()}
    rows = {i: rows[i] for i in _without_near_copies([i for i in rows if i in sketch], sketch)}
    found = (found.groupBy("doc", "base", "term").agg(F.max("n").alias("n"))
             .join(F.broadcast(table(rows)), F.col("doc") == F.col("id")).drop("id"))
    positive = sum(rows.values())
    negative = len(rows) - positive
    share = F.col("df") / len(rows) if rows else F.lit(0.0)
    spread = F.sqrt(share * (1 - share) * (1 / max(positive, 1) + 1 / max(negative, 1)))
    deviation = (F.col("hits") / max(positive, 1)
                 - (F.col("df") - F.col("hits")) / max(negative, 1)) / spread
    vocabulary = (found.groupBy("base", "term")
                  .agg(F.count("*").alias("df"), F.sum("toxic").alias("hits"))
                  .where((F.col("hits") >= max(3, MIN_SHARE * positive)) & (share < 1)).where(deviation >= MIN_DEVIATION)
                  .orderBy(deviation.desc(), "term").limit(MAX_TERMS).select("term", "base"))
    vocabulary = [tuple(r) for r in vocabulary.collect()]
    known = spark.createDataFrame([(t,) for t, _ in vocabulary], "term bigint")
    postings = found.join(F.broadcast(known), "term").select("doc", "term", "n").toArrow()

    names = np.sort(np.array([t for t, _ in vocabulary], np.int64).view(np.uint64))
    bases = np.unique(np.array([b for _, b in vocabulary], np.int64).view(np.uint64))
    df, n_docs = _document_counts(docs, text_col, names, bases)
    idf = np.log((1 + n_docs) / (1 + df)) + 1
    voting = set(postings["doc"].to_pylist())
    ids = [i for i in rows if i in voting]  # in order of hash, so that ties fall evenly
    number = {i: k for k, i in enumerate(ids)}
    weights = np.zeros((len(names), -(-len(ids) // BLOCK) * BLOCK), np.float32)
    term = np.searchsorted(names, postings["term"].to_numpy().view(np.uint64))
    example = np.array([number[i] for i in postings["doc"].to_pylist()], np.int64)
    weights[term, example] = (1 + np.log(postings["n"].to_numpy().astype(float))) * idf[term]
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
    without = [toxic for i, toxic in rows.items() if i not in number]
    return ExampleIndex(
        names, bases, idf, ids, np.array([rows[i] for i in ids] + [0] * (weights.shape[1] - len(ids)),
                                  np.float32),
        weights, weights.reshape(len(names), weights.shape[1] // BLOCK, BLOCK).max(axis=2),
        sum(without) / len(without) if without else 0.0)


def score_documents(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1), ``predicted`` (1 from ``CUTOFF`` on) and ``evidence``.

    ``evidence`` lists the ids of the examples that voted, nearest first.  A
    text without any known term, as a null or empty one, has the score of the
    examples without one.  Repeated rows are scored each; no other column is
    read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores, evidence = shared.value.score(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(scores),
                     pa.array((scores >= CUTOFF).astype(np.int32)),
                     pa.array(evidence, pa.list_(part.column("id").type))],
                    [id_col, "score", "predicted", "evidence"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int, "
                                    f"evidence array<{kind}>")


def held_out(id_column: Column) -> Column:
    """Whether a document is kept apart from learning: one third, by a checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))
