import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from edgewise.llm import imatch, toxicity
from tests.llm.conftest import invented_text

INSULTS = ["blorp", "snarg", "wexit", "drubble"]  # invented words that mark a text as toxic


def labelled(n, first=0):
    draw, rows = random.Random(first), []
    for k in range(first, first + n):
        words = invented_text(k, 60).split()
        toxic = k % 5 == 0
        for _ in range(4 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", "ly"]))
        rows.append((k, " ".join(words), toxic))
    return rows


def index_of(spark, make_docs, rows):
    labels = spark.createDataFrame([(k, int(t)) for k, _, t in rows] + [(9_999, None)],
                                   "doc_id bigint, toxic int")
    return toxicity.fit(make_docs([(k, text, "web") for k, text, _ in rows]), labels)


def test_unseen_documents_are_scored_right(spark, make_docs, odd_texts):
    index = index_of(spark, make_docs, labelled(300))
    unseen = labelled(200, first=1_000)
    docs = make_docs([(k, t, "web") for k, t, _ in unseen] + odd_texts)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, index).collect()}
    right = sum(found[k].predicted == toxic for k, _, toxic in unseen)
    assert right >= 0.97 * len(unseen)
    assert all(found[k].predicted == 0 and 0 <= found[k].score <= 1
               for k in range(len(unseen), len(unseen) + len(odd_texts)))
    assert all(found[k].evidence for k, _, toxic in unseen if toxic)


def test_neighbours_equal_those_by_all_cosines(spark, make_docs):
    index = index_of(spark, make_docs, labelled(400))
    draw = np.random.default_rng(2)
    for _ in range(50):
        terms = draw.choice(len(index.terms), min(4, len(index.terms)), replace=False)
        weights = draw.random(len(terms)).astype(np.float32)
        near, similar = index.nearest(terms, weights / np.linalg.norm(weights))
        cosines = weights / np.linalg.norm(weights) @ index.weights[terms]
        best = np.sort(cosines[cosines > 0])[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(similar, best, atol=1e-5)
        assert np.allclose(cosines[near], similar, atol=1e-5)


def test_nothing_to_learn_from(spark, make_docs):
    index = index_of(spark, make_docs, [])
    rows = toxicity.score_documents(make_docs(["some text", None]), index).collect()
    assert [r.score for r in rows] == [0.0, 0.0]


def test_fingerprints_tell_edited_from_other_texts(make_docs, odd_texts):
    texts = [invented_text(k, 200) for k in range(60)] + [t for t in odd_texts if t is not None]
    shares = imatch.term_shares(make_docs([*texts, None]))
    edited = [" ".join(t.split()[:100] + invented_text(500 + k, 100).split())
              for k, t in enumerate(texts)]
    first, again, half = (imatch.fingerprints(pa.array(x), shares)
                          for x in (texts, list(texts), edited))
    assert first == again
    near = [imatch.alike(a, b) for a, b in zip(first[:60], half)]
    far = [imatch.alike(a, b) for a, b in zip(first[:59], first[1:60])]
    assert np.mean(near) > np.mean(far) + 0.1
    assert imatch.fingerprints(pa.array([None, ""]), shares)[0] == imatch.fingerprints(
        pa.array([""]), shares)[0]
    assert imatch.term_shares(make_docs([])).sum() == 0


def test_pipeline_over_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "ids", "decoded"]
    kept = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").count()
    assert labels and 100 < len(kept) < 200


def test_only_near_copies_among_examples_are_merged(make_docs):
    """Texts that share a passage and its smallest hash stay apart; copies with a word changed do not."""
    shared = invented_text(1, 100)
    texts = [shared + " " + invented_text(k, 100) for k in range(2, 12)]
    texts += [texts[0], texts[0] + " more", "", None, "two words"]
    sketches = dict(enumerate(toxicity._sketches(pa.array(texts))))
    assert toxicity._without_near_copies(list(range(len(texts))), sketches) == [*range(10), 12, 14]


def test_rarity_counts_over_all_documents(spark, make_docs):
    rows = labelled(300)
    more = [(k, "blorp " + invented_text(k, 20), "web") for k in range(5_000, 5_200)]
    labels = spark.createDataFrame([(k, int(t)) for k, _, t in rows], "doc_id bigint, toxic int")
    docs = [(k, text, "web") for k, text, _ in rows]
    terms = toxicity._terms(pa.array(["blorp"]))["term"]  # the word and its first four letters
    few, many = (toxicity.fit(make_docs(d), labels) for d in (docs, docs + more))
    for index, among in ((few, docs), (many, docs + more)):
        n = np.array([sum("blorp" in text for _, text, _ in among),
                      sum("blorp" in text.split() for _, text, _ in among)])
        place, known = toxicity._find(index.terms, terms)
        assert known.all()
        assert np.allclose(np.sort(index.idf[place]), np.log((1 + len(among)) / (1 + n)) + 1)
