import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgewise.llm import bpe, token_store


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_fragments_encode_like_the_whole_text(tokenizer):
    """Random strings of characters that the split pattern treats specially."""
    codec = bpe.Codec(bpe.read_tokenizer())
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", " ", " ", "　", "é", "the",
             "Word", "12", "!", "?", "<|endoftext|>", "<|", "漢字", "🙂", "\x85", "\x1c", "\r\n",
             "'d", "￿￿", "￿", "ſ", "_", "..", "́"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(5_000)]
    ids, at = codec.encode(pa.array(texts))
    for text, a, b in zip(texts, at, at[1:]):
        assert ids[a:b].tolist() == ids_of(tokenizer, text), repr(text)
        assert codec.decode(ids[a:b]) == tokenizer.decode(ids[a:b].tolist(),
                                                          skip_special_tokens=False)


def test_documents_round_trip(make_docs, odd_texts, tokenizer):
    rows = bpe.encode_decode(make_docs(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids_of(tokenizer, odd_texts[r.doc_id])
        assert r.decoded == (odd_texts[r.doc_id] or "")
    assert bpe.encode_decode(make_docs([])).count() == 0


def test_token_file_keeps_order_and_ids(spark, make_docs, odd_texts, tokenizer, scratch):
    rows = [(100 - k, t, "web") for k, t in enumerate(odd_texts)] + [(None, "no id", "web")]
    token_store.write_tokens(make_docs(rows), f"{scratch}/tokens", end_id=0)
    start = 0
    found = {r.doc_id: r for r in token_store.read_tokens(spark, f"{scratch}/tokens").collect()}
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        want = [*ids_of(tokenizer, text), 0]
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == want
        assert found[doc_id].start == start
        start += len(want)
    token_store.write_tokens(make_docs([]), f"{scratch}/none")
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("high", [1, 256, 70_000, 2**32])
def test_any_token_is_read_alone(high):
    ids = np.random.default_rng(5).integers(0, high, 2_000).astype(np.uint32)
    levels = token_store.pack_ids(ids)
    assert np.array_equal(token_store.unpack_ids(levels), ids)
    assert [token_store.token_at(levels, k) for k in range(len(ids))] == ids.tolist()


def test_places_of_a_token_file(spark, make_docs, scratch, monkeypatch):
    """Each shard spans many stretches here; places outside the file have no token."""
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 50)
    texts = [f"word {k} of the made-up text " * (1 + k % 5) for k in range(30)] + ["long " * 400, "", None]
    token_store.write_tokens(make_docs(texts), f"{scratch}/tokens")
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(
        token_store.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)])
    places = [*range(0, len(ids), 3), len(ids) - 1, 3, None, -1, len(ids), 10**12]
    asked = spark.createDataFrame([(p,) for p in places], "position bigint")
    found = sorted(map(tuple, token_store.read_tokens_at(spark, f"{scratch}/tokens", asked).collect()))
    want = sorted({p for p in places if p is not None and 0 <= p < len(ids)})
    assert found == [(p, int(ids[p])) for p in want]
