"""Byte-pair encoding and decoding by splitting at forced boundaries.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
be merged over, so a text may be cut there and its fragments encoded on their
own: the concatenated ids equal those of the whole text.  Fragments are short
and repeat, so almost all of them come from a table of earlier results.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from edgewise.llm.arrow_text import SPACES, flat_bytes, slices

#: How a byte-level tokenizer splits text before merging, as published with its vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Stands between fragments that are encoded in one call: two code points that are no characters.
SEPARATOR = "\uffff\uffff"
#: Fragments remembered per Python worker; the table is started anew when full.
REMEMBERED = 400_000


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text, read once by the caller and sent to the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encodes texts to ids and back, equal to the tokenizers library's results."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"], split.get("type"), split.get("use_regex"),
                split.get("add_prefix_space"), spec["normalizer"]) != (
                "BPE", "ByteLevel", True, False, None):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        alphabet = _byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {bytes(alphabet[c] for c in token): i
               for token, i in spec["model"]["vocab"].items() if token not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ranks = {token: -1 for token in ids if len(token) == 1}
        for rank, (left, right) in enumerate(merges):
            ranks.setdefault(bytes(alphabet[c] for c in left + right), rank)
        ordered = sorted(ids, key=lambda t: (ranks[t], ids[t]))
        if [ids[t] for t in ordered] != sorted(ids.values()):
            raise ValueError("the vocabulary's ids do not follow its merge order")
        size = max([*ids.values(), *special.values()]) + 1
        self._special, self._separator = set(special), size
        self._core = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ids,
            special_tokens=special | {SEPARATOR: size})
        self.token_bytes = [b""] * size
        for token, i in [*ids.items(), *((s.encode(), i) for s, i in special.items())]:
            self.token_bytes[i] = token
        self._cut = self._boundaries(self.token_bytes)
        self._forget()

    @staticmethod
    def _boundaries(tokens: list[bytes]) -> np.ndarray:
        """By left and right byte: whether a text may be cut between them.

        Besides pairs inside a token, three kinds stay whole because the split
        pattern looks across them: white space and what follows it, anything
        before an apostrophe (contractions), and the bytes of one character.
        """
        cut = np.ones((256, 256), bool)
        for token in tokens:
            for pair in zip(token, token[1:]):
                cut[pair] = False
        cut[[*SPACES, 0x1C, 0x1D, 0x1E, 0x1F], :] = False
        cut[:, [ord("'"), *range(0x80, 0xC0)]] = False
        return cut

    def fragments(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Start of every fragment; documents always start one."""
        cut = self._cut[flat[:-1], flat[1:]]
        lead = np.flatnonzero((flat == 0xC2) | ((flat >= 0xE1) & (flat <= 0xE3)))
        for width, first in ((2, flat[lead] == 0xC2), (3, flat[lead] != 0xC2)):
            after = lead[first] + width - 1  # these characters include wide and special spaces
            cut[after[after < len(cut)]] = False
        starts = np.zeros(len(flat) + 1, bool)
        starts[1:-1] = cut
        starts[offsets] = True
        return np.flatnonzero(starts)

    def _learn(self, keys: list[int | bytes]) -> None:
        """Encode fragments not met before and give each a slot.

        They are encoded in one call, kept apart by a separator that splits
        the text as a special token does.
        """
        pieces = [(key if isinstance(key, bytes) else key.to_bytes(8, "little")[:key >> 56])
                  .decode("utf-8") for key in keys]
        if any(SEPARATOR[0] in piece for piece in pieces):
            each = [self._core.encode(p, allowed_special=self._special, disallowed_special=())
                    for p in pieces]
            ids = np.array(list(itertools.chain(*each)), np.uint32)
            counts = np.array([len(x) for x in each])
        else:
            ids = self._core.encode_to_numpy(SEPARATOR.join(pieces), allowed_special="all")
            gaps = np.flatnonzero(ids == self._separator)
            counts = np.diff(gaps, prepend=-1, append=len(ids)) - 1
            ids = ids[ids != self._separator]
        self._known.update(zip(keys, itertools.count(len(self._known))))
        self._ids = np.concatenate([self._ids, ids])
        self._counts = np.concatenate([self._counts, counts])
        self._first = np.cumsum(self._counts) - self._counts

    def _slots(self, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The slot of every fragment in the table of known fragments.

        A fragment of up to seven bytes is looked up by a number made of its
        bytes and length, once per distinct number; a longer one by its bytes.
        """
        begins, sizes = starts[:-1], np.diff(starts)
        padded = np.concatenate([flat, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(flat) + 1, "<u8", padded, strides=(1,))
        short = np.flatnonzero(sizes < 8)
        size = sizes[short].astype(np.uint64)
        number = eight[begins[short]] & ((np.uint64(1) << (size * np.uint64(8))) - np.uint64(1))
        distinct, inverse = np.unique(number | size << np.uint64(56), return_inverse=True)
        long = np.flatnonzero(sizes >= 8)
        raw = flat.tobytes()
        keys = distinct.tolist() + [
            raw[a:b] for a, b in zip(begins[long].tolist(), starts[long + 1].tolist())]
        if len(self._known) > REMEMBERED:
            self._forget()
        found = list(map(self._known.get, keys))
        if None in found:
            self._learn(list(dict.fromkeys(k for k, slot in zip(keys, found) if slot is None)))
            found = list(map(self._known.__getitem__, keys))
        found = np.array(found, np.int64)
        slots = np.empty(len(begins), np.int64)
        slots[short] = found[:len(distinct)][inverse]
        slots[long] = found[len(distinct):]
        return slots

    def _forget(self) -> None:
        self._known: dict[int | bytes, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._counts = self._first = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (n + 1 offsets)."""
        flat, offsets = flat_bytes(texts)
        if len(flat) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = self.fragments(flat, offsets)
        slots = self._slots(flat, starts)
        counts = self._counts[slots]
        ends = np.cumsum(counts)
        source = np.arange(ends[-1]) + np.repeat(self._first[slots] - ends + counts, counts)
        return self._ids[source], np.append(0, ends)[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that do not form characters become U+FFFD."""
        pieces = map(self.token_bytes.__getitem__, ids.tolist())
        return b"".join(pieces).decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(tokenizer_json: str) -> Codec:
    """One codec per Python worker and vocabulary, kept from task to task."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(tokenizer_json)
    return _codecs[key]


def encode_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer: str | None = None) -> DataFrame:
    """Every document's token ids and the text they decode to.

    Returns the id column, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded``.  Null and empty texts give no ids and an empty text; repeated
    rows are encoded each; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids, at = coder.encode(part.column("text"))
                each = [ids[a:b] for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([x.astype("<u4").tobytes() for x in each]),
                     pa.array([coder.decode(x) for x in each])], [id_col, "ids", "decoded"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"`{id_col}` {id_type}, ids binary, decoded string")
