"""Small made-up documents; the texts, addresses and credentials in them are invented."""

import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

SYLLABLES = ["an", "ber", "co", "dil", "el", "fa", "gor", "hi", "ist", "ju", "ka", "lum"]
#: Extra columns whose names also occur inside the operators.
CLASHING = ["id", "n", "doc", "set", "place", "found", "copies", "surrogates", "component", "part"]


def invented_text(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n_words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """``make_docs([text, ...])``: ids from 0, or ``(id, text, source)`` rows as given."""
    columns = ["doc_id", "text", "source", *CLASHING]
    schema = StructType([StructField(c, StringType() if c in ("text", "source") else LongType())
                         for c in columns])

    def make(rows):
        rows = [r if isinstance(r, tuple) else (k, r, "web") for k, r in enumerate(rows)]
        return spark.createDataFrame([(*r, *[7] * len(CLASHING)) for r in rows], schema)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, a very long text, ties, odd characters, and copies."""
    base = invented_text(1, 300)
    return [None, "", " \n\t ", "word", "a b c", base, base, base.upper(), base + " tail end",
            invented_text(2, 40_000), "same " * 200, "é漢字🙂 " * 50, "x" * 3_000,
            base.replace("an", "on", 1), " wide spaces\x00nul\x1c'll  'S \r\n\r\n"]
