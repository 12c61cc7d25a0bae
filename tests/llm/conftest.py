"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Null and empty texts, a null id and source, copies, near copies, a repeated row, a long text, odd white space."""
    base = _words(1, 400)
    texts = [(1, base), (2, base), (3, base.replace(" ", "\n", 3)), (4, base + " tail"), (5, None), (6, ""), (7, " \t\n"), (8, "one"),
             (9, _words(2, 6000)), (9, _words(2, 6000)), (None, _words(3, 50)), (10, "again and again " * 60), (11, "héé  日本 ß\x1c\n\n x \U0001f600"),
             (12, _words(4, 120) + base[:700]), (13, "<|endoftext|> don't  stop\r\n now"), *((20 + i, _words(20 + i, 30 * i)) for i in range(25))]
    return [(i, t, "en", None if i == 8 else f"s{(i or 0) % 4}", "x", "y") for i, t in texts]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
