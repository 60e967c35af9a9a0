"""Small made-up documents with odd cases, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

from tests import conftest as shared

spark = shared.spark
SCHEMA = "doc_id long, text string, lang string, source string, size string, node int"

WORDS = "the of and to in that is was for with river stone light green winter paper garden music".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Nulls in every column, repeated rows and ids, empty, blank and long texts, near copies."""
    base = prose(1, 200)
    texts = [prose(i, 20 + 13 * i) for i in range(30)]
    texts += [base, base, edited(base, [5]), edited(base, [5, 150]), base.upper(), base + "\n"]
    texts += [None, "", " \n\t ", "one", "one two", "Été 中文 \U0001f600  x", "x" * 9000, prose(7, 9000)]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", "é", None)[i % 4], "9", i) for i, t in enumerate(texts)]
    rows += [rows[30], rows[36], (3, "another text for id three", None, None, None, None)]
    return rows + [(None, base, "en", "a", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark):
    """The odd rows; ``size`` and ``node`` clash with names that operators use themselves."""
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
