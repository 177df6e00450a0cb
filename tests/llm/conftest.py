"""Small document tables, made up for the tests, with every kind of odd row."""

from __future__ import annotations

import random

import pytest

# Columns beyond the usual ones, named like the operators' own.
COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "row string, id int, size int, code string, component int, secrets string, copies int, key int, at string"
)
EXTRA = ("r", 1, 2, "c", 3, "s", 4, 5, "a")


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "A b", "x" * 70_000, words(rng, 9_000), texts[0], texts[1] + " more"]
    rows = [
        (i, t, "en", rng.choice(["a", "b", "é", "", None]), len(t or ""), *EXTRA) for i, t in enumerate(texts)
    ]
    return [*rows, rows[0], rows[5], (None, "no id", None, None, None, *EXTRA)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
