"""Small documents, made up for the tests, with the odd cases that every operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, host string"
WORDS = "the of and to in garden river stone cloud Apple naïve 日本 path-way it's 42 green idea walks slowly home".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def texts() -> list[str | None]:
    passage = sentence(1, 60)
    prose = [sentence(10 + i, 70 + i) for i in range(8)]
    return [
        None,
        "",
        " \t\n ",
        "one",
        "one two",
        *prose,
        prose[0],
        prose[0].upper(),
        prose[1] + " " + passage,
        passage + "\n" + prose[2],
        sentence(2, 30) + "\n" + passage + "\n" + sentence(3, 30),
        "\n".join([sentence(4, 12)] * 5),
        "spam ham eggs " * 40,
        sentence(5, 4000),
        "x" * 30000,
        " non breaking\x1cspaces\x85here " * 20,
    ]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), 7, None) for i, t in enumerate(texts())]
    return rows + [rows[6], (100, texts()[5], None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Null, blank, tiny and very long texts, copies, a repeated row, and columns whose names clash."""
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
