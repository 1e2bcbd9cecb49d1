"""Small documents made up for these tests, with the odd cases every operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, kept string, copies int"


def made_up_rows() -> list[tuple]:
    """Texts with exact and near copies, a hot source, nulls, blanks, repeated rows and a very
    long text. The last three columns clash with names that operators use."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé ßñ'.", k=rng.randint(2, 9))).replace(" ", "") or "a" for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        texts.append(" ".join(words))
        if rng.random() < 0.4:
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(changed))
        if rng.random() < 0.3:
            texts.append("\n ".join(words))
    texts += [None, "", "", " \t\n", "one", "one two", " ".join(rng.choices(vocabulary, k=30_000)), "x" * 3_000]
    texts += ["the same text that very many rows of this table hold"] * 40
    sources = ["hot"] * 5 + ["b", "c", None]
    rows = [(i, t, "en", rng.choice(sources), len(t or ""), 7, "x", None) for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, "a row without an id", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def made_up(spark):
    rows = made_up_rows()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
