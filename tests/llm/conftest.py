"""Small documents and vectors made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, bucket string"

WORDS = {
    "en": "the house and water with green over under river morning letter garden never would because thing other".split(),
    "de": "der und nicht wasser haus grün über fluss morgen brief garten niemals würde weil ding andere schön".split(),
}


def sentence(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "ing"]) for _ in range(words))


def texts() -> list[str | None]:
    """Plain, copied and nearly copied texts, shared lines, and empty, blank, null and very long ones."""
    rng = random.Random(5)
    plain = [sentence(rng, 120, "en" if i % 3 else "de") for i in range(30)]
    near = [" ".join(w if j != 7 * i else "changed" for j, w in enumerate(plain[1].split())) for i in range(1, 9)]
    lined = [f"{t[:90]}\n  A line that MANY documents share \nshort\nshort" for i, t in enumerate(plain[:15]) if i % 3]
    return [*plain, *near, *lined, plain[1], plain[1].upper(), "", None, " \n\t ", "two words", "two words", "x" * 50_000, "1234 !!"]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd texts, null columns, one repeated row, and extra columns whose names operators use."""
    rows = [
        (i, t, None if i % 7 == 3 else ("de" if i < 30 and i % 3 == 0 else "en"), None if i % 5 == 4 else f"s{i % 4}", len(t or ""), "a", "b", "c")
        for i, t in enumerate(texts())
    ]
    return spark.createDataFrame([*rows, rows[2]], DOCS).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture
def scratch(spark):
    from riskscreen.llm.scratch import Scratch

    with Scratch(spark, "tests") as tables:
        yield tables
