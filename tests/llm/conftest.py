"""Small documents, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept BOOLEAN"


def invented_words(chance: random.Random, n: int) -> list[str]:
    syllables = ["an", "the", "or", "ble", "é", "ß", "ti", "Wh", "x,", "12", "—", "'s"]
    return ["".join(chance.choices(syllables, k=chance.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, empty texts, white space only, copies in other cases, near copies, shared
    passages, one text within another, one long line and one long word."""
    chance = random.Random(3)
    texts: list[str | None] = [None, "", "", " \n\t ", None, "a", "A", "É", "é", "\x0b", "a b c d e"]
    for _ in range(12):
        words = invented_words(chance, chance.randint(40, 400))
        text = "".join(w + chance.choice([" ", " ", " ", "\n", "  "]) for w in words)
        texts += [text, text, text.upper(), text.swapcase()]
        near = words.copy()
        near[len(near) // 2] = "other"
        texts += [" ".join(near), " ".join(near[20:]), " ".join(words[:120] + near[::-1])]
    texts += ["again " * 3000, "again " * 200, "x" * 30_000, texts[11] + "x" * 500]
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts under ids in random order, with a column whose name results use too."""
    ids = list(range(1, len(odd_texts) + 1))
    random.Random(4).shuffle(ids)
    langs = ["en", None, "fr"]
    rows = [(i, t, langs[i % 3], None, None, None) for i, t in zip(ids, odd_texts, strict=True)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def by_id(odd_documents) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in odd_documents.where("doc_id IS NOT NULL").collect()}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
