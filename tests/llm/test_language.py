from __future__ import annotations

import random

import pytest

from citypulse.llm.language import predicted_language, train_on

WORDS = {
    "en": "the and of to with that have this from they which would their there about".split(),
    "fr": "le les des une dans qui pour avec sur était cette mais être nous vous".split(),
    "de": "der die und nicht ein eine mit sich auf für ist auch werden über schön".split(),
}


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(2)
    rows = [(v, " ".join(chance.choices(WORDS[v], k=chance.randint(5, 60)))) for v in WORDS for _ in range(120)]
    chance.shuffle(rows)
    return rows


def test_held_out_texts_get_their_language(spark, texts):
    table = spark.createDataFrame(texts, "lang STRING, text STRING")
    model = train_on(table.limit(270))
    rows = table.subtract(table.limit(270)).select("lang", predicted_language(model, "text").alias("found"))
    rows = rows.collect()
    assert sum(r.lang == r.found.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_texts_without_letters_are_unknown(spark, texts):
    model = train_on(spark.createDataFrame(texts, "lang STRING, text STRING"))
    odd = spark.createDataFrame([(t,) for t in (None, "", "  ", "12 + 3!", "é", "a" * 100_000)], "text STRING")
    found = [r.f.lang for r in odd.coalesce(1).select(predicted_language(model, "text").alias("f")).collect()]
    assert found[:4] == ["und"] * 4 and all(v in WORDS for v in found[4:])


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([("some text", None)], "text STRING, lang STRING")
    assert train_on(table) is None
    assert table.select(predicted_language(None, "text").lang).first()[0] == "und"


def test_every_language_is_learned_wherever_its_rows_stand(spark):
    # Made-up languages, each of its own few letters, stored one after another.
    chance = random.Random(5)
    rows = [
        (f"l{k:02}", " ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz"[k : k + 5], k=4)) for _ in range(9)))
        for k in range(20) for _ in range(700)
    ]
    model = train_on(spark.createDataFrame(rows, "lang STRING, text STRING").coalesce(1))
    assert model.languages == tuple(sorted({lang for lang, _ in rows}))


def test_texts_in_no_learned_language_do_not_fit(spark, texts):
    known = [(lang, text) for lang, text in texts if lang != "de"]
    model = train_on(spark.createDataFrame(known, "lang STRING, text STRING"))
    # The last text is gibberish, made up for the test.
    others = [text for lang, text in texts if lang == "de"] + ["xq zvkj wqpx jjkz vvxq kqzw pzxj qqwv"]

    def rejected(rows):
        table = spark.createDataFrame([(t,) for t in rows], "text STRING")
        found = table.select(predicted_language(model, "text").alias("f")).collect()
        return sum(r.f.fit < model.reject_below for r in found) / len(found)

    assert rejected(others) >= 0.95 and rejected(others[-1:]) == 1
    assert rejected([text for _, text in known]) <= 0.05
