"""Find licence notices in texts with a trained classifier.

A notice is a sentence from a licence's standard header or from the opening of its full text,
or a short statement such as "Released under the MIT License".

1. Each pair of neighbouring words that a notice below also has votes for the place where that
   notice would begin.  A stretch of text where at least ``CONFIRMED_SHARE`` of a notice's pairs
   agree on a place, give or take ``SLACK`` words, is a candidate.  Line breaks, comment signs
   and punctuation don't count, so it may run over several lines.
2. A sparse softmax regression on the words and pairs of the stretch names its licence family.
   The candidate counts if that is the notice's family and the score passes a threshold set
   on held-back examples.  This tells apart licences whose notices differ in a word.

The classifier is trained with numpy on the notices, with words added around them, and on at
most ``SAMPLE_ROWS`` lines of the corpus that have a notice's words but aren't part of one,
which make the class of unknown text.

So that licences without a notice here aren't taken for their neighbours, the unknown class is
also trained and calibrated on the notices with other names in place of the licence's own.
What a text says it is *not* licensed under is no notice.

``SPDX-License-Identifier`` tags name their licences exactly, and have score 1.  A licence
without a family here is reported by its identifier.

Scoring uses DataFrame functions only.  Texts that hold none of ``MARKS``, of which every
candidate has one, are passed over before they are taken apart.

Null and empty texts have no notice.  Rows that share an id share their notices.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.settled import settled
from citypulse.operators.joins import broadcast_if_small



def _gnu(name: str, version: str, opening: str) -> list[str]:
    terms = f"under the terms of the GNU {name} General Public License".replace("  ", " ")
    return [
        f"This program is free software: you can redistribute it and/or modify it {terms} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        terms,
        f"GNU {name} General Public License {opening}".replace("  ", " "),
    ]


def _creative_commons(code: str, name: str) -> list[str]:
    # A longer code needs longer words beside it, for MARKS to find one.
    return [
        f"{'This work is licensed' if code.count('-') > 1 else 'Licensed'} under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    ]


#: Notices by licence family, of at most 64 words each.
NOTICES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL version 3 or later.",
        *_gnu("Affero", "3", "Version 3, 19 November 2007"),
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache 2.0 license.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "CC BY": _creative_commons("BY", "Attribution"),
    "CC BY-NC": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC BY-NC-ND": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC BY-NC-SA": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC BY-ND": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC BY-SA": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL version 2 or later.",
        *_gnu("", "3", "Version 3, 29 June 2007"),
        "GNU General Public License Version 2, June 1991",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL version 2.1 or later.",
        *_gnu("Lesser", "2.1", "Version 3, 29 June 2007"),
        *_gnu("Library", "2", "Version 2, June 1991"),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla Public License Version 2.0",
    ],
}
_VERSION, _GNU_VERSION = r"-[0-9.]+", r"-[0-9.]+(\+|-only|-or-later)?"
#: The identifiers of each family in tags, in lower case.
IDENTIFIERS = {
    "AGPL": "agpl" + _GNU_VERSION, "Apache": "apache" + _VERSION, "BSD": "bsd-[0-9]-clause",
    **{name: name.lower().replace(" ", "-") + _VERSION for name in NOTICES if name.startswith("CC ")},
    "GPL": "gpl" + _GNU_VERSION, "ISC": "isc", "LGPL": "lgpl" + _GNU_VERSION, "MIT": "mit", "MPL": "mpl" + _VERSION,
}
TAG = "SPDX-License-Identifier:"
UNKNOWN = "unknown"
SAMPLE_ROWS = 2000
#: Share of a notice's word pairs that a stretch of text must hold.
CONFIRMED_SHARE = 0.7
#: Words that may be missing or added before a pair of a notice.
SLACK = 8
#: What turns a notice into its opposite.
DENIED = r"\b(not|never|no longer) (be )?(available|covered|distributed|governed|licensed|released|subject|under)\b"
#: A word in the notices of so few families belongs to a licence's name or terms.
OWN_WORD_FAMILIES = 6


def _words(text: str) -> list[str]:
    return [w for w in re.split("[^a-z0-9]+", text.lower().replace("licence", "license")) if w]


def _pairs(text: str) -> list[str]:
    words = _words(text)
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _terms(text: str) -> set[str]:
    return {*_words(text), *_pairs(text)}


def _marks() -> list[str]:
    """Few words of which at least one is in every text that holds ``CONFIRMED_SHARE`` of a
    notice's pairs: so many pairs of each notice have one that not all can be missing."""
    notices = [_pairs(n) for own in NOTICES.values() for n in own]
    chosen: list[str] = []
    while True:
        left = [
            [p for p in pairs if not set(chosen) & set(p.split())]
            for pairs in notices
            if sum(not set(chosen) & set(p.split()) for p in pairs) >= CONFIRMED_SHARE * len(pairs)
        ]
        if not left:
            return chosen
        words = {w for pairs in left for p in pairs for w in p.split() if len(w) > 2}
        # Long words are rarer in other texts.
        chosen.append(max(sorted(words), key=lambda w: len(w) ** 2 * sum(w in p.split() for n in left for p in n)))


MARKS = _marks()


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` has a row for each term and a column for each class, the last unknown."""

    families: tuple[str, ...]
    terms: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float


def train(unknown: list[str], seed: int = 1) -> LicenseModel:
    """Learn from the notices and from paragraphs that aren't notices."""
    chance = random.Random(seed)
    families = (*NOTICES, UNKNOWN)
    terms = tuple(sorted(set().union(*(_terms(n) for own in NOTICES.values() for n in own))))
    extra = " ".join(unknown).split() or ["the", "of", "code"]
    examples = [(p, len(NOTICES)) for p in unknown]
    for k, own in enumerate(NOTICES.values()):
        for _ in range(60):
            words = chance.choice(own).split()
            around = [chance.choices(extra, k=chance.choice((0, 0, 4, 12))) for _ in range(2)]
            examples.append((" ".join([*around[0], *words, *around[1]]), k))
    # Notices of other licences: the same words around another name.
    used = Counter(w for own in NOTICES.values() for w in {w for n in own for w in _words(n)})
    names = [w for w in extra if w not in used] or ["other"]
    for own in NOTICES.values():
        for notice in own:
            words = _words(notice)
            named = [w for w in words if used[w] <= OWN_WORD_FAMILIES and not w.isdigit()]
            if len(named) < len(words) / 2:
                for _ in range(12):
                    other = {w: chance.choice(names) for w in named}
                    examples.append((" ".join(other.get(w, w) for w in words), len(NOTICES)))
    # Words of notices in another order are no notice.
    every = " ".join(n for own in NOTICES.values() for n in own).split()
    examples += [(" ".join(chance.choices(every, k=chance.randint(1, 12))), len(NOTICES)) for _ in range(300)]
    chance.shuffle(examples)
    place = {t: k for k, t in enumerate(terms)}
    x = np.zeros((len(examples), len(terms)))
    for row, (text, _) in enumerate(examples):
        x[row, [place[t] for t in _terms(text) if t in place]] = 1
    y = np.array([k for _, k in examples])
    held = len(y) // 5
    weights, bias = np.zeros((len(terms), len(families))), np.zeros(len(families))
    target = np.eye(len(families))[y]
    for _ in range(400):
        error = _softmax(x[held:] @ weights + bias) - target[held:]
        weights -= x[held:].T @ error / (len(y) - held) * 5
        bias -= error.mean(axis=0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.0005, 0)  # keeps it sparse
    scores = _softmax(x[:held] @ weights + bias)[:, :-1].max(axis=1)
    notice = y[:held] < len(NOTICES)
    steps = np.linspace(0.2, 0.9, 15)
    threshold = max(steps, key=lambda t: ((scores >= t) == notice).mean())
    return LicenseModel(families, terms, weights, bias, float(threshold))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _marked(text: str) -> Column:
    parts = sorted({m.replace("license", "licen") for m in MARKS})  # also in "licence"
    return F.coalesce(_once(F.lower(text), lambda t: reduce(or_, (F.contains(t, F.lit(m)) for m in parts))), F.lit(False))


def train_on(documents: DataFrame) -> LicenseModel:
    """Learn with a bounded sample of lines that have marks but are no part of a notice."""
    lines = (
        documents.select("text").where(_marked("text"))
        .select(F.explode(F.split("text", "\n")).alias("line")).where(_marked("line"))
    )
    notices = [set(_pairs(n)) for own in NOTICES.values() for n in own]
    every = set().union(*notices)

    def apart(line: str) -> bool:
        pairs = set(_pairs(line))
        return 2 * len(pairs & every) <= len(pairs) and all(
            len(pairs & n) < CONFIRMED_SHARE * len(n) for n in notices
        )

    # The smallest hashes, so that the sample doesn't depend on where rows stand.
    drawn = lines.distinct().orderBy(F.xxhash64("line"), "line").limit(SAMPLE_ROWS)
    sample = {r.line for r in drawn.collect()}
    return train(sorted(" ".join(_words(line)) for line in sample if apart(line)))


def _word_list(text: Column | str) -> Column:
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.filter(F.split(plain, "[^a-z0-9]+"), lambda w: w != "")


def _pair_list(words: Column) -> Column:
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Every stretch that holds most pairs of a notice: where those begin, and the first and last word."""
    rows = [
        (pair, k, name, q, len(_pairs(n)))
        for k, (name, n) in enumerate((name, n) for name, own in NOTICES.items() for n in own)
        for q, pair in enumerate(_pairs(n))
    ]
    known = texts.sparkSession.createDataFrame(rows, "pair STRING, notice INT, family STRING, q INT, size INT")
    # Places are rounded in two ways, so that votes up to SLACK apart meet in one of them.
    place = F.col("p") - F.col("q")
    rounded = F.array(*(F.floor((place + shift) / (2 * SLACK)) * 2 + F.lit(k) for k, shift in enumerate((0, SLACK))))
    return (
        texts.select("doc_id", "version", F.posexplode(_once(_word_list("text"), _pair_list)).alias("p", "pair"))
        .join(F.broadcast(known), "pair")
        .select("doc_id", "version", "family", "notice", "size", "p", "q", F.explode(rounded).alias("place"))
        .groupBy("doc_id", "version", "family", "notice", "size", "place")
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, q)"))).alias("held"),
            F.min(F.struct("p", "q")).alias("head"),
            F.max(F.struct("p", "q")).alias("tail"),
        )
        .where(F.col("held") >= CONFIRMED_SHARE * F.col("size"))
        .select(
            "doc_id", "version", "family",
            F.col("head.p").alias("begin"),
            # Up to where the whole notice would reach, as the words that differ may be at its ends.
            F.greatest(F.col("head.p") - F.col("head.q"), F.lit(0)).alias("first"),
            (F.col("tail.p") + F.col("size") - F.col("tail.q")).alias("last"),
        )
        .distinct()
    )


def _line_of(word: Column, counts: Column) -> Column:
    """The number of the line that holds a word, given how many words each line has."""
    start = F.struct(word.alias("left"), F.lit(0).alias("line"))
    return F.aggregate(
        counts,
        start,
        lambda at, n: F.when(at["left"] >= n, F.struct((at["left"] - n).alias("left"), (at["line"] + 1).alias("line")))
        .otherwise(F.struct(F.lit(-1).alias("left"), at["line"].alias("line"))),
        lambda at: at["line"],
    )


def _stretches(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates with their words and the line they begin in."""
    own = candidates.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("family", "begin", "first", "last")).alias("found")
    )
    counts = F.transform(F.split("text", "\n"), lambda line: F.size(_word_list(line)))

    def cut(text: Column) -> Column:
        return F.transform(
            "found",
            lambda c: F.struct(
                c["family"].alias("named"),
                c["first"].alias("first"),
                c["last"].alias("last"),
                _line_of(c["begin"], text["counts"]).alias("paragraph"),
                F.slice(text["words"], c["first"] + 1, c["last"] - c["first"] + 1).alias("words"),
                F.array_join(
                    F.slice(text["words"], F.greatest(c["begin"] - 1, F.lit(1)), c["last"] - c["begin"] + 3), " "
                ).rlike(DENIED).alias("denied"),
            ),
        )

    text = F.struct(_word_list("text").alias("words"), counts.alias("counts"))
    return (
        texts.join(broadcast_if_small(settled(own)), ["doc_id", "version"])
        .select("doc_id", "version", F.explode(_once(text, cut)).alias("c"))
        .select("doc_id", "version", "c.*")
        .where("NOT denied")
        .drop("denied")
        .distinct()
    )


def _tagged(texts: DataFrame) -> DataFrame:
    """The licences that tags name, joined by AND or OR; exceptions (WITH) don't change them."""
    name = "[A-Za-z0-9.+:-]*[A-Za-z0-9+]"
    joined = rf"^[\s(]*({name}(?:[\s)]+(?:AND|OR|WITH)[\s(]+{name})*)"
    named = F.regexp_extract(F.substring_index("line", TAG, -1), joined, 1)
    named = F.regexp_replace(named, rf"[\s)]+WITH[\s(]+{name}", "")
    family = F.coalesce(*(
        F.when(F.lower("name").rlike(f"^(?:{pattern})$"), F.lit(known)) for known, pattern in IDENTIFIERS.items()
    ), F.col("name"))
    return (
        texts.where(F.contains("text", F.lit(TAG)))
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
        .where(F.contains("line", F.lit(TAG)))
        .select("doc_id", "paragraph", F.explode(F.split(named, r"[\s)]+(?:AND|OR)[\s(]+")).alias("name"))
        .where("name != ''")
        .select("doc_id", "paragraph", family.alias("family"), F.lit(1.0).alias("score"))
        .distinct()
    )


def license_notices(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id``, ``paragraph`` (the number of the line it begins in), ``family`` and ``score``
    of every notice."""
    texts = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull() & _marked("text"))
    # Tells apart the texts of rows that share an id.
    texts = texts.withColumn("version", F.xxhash64("text"))
    table = [(t, w.tolist()) for t, w in zip(model.terms, model.weights)]
    learned = documents.sparkSession.createDataFrame(table, "term STRING, weights ARRAY<DOUBLE>")
    sums = [F.sum(F.col("weights")[k]).alias(f"w{k}") for k in range(len(model.families))]
    terms = F.array_distinct(F.concat("words", _pair_list(F.col("words"))))
    stretch = ["doc_id", "version", "named", "first", "last", "paragraph"]
    scored = (
        _stretches(texts, _candidates(texts))
        .select(*stretch, F.explode(terms).alias("term"))
        .join(F.broadcast(learned), "term")
        .groupBy(*stretch)
        .agg(*sums)
    )
    powers = [F.exp(F.col(f"w{k}") + float(b)) for k, b in enumerate(model.bias)]
    total = sum(powers[1:], powers[0])
    classes = [
        F.struct((powers[k] / total).alias("score"), F.lit(name).alias("family"))
        for k, name in enumerate(model.families)
    ]
    # Of notices of a family within one another, the longest counts.
    before = (
        Window.partitionBy("doc_id", "version", "named")
        .orderBy("first", F.desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    named = (
        scored.select(*stretch, F.greatest(*classes).alias("best"))
        .where((F.col("best.family") == F.col("named")) & (F.col("best.score") >= model.threshold))
        .withColumn("reached", F.max("last").over(before))
        .where("reached IS NULL OR last > reached")
        .select("doc_id", "paragraph", "best.family", "best.score")
    )
    return named.unionByName(_tagged(texts)).groupBy("doc_id", "paragraph", "family").agg(F.max("score").alias("score"))
