from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from citypulse.llm.source_divergence import source_divergence

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, rank STRING, share BIGINT"
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def brute_force(rows, least, top):
    count, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", a or "", s or "") for _, t, a, s, *_ in rows):
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(TERM, text)]
        count[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((count[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(count[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, own in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(own, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies within and across sources, one source and one text with a third of
    all rows, a source without terms, and a language that keeps none."""
    chance = random.Random(8)
    words = ["The", "the", "été", "Été", "sun", "x1y", "漢字", "a-b", "rain!", "\x7f", "Ω"] + [f"w{c}" for c in "abcdefgh"]
    found = []
    for k in range(300):
        source = chance.choice(["s1", "s1", "s2", "s3", None, "", "é", "~"])
        text = " ".join(chance.choices(words, range(len(words), 0, -1) if source == "s2" else None, k=chance.randint(0, 30)))
        found.append((k, text, chance.choice(["en", "en", "fr"]), source, None, None))
    found += [(k, found[7][1], "en", chance.choice(["s1", "s4"]), None, None) for k in range(300, 400)]
    found += [(400, "12 34", "en", "digits", None, None), (401, None, None, None, None, None), (402, "one", "de", "s1", None, None),
              (403, "two", "de", "s2", None, None), (404, "sun " * 20_000, "fr", "s9", None, None)]
    return found


@pytest.mark.parametrize("small", [False, True])
def test_as_brute_force_counts(spark, rows, monkeypatch, small):
    if small:  # several tiles, blocks, tables and runs of counts
        for name, value in (("TILE", 2), ("BLOCK_COUNTS", 20), ("TABLE_CELLS", 12), ("HELD_COUNTS", 50)):
            monkeypatch.setattr(f"citypulse.llm.source_divergence.{name}", value)
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), 30, 5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 30, 5)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
