from __future__ import annotations

import re

import numpy as np
import pytest

from citypulse.llm.near_duplicates import estimated_similarity, near_duplicates, sketches
from citypulse.operators.components import connected_components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_components_match_all_pairs(odd_documents, by_id, percent):
    sets = {i: shingles(text) for i, text in by_id.items()}
    smallest = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if sets[i] and 100 * common >= percent * union and smallest[i] != smallest[j]:
                keep, go = sorted((smallest[i], smallest[j]))
                smallest = {k: keep if v == go else v for k, v in smallest.items()}
    found = near_duplicates(odd_documents, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_no_rows(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_estimate_is_close():
    chance = np.random.default_rng(1)
    for similarity in (0.3, 0.8, 0.95):
        errors = []
        for _ in range(30):
            common = int(3000 * similarity)
            x = np.unique(chance.integers(0, 2**64, 3000, np.uint64))
            cut = common + (3000 - common) // 3
            registers = sketches([x[:cut], np.concatenate([x[:common], x[cut:]])])
            found = estimated_similarity(registers[0], registers[1:], cut, np.array([3000 - cut + common]))
            errors.append(found[0] - similarity)
        assert abs(np.mean(errors)) < 0.03


def test_long_paths_become_one_component(spark):
    edges = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").where("a != 30")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 if k < 30 else 30 for k in range(60)}
