from __future__ import annotations

import math
import random

from citypulse.llm.nearest import nearest_vectors

KIND = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def test_ranks_match_all_products(spark):
    chance = random.Random(1)
    rows = [(i, [round(chance.gauss(0, 0.3), 2) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, v) for i, v in rows[:40]]  # ties
    rows += [(900, None), (901, [math.nan] * 8), (902, [None] * 8), (903, [math.inf] * 8), (910, [0.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], KIND).repartition(3)
    stored = {r.vec_id: r.embedding for r in table.collect()}
    sound = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in stored.items()
        if v and all(x is not None and math.isfinite(x) for x in v)
    }
    expected = set()
    for q in (i for i in sound if i % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])}
    found = nearest_vectors(table, table.where("vec_id % 10 = 0"), k=5).collect()
    assert {tuple(r) for r in found} == expected


def test_fewer_than_k_and_none(spark):
    table = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0), (2, [1.0, 1.0], 0)], KIND)
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 0"), k=5).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert nearest_vectors(table.limit(0), table.limit(0), k=5).count() == 0
