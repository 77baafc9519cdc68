from __future__ import annotations

from collections import defaultdict

import pytest

from citypulse.llm.exact_duplicates import exact_duplicates


@pytest.mark.parametrize("keep_largest", [False, True])
def test_groups_match_a_dictionary_of_texts(odd_documents, by_id, keep_largest):
    groups = defaultdict(list)
    for i, text in by_id.items():
        groups[(text or "").encode().lower()].append(i)
    pick = max if keep_largest else min
    expected = {(i, pick(g), len(g)) for g in groups.values() for i in g}
    found = exact_duplicates(odd_documents, keep_largest).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == expected
    assert len(found) == len(by_id)


def test_no_rows(no_documents):
    assert exact_duplicates(no_documents).count() == 0


def test_many_partitions_meet_in_several_rounds(spark):
    documents = spark.range(600).selectExpr("id AS doc_id", "CAST(id % 7 AS STRING) AS text")
    found = exact_duplicates(documents.repartition(40)).where("keep_id < 7").count()
    assert found == 600
