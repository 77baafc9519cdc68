from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from citypulse.llm import passages
from citypulse.llm.passages import without_repeated_passages


@pytest.mark.parametrize(("width", "shared"), [(5, 5_000), (50, 5_000), (5, 3), (50, 1)])
def test_cuts_what_brute_force_finds(odd_documents, by_id, monkeypatch, width, shared):
    monkeypatch.setattr(passages, "SHARED_ANCHORS", shared)  # above it, windows are dealt by their own hash
    monkeypatch.setattr(passages, "BUCKET_BYTES", 20_000)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in by_id.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    rows = without_repeated_passages(odd_documents.where("doc_id IS NOT NULL"), width)
    assert rows.columns == [*odd_documents.columns, "cut"]
    found = {r.doc_id: r.cut for r in rows.collect()}
    assert found.keys() == by_id.keys()
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - width + 1):
            if first[tuple(own[k : k + width])] < i:
                gone.update(range(k, k + width))
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
        left = [w for k, w in enumerate(own) if k not in gone]
        assert re.findall(r"[^\x20\x09-\x0D]+", found[i].text or "") == left
        if not gone:
            assert found[i].text == by_id[i]


def test_neighbouring_windows_travel_as_one_entry():
    ids, places = np.repeat([3, 4], 500), np.tile(np.arange(500, dtype=np.uint32), 2)
    hashes = np.random.default_rng(5).integers(0, 2**63, 1000).astype(np.uint64)
    sent = passages._blocks(hashes, ids, places, np.zeros(1000, np.uint64), 7)
    assert sent.num_rows == 1 and len(sent["counts"][0].as_py()) == 2 * 4
    assert len(sent["hashes"][0].as_py()) == 1000 * 7


def test_cuts_each_text_of_a_batch_by_its_own_spans():
    texts = pa.array(["é b  c d ", None, "", "a b", "a b c", "x"])
    spans = [[(0, 1), (2, 3)], [(0, 2)], None, [(1, 4)], [], None]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    own = pa.array([s and [{"start": a, "end": b} for a, b in s] for s in spans], kind)
    expected = [(4, 2, "b  d "), (0, 0, None), (0, 0, ""), (2, 1, "a "), (3, 0, "a b c"), (1, 0, "x")]
    assert [tuple(r.values()) for r in passages._cut_all(texts, own).to_pylist()] == expected
    assert [tuple(r.values()) for r in passages._cut_all(texts[1:], own[1:]).to_pylist()] == expected[1:]


def test_no_rows(no_documents):
    assert without_repeated_passages(no_documents).count() == 0
