from __future__ import annotations

from collections import Counter

import pytest

from citypulse.llm.shared_strings import without_repeated_strings


@pytest.mark.parametrize(("width", "gram"), [(30, 8), (400, 100)])
def test_cuts_what_brute_force_finds(odd_documents, by_id, width, gram):
    raw = {i: (t or "").encode() for i, t in by_id.items()}
    times = Counter(t[k : k + width] for t in raw.values() for k in range(len(t) - width + 1))
    found = {r.doc_id: r for r in without_repeated_strings(odd_documents, width, gram).collect()}
    assert found.keys() == raw.keys()
    for i, text in raw.items():
        gone = bytearray(len(text))
        for k in range(len(text) - width + 1):
            if times[text[k : k + width]] > 1:
                gone[k : k + width] = b"\1" * width
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = len([run for run in bytes(gone).split(b"\0") if run])
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), runs)
        assert row.kept == (None if by_id[i] is None else kept)


def test_no_rows(no_documents):
    assert without_repeated_strings(no_documents).count() == 0
