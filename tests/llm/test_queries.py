"""The ready-to-run jobs over a small folder of tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from citypulse.llm import queries


@pytest.fixture(scope="module")
def tables(odd_documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_documents.where("doc_id IS NOT NULL").write.parquet(f"{folder}/documents.parquet")
    return folder


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_equal_documents(spark, tables, by_id):
    groups = defaultdict(list)
    for i, text in by_id.items():
        groups[(text or "").encode().lower()].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.equal_documents(spark, tables).collect()} == want


def test_token_totals(spark, tables, by_id):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = set()
    for i, text in by_id.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.add((i, len((text or "").encode()), n, n > 2048))
    assert {tuple(r) for r in queries.token_totals(spark, tables).collect()} == want
    assert any(long for *_, long in want)


def test_passages_removed(spark, tables, by_id):
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in by_id.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    want = set()
    for i, own in words.items():
        gone = {p for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for p in range(k, k + 50)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        want.add((i, len(own), len(gone), sha256(left.encode())))
    assert {tuple(r) for r in queries.passages_removed(spark, tables).collect()} == want


def test_languages_are_learned_from_the_other_documents(spark, tables, by_id):
    rows = queries.document_languages(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in by_id}
    assert all(0 <= r.score <= 1 for r in rows)
    for r in rows:
        letters = any(c.isalpha() for c in by_id[r.doc_id] or "")
        assert r.lang_pred in ({"en", "fr"} if letters else {"und"})
