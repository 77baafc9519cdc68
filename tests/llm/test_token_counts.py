from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citypulse.llm import transducer
from citypulse.llm.token_counts import TokenCounter, token_count

PARTS = ["don't", "'S", "'", "'re", "'v", "ll", "!", " ", "  ", "\n", " ", "é", "e", "́", "×", ".", "1", "٣", "²",
         "ß", "Σ", "İ", " ", "\x1c", "\x85", "\x00", "漢", "字", "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>",
         "🙂", "\r\n", "À", "ing", "th", "xx", "aaa", "Å", "가", "가"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("chunk", [3, 32])
def test_counts_as_the_library_does(tokenizer_file, monkeypatch, chunk):
    monkeypatch.setattr(transducer, "CHUNK", chunk)
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read())

    @settings(deadline=None, max_examples=400)
    @given(st.lists(st.lists(st.sampled_from(PARTS), max_size=15).map("".join) | st.text(max_size=20), max_size=5))
    def check(texts):
        want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
        assert counter.count(pa.array(texts, pa.string())).tolist() == want

    check()


def test_whole_documents(odd_documents, by_id, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = odd_documents.where("doc_id IS NOT NULL").select("doc_id", token_count("text", tokenizer_file).alias("n"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in by_id.items()}
    assert {r.doc_id: r.n for r in rows.collect()} == want


def test_long_texts_are_cut_at_spaces(tokenizer_file, monkeypatch):
    monkeypatch.setattr("citypulse.llm.token_counts.RUN", 50)
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    texts = ["Some words, 12 of them; " * 40, "x" * 3000, None, "漢字" * 500 + " end", ""]
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == want


def test_a_full_table_starts_afresh(tokenizer_file, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 5)
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    for text in ["several different words", "and others than before"] * 2:
        assert counter.count(pa.array([text]))[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_no_rows(no_documents, tokenizer_file):
    assert no_documents.select(token_count("text", tokenizer_file)).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            TokenCounter(file.read())
