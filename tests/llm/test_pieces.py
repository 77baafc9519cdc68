from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from citypulse.llm.pieces import PieceEncoder, _marked, decoded, encode_pieces
from citypulse.llm.texts import text_slices

PARTS = [" ", "  ", "\n", "the", "ing", "er", "th", "An", "é", "́", "▁", "漢", "🙂", " ", "<s>", "xx", "1", ",", "'s"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_words_encode_as_the_library_does(model_file):
    library = SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        encoder = PieceEncoder(file.read())

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(PARTS), max_size=15).map("".join) | st.text(max_size=20), max_size=4))
    def check(texts):
        for row, data, offsets in text_slices(pa.array(texts, pa.string())):
            ids, at = encoder.encode(*_marked(data, offsets))
            for text, a, b in zip(texts[row:], at, at[1:]):
                assert ids[a:b].tolist() == library.encode(text)
                assert encoder.decode(ids[a:b]) == text.replace("▁", " ")

    check()


def test_every_document_comes_back(spark, odd_documents, by_id, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    rows = encode_pieces(odd_documents, model_file).withColumn("text", decoded("ids", model_file)).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in by_id.items()}
    assert all(r.ids == library.encode(by_id[r.doc_id] or "") for r in rows)


def test_no_rows(no_documents, model_file):
    assert encode_pieces(no_documents, model_file).count() == 0
