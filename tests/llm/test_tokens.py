"""Token ids against the library's own, the files that hold them, and packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citypulse.llm.packing import pack_documents
from citypulse.llm.texts import text_slices
from citypulse.llm.token_files import TokenFile, read_token_files, write_token_files
from citypulse.llm.token_ids import encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PARTS = ["don't", "'S", "'", " ", "  ", "\n", "\u00a0", "é", "e", "\u0301", "×", "÷", ".", "1", "ß", "Σ", "ς",
         "İ", "\u2003", "\x1c", "\x85", "漢", "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "Ab", "🙂", "\r\n", "\t", "-", "À"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name: str) -> Tokenizer:
    return Tokenizer.from_file(path(name))


@pytest.mark.parametrize("name", FILES)
def test_parts_encode_as_the_whole_text(name):
    tokenizer = whole(name)
    with open(path(name), encoding="utf-8") as file:
        encode = encoder(file.read()).encode_with_end

    @given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=20), max_size=5))
    def check(texts):
        for row, data, offsets in text_slices(pa.array(texts, pa.string())):
            ids, at = encode(data, offsets, 7)
            for text, a, b in zip(texts[row:], at, at[1:]):
                assert ids[a:b].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]

    check()


def test_files_give_back_every_document(spark, odd_documents, by_id, tmp_path):
    folder, tokenizer = str(tmp_path / "files"), whole(FILES[1])
    files = write_token_files(odd_documents, folder, path(FILES[1]), end_id=1, sequence_length=16)
    found = {r.doc_id: r for r in read_token_files(spark, folder, files).collect()}
    start = 0
    for i in sorted(by_id):
        ids = [*tokenizer.encode(by_id[i] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)
    assert found.keys() == by_id.keys()
    one = files.orderBy("first_id").first()
    file = TokenFile(folder, one.name)
    ids, mask = file.sequence(one.n_tokens // 16)
    assert len(ids) == 16 and mask.sum() == one.n_tokens % 16
    assert ids[mask].tolist() == file.tokens(one.n_tokens // 16 * 16, one.n_tokens % 16).tolist()


def test_no_rows(spark, no_documents, tmp_path):
    files = write_token_files(no_documents, str(tmp_path / "none"), path(FILES[1]), end_id=1)
    assert read_token_files(spark, str(tmp_path / "none"), files).count() == 0
    assert pack_documents(no_documents, path(FILES[0]), end_id=2).count() == 0


def test_sequences_hold_every_token_once(odd_documents, by_id):
    tokenizer, capacity = whole(FILES[0]), 64
    rows = pack_documents(odd_documents, path(FILES[0]), end_id=2, capacity=capacity).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert documents.keys() == by_id.keys()
    total = 0
    for i, pieces in documents.items():
        ids = [*tokenizer.encode(by_id[i] or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        start = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            own = np.array(ids[start : start + r.length], "<u4")
            assert (r.piece, r.start, r.ids_crc32) == (k, start, zlib.crc32(own.tobytes()))
            assert k == 0 or r.length == capacity
            start += r.length
        assert start == len(ids) and len(pieces) == -(-len(ids) // capacity)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * total / capacity + 1


def test_random_lengths_fill_their_sequences(spark):
    from citypulse.llm.packing import evolve

    chance = random.Random(1)
    supply = np.bincount([chance.randint(1, 1024) for _ in range(3000)], minlength=1025)
    bins = evolve(supply, [], 1024, seed=1)
    assert np.array_equal(np.bincount([n for b in bins for n in b], minlength=1025), supply)
    assert len(bins) <= 1.03 * (supply @ np.arange(1025)) / 1024


def test_names_of_added_tokens_get_their_ids():
    with open(path(FILES[0]), encoding="utf-8") as file:
        encode = encoder(file.read()).encode_with_end
    # The second and third text only hold a name together.
    texts = ["The end.<|endoftext|>Next one", "The <|endof", "text|>"]
    (_, data, offsets), = text_slices(pa.array(texts, pa.string()))
    ids, at = encode(data, offsets, 2)
    assert at[1] == 7 and ids.tolist().count(50256) == 1
