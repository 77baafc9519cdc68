"""Encode and decode texts with a SentencePiece BPE model, one pass for all distinct words.

A text is marked (a space before it, and ``▁`` for each space) and cut into words wherever two
characters meet that stand side by side in no piece, as nothing is ever merged across such a
place; that holds before most marks and punctuation.  The distinct marked words are sorted, which makes them a trie read depth-first: the forward pass over a word goes on
from the states that it has in common with the word before.

The forward pass is Viterbi's, with a transition allowed or not: the state at each place is
the last piece of the encoding up to there, and piece b may follow piece a if merging the two
texts together leaves exactly a and b.  Exactly one piece fits at each place, and the path
is what merging the whole word would give.

Characters outside the vocabulary become their UTF-8 bytes.  Null and empty texts have no ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citypulse.llm.settled import identified
from citypulse.llm.texts import text_slices
from citypulse.llm.token_ids import ENCODED_BYTES, PartEncoder

MARK = "▁"
_MARK_BYTES = MARK.encode()


class PieceEncoder(PartEncoder):
    """Encodes with one model, given as the content of its file."""

    def __init__(self, model: bytes):
        super().__init__()
        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in every]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in every]
        self.texts = [
            bytes([int(names[i][3:-1], 16)]) if library.is_byte(i)
            else b"" if special[i] else names[i].replace(MARK, " ").encode()
            for i in every
        ]
        ordinary = [i for i in every if not special[i] and not library.is_byte(i)]
        self._ids = {self.texts[i].decode(): i for i in ordinary}
        self._scores = {self.texts[i].decode(): library.get_score(i) for i in ordinary}
        self._bytes = {self.texts[i]: i for i in every if library.is_byte(i)}
        self._ends = {text[k:] for text in self._ids for k in range(len(text))}
        # Whether a piece may reach from one byte to the next; always so within a character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for i in ordinary:
            text = np.frombuffer(self.texts[i], np.uint8)
            self._joined[text[:-1], text[1:]] = True
        self._follows = lru_cache(400_000)(self._may_follow)

    def part_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self._joined[data[:-1], data[1:]]
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` ends with these two."""
        score, none = self._scores.get, -np.inf
        parts, border = [*before, *piece], len(before)  # border: parts that ``before`` still has
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > none:
            k = pairs.index(best)
            if k == border - 1:
                return False
            border -= k < border
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k], none)
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1], none)
        return len(parts) == (2 if before else 1)

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        words = [p.decode("utf-8", "replace") for p in parts]
        found: list[list[int]] = [[]] * len(words)
        ends, ids, follows = self._ends, self._ids, self._follows
        last, previous = [""], ""  # last[i]: the last piece of the first i characters
        for k in sorted(range(len(words)), key=words.__getitem__):
            word, shared = words[k], 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, fitting = end - 1, [word[end - 1]]
                while start and (piece := word[start - 1 : end]) in ends:
                    start -= 1
                    if piece in ids:
                        fitting.append(piece)
                for piece in reversed(fitting):
                    if follows(last[end - len(piece)], piece):
                        last.append(piece)
                        break
            previous, end, path = word, len(word), []
            while end:
                path.append(last[end])
                end -= len(last[end])
            found[k] = [i for piece in reversed(path) for i in self._ids_of(piece)]
        return found

    def _ids_of(self, piece: str) -> list[int]:
        known = self._ids.get(piece)
        return [known] if known is not None else [self._bytes[bytes([b])] for b in piece.encode()]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this worker process, kept from one task to the next."""
    return PieceEncoder(model)


def _marked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that isn't empty; marks in them are spaces."""
    raw = data.tobytes()
    if _MARK_BYTES in raw:
        texts = [raw[a:b].replace(_MARK_BYTES, b" ") for a, b in zip(offsets, offsets[1:])]
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    full = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][full], 32), offsets + np.append(0, np.cumsum(full))


def _encode(batches, model: bytes) -> Iterator[pa.RecordBatch]:
    encode = piece_encoder(model).encode
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text"), ENCODED_BYTES):
            ids, at = encode(*_marked(data, offsets))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
            own = batch.column("doc_id")[row : row + len(lists)]
            yield pa.RecordBatch.from_arrays([own, lists], ["doc_id", "ids"])


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text."""
    model = _model(model_file)
    return identified(documents).mapInArrow(
        lambda b: _encode(b, model), "doc_id BIGINT, ids ARRAY<INT>"
    )


def decoded(ids: Column | str, model_file: str) -> Column:
    """The text that an array of ids stands for."""
    model = _model(model_file)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decode_one = piece_encoder(model).decode
        at = column.offsets.to_numpy()
        flat = column.values.to_numpy()
        return pa.array([decode_one(flat[a:b]) for a, b in zip(at, at[1:])], pa.string())

    return decode(ids)
