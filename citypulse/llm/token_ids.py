"""Token ids of whole texts, encoding every distinct word once.

The tokenizers library takes tens of microseconds for a word that it hasn't
seen, and most words of a corpus repeat.  Texts are therefore cut where both
supported kinds of tokenizer (byte-level BPE and BPE with word ends) always
begin a new piece: before white space that follows a visible character, and
before ASCII punctuation that follows a letter.  No pattern of theirs matches
across such a place, so the ids of the parts, put behind one another, are the
ids of the whole text.  Names of added tokens, such as ``<|endoftext|>``, are
parts of their own, as the library takes them out before anything else.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from citypulse.llm.texts import WHITE_SPACE

#: Parts whose ids a worker surely remembers since it last saw them, and at most half of all.
REMEMBERED = 250_000
#: Bytes of text to encode at once; more than elsewhere, as words repeat within them.
ENCODED_BYTES = 800_000
#: Parts that the library encodes in one call; what it returns for each takes about 1 KB.
ENCODED_PARTS = 4_000

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= ord("a")) & ((_CODES | 32) <= ord("z"))
_VISIBLE = (_CODES > 32) & (_CODES < 127)
_PUNCTUATION = _VISIBLE & ~_LETTER & ~((_CODES >= ord("0")) & (_CODES <= ord("9")))
#: Second bytes of the letters from U+00C0 to U+00FF: all but the signs for times and divided by.
_LATIN = (_CODES >= 0x80) & (_CODES < 0xC0) & (_CODES != 0x97) & (_CODES != 0xB7)


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the separately encoded parts of the texts in ``data`` begin."""
    latin = _LATIN[data]
    latin[1:] &= data[:-1] == 0xC3
    latin[:1] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = WHITE_SPACE[data[1:]] & (_VISIBLE[data] | latin)[:-1]
    cut[1:-1] |= _PUNCTUATION[data[1:]] & (_LETTER[data] | latin)[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class PartEncoder:
    """Encodes runs of texts part by part, each distinct part once."""

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}

    def part_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind one another, and their offsets (one more than texts)."""
        starts = self.part_starts(data, offsets)
        bounds = np.append(starts, len(data)).astype(np.int64)
        parts = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ).dictionary_encode()
        _, places, content = parts.dictionary.buffers()
        raw, ends = content.to_pybytes(), np.frombuffer(places, np.int64)[: len(parts.dictionary) + 1].tolist()
        encoded = self._encoded([raw[a:b] for a, b in zip(ends, ends[1:])])
        flat = np.frombuffer(b"".join(encoded), "<u4")
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        codes = parts.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends - lengths)
        ids = flat[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]

    def _encoded(self, parts: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED:  # those not seen since the last time are forgotten
            self._known, self._before = {}, self._known
        known, before = self._known, self._before
        found = [known.get(p) for p in parts]
        new = []
        for k, ids in enumerate(found):
            if ids is None:
                ids = before.get(parts[k])
                if ids is None:
                    new.append(k)
                else:
                    known[parts[k]] = found[k] = ids
        for at in range(0, len(new), ENCODED_PARTS):
            some = new[at : at + ENCODED_PARTS]
            for k, ids in zip(some, self.encode_parts([parts[k] for k in some]), strict=True):
                known[parts[k]] = found[k] = array("I", ids).tobytes()
        return found


class TokenEncoder(PartEncoder):
    """Encodes with one tokenizer, given as the content of its file, and puts an end id
    behind each text.  Names of added tokens in a text get those tokens' ids."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        # Spark runs a task on every core; threads of the library's own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self._tokenizer.get_added_tokens_decoder().values()
        normalized = self._tokenizer.normalizer is not None
        if any(t.single_word or t.lstrip or t.rstrip or (t.normalized and normalized) for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        # Of names that begin at one place, the longest counts.
        names = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self._names = re.compile(b"|".join(map(re.escape, names))) if names else None

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def part_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = part_starts(data, offsets)
        if self._names is None:
            return starts
        raw = data.tobytes()
        spans = [m.span() for a, b in zip(offsets.tolist(), offsets[1:].tolist()) for m in self._names.finditer(raw, a, b)]
        if not spans:
            return starts
        begins, ends = np.array(spans).T
        before = np.searchsorted(begins, starts, side="right") - 1
        within = (before >= 0) & (starts < ends[before])
        found = np.unique(np.concatenate([starts[~within], begins, ends]))
        return found[found < len(data)]

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        texts = [p.decode("utf-8", "replace") for p in parts]
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in found]

    def encode_with_end(
        self, data: np.ndarray, offsets: np.ndarray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, at = self.encode(data, offsets)
        return np.insert(ids, at[1:], np.uint32(end_id)), at + np.arange(len(at))


@lru_cache(1)
def encoder(tokenizer_json: str) -> TokenEncoder:
    """The encoder of this worker process, kept from one task to the next."""
    return TokenEncoder(tokenizer_json)
