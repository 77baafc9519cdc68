"""Numbers of tokens of whole texts, without making the tokens.

Texts are normalized, cut into words as the tokenizer's pattern does, and the words are read by
a transducer that counts (see :mod:`citypulse.llm.transducer`).  Names of added tokens in a text
count as one token each, as the library takes them out before anything else.

What letters, digits and white space are is asked of the library itself, once for each
character.  Long texts are worked on in runs that end at white space, so memory does not grow
with them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citypulse.llm.texts import text_slices
from citypulse.llm.transducer import from_tokenizer

#: The pattern for words that is supported: endings after an apostrophe, runs of letters, single
#: digits, and runs of anything else but white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that are worked on at once.
RUN = 400_000

_SPACE, _LETTER, _NUMBER, _OTHER, _NEW = range(5)
_APOSTROPHE = ord("'")


class _Normalized(dict):
    """Maps each character to its normalized form, for texts that are composed already."""

    def __init__(self, normalize):
        self._normalize = normalize

    def __missing__(self, code: int) -> str:
        self[code] = self._normalize(chr(code))
        return self[code]


class TokenCounter:
    """Counts with one tokenizer, given as the content of its file."""

    def __init__(self, tokenizer_json: str):
        if json.dumps(WORD_PATTERN) not in tokenizer_json:
            raise ValueError("the tokenizer's pattern for words is not supported")
        library = Tokenizer.from_str(tokenizer_json)
        added = library.get_added_tokens_decoder().values()
        if any(t.single_word or t.lstrip or t.rstrip or t.normalized for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        # Of names that begin at one place, the longest counts.
        names = sorted((t.content for t in added), key=len, reverse=True)
        self._names = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self._words = library.pre_tokenizer.pre_tokenize_str
        self._normalize = library.normalizer.normalize_str
        self._normalized = _Normalized(self._normalize)
        self._kinds = np.full(0x110000, _NEW, np.uint8)
        self._transducer = from_tokenizer(tokenizer_json)

    def _kind(self, code: int) -> int:
        char = chr(code)
        if len(self._words(f"a{char}a")) < 3:
            return _LETTER if len(self._words(char)) else _SPACE
        return _OTHER if len(self._words(f"!{char}")) == 1 else _NUMBER

    def _parts(self, text: str) -> Iterator[str]:
        """The text between names of added tokens, normalized, in parts that end at a space."""
        for part in self._names.split(text):
            start = 0
            while start < len(part):
                end = part.find(" ", start + RUN)
                own = part[start:] if end < 0 else part[start:end]
                start += len(own)
                if own.isascii():
                    yield own.lower()
                elif unicodedata.is_normalized("NFC", own):
                    yield own.translate(self._normalized)
                else:
                    yield self._normalize(own)

    def _count(self, parts: list[str]) -> np.ndarray:
        """The number of tokens of each part."""
        text = f" {' '.join(parts)}    "  # no look ahead leaves the text
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = self._kinds[codes]
        if (kinds == _NEW).any():
            for code in np.unique(codes[kinds == _NEW]).tolist():
                self._kinds[code] = self._kind(code)
            kinds = self._kinds[codes]
        begins = kinds != _SPACE
        begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        # Endings: only an apostrophe that no run of other characters has taken in begins one.
        marks = np.flatnonzero((codes == _APOSTROPHE) & begins)
        one, two = codes[marks + 1], codes[marks + 2]
        short = np.isin(one, [*map(ord, "stmd")])
        long = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        begins[marks[short | long] + 1] = False
        after = np.concatenate([marks[short] + 2, marks[long] + 3])
        begins[after] = kinds[after] != _SPACE
        borders = np.flatnonzero(begins | (kinds == _SPACE))
        words = np.flatnonzero(begins[borders])
        starts, ends = borders[words], borders[words + 1]
        sizes = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        at = np.append(0, np.cumsum(sizes))
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        counts = np.append(0, np.cumsum(self._transducer.count(data, at[starts], at[ends])))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        until = np.searchsorted(starts, np.append(0, np.cumsum(lengths)) + 1)
        return np.diff(counts[until])

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null is an empty text."""
        found = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        owners: list[int] = []
        held = 0

        def count_held() -> None:
            np.add.at(found, owners, self._count(parts))

        for row, data, offsets in text_slices(texts, RUN):
            raw, at = data.tobytes(), offsets.tolist()
            for k, (a, b) in enumerate(zip(at, at[1:]), row):
                text = raw[a:b].decode("utf-8", "replace")
                found[k] += sum(1 for _ in self._names.finditer(text))
                for part in self._parts(text):
                    parts.append(part)
                    owners.append(k)
                    held += len(part)
                    if held >= RUN:
                        count_held()
                        parts, owners, held = [], [], 0
        if parts:
            count_held()
        return found


@lru_cache(1)
def counter(tokenizer_json: str) -> TokenCounter:
    """The counter of this worker process, kept from one task to the next."""
    return TokenCounter(tokenizer_json)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """How many tokens a text has with the tokenizer in ``tokenizer_file``, without added
    start and end tokens.  Null and empty texts have none."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter(tokenizer).count(texts))

    return count(text)
