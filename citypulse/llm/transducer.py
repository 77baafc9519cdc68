"""A BPE tokenizer with word ends as a finite-state transducer that counts tokens.

What merging gives for a text has a simple property: a row of tokens is the encoding of its
text if and only if every two neighbours are the encoding of theirs.  So, read from left to
right, exactly one token can be the last at each place, and whether it is depends on the token
before it alone.  A state holds the places from which a longer token may still reach beyond
the text read so far, each with the token that ends there; equal ones are one state.

Every transition carries by how much the number of tokens changes.  Transitions are compiled
when a text first takes them, into a table that numpy then reads for all words at once.

Words are read in chunks.  A chunk's map gives the state and the count after it for every state
that can come before it; the maps of a long word are composed by a prefix scan, in which each
step doubles the number of chunks that are joined.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np

#: Bytes of a word that are read one after another; chunks are read side by side.
CHUNK = 32
#: States in memory, at about 1.3 KB each; then compiling starts afresh, which changes no result.
MAX_STATES = 100_000
#: Below a place in the trie with more tokens than this, states keep the last token itself
#: instead of the tokens that may not follow it.
TOLD_APART = 40

_NEVER = 1 << 30
# A transition is state * _WIDTH + change of the count + _ZERO.
_WIDTH, _ZERO = 128, 64
_UNKNOWN = -1


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary: printed ones for themselves, the
    others for those from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


class CountingTransducer:
    """Counts the tokens of words, given the model part of a tokenizer's file."""

    def __init__(self, model: dict):
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or model.get("continuing_subword_prefix"):
            raise ValueError("only BPE models with word ends are supported")
        self._merged: dict[tuple[int, int], int] = {}  # rank of each merge of two tokens
        self._made: dict[int, tuple[int, int, int]] = {}  # rank and parts of each merged token
        for rank, (a, b) in enumerate(model["merges"]):
            pair = vocabulary[a], vocabulary[b]
            self._merged[pair] = rank
            self._made[vocabulary[a + b]] = rank, *pair
        # The trie of all tokens; the last byte of a word is a symbol of its own, 256 higher.
        letters = _byte_letters()
        self._below: list[dict[int, int]] = [{}]
        self._token = [-1]
        for text, token in vocabulary.items():
            ends = text.endswith(suffix) and text != suffix
            symbols = [letters[c] for c in (text.removesuffix(suffix) if ends else text)]
            if len(symbols) >= _ZERO:
                raise ValueError(f"tokens of {_ZERO} or more bytes are not supported")
            symbols[-1] += 256 * ends
            node = 0
            for symbol in symbols:
                if symbol not in self._below[node]:
                    self._below[node][symbol] = len(self._token)
                    self._below.append({})
                    self._token.append(-1)
                node = self._below[node][symbol]
            self._token[node] = token
        self._edge, self._tokens_below = cache(self._edge), cache(self._tokens_below)
        self._start_afresh()

    def _start_afresh(self) -> None:
        # A state is a row of open places: node of the trie for the text since then, last
        # token there, and tokens up to there less those up to now.
        self._states: list[tuple[tuple[int, int, int], ...]] = [((0, -1, 0),)]
        self._numbers: dict[tuple, int] = {}
        self._refused: dict[tuple[int, int], tuple[int, ...] | int | None] = {}
        self._inner = np.full((1024, 256), _UNKNOWN, np.int32)
        self._final = np.full((1024, 256), _UNKNOWN, np.int8)

    # --- compiling ---------------------------------------------------------------

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The parts of a token that its merging puts at one side (1: left, 2: right), each
        with the ranks of the merges that make it and that use it up."""
        found, used = [], _NEVER
        while token in self._made:
            found.append((token, self._made[token][0], used))
            used, token = self._made[token][0], self._made[token][side]
        return [*found, (token, -1, used)]

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether nothing is merged across the border of the two.  Merges go by rank, and
        equal ones from left to right."""
        if last < 0:
            return True
        rank_of = self._merged.get
        for a, made_a, used_a in self._edge(last, 2):
            for b, made_b, used_b in self._edge(token, 1):
                rank = rank_of((a, b))
                if rank is not None and made_a < rank < used_a and made_b < rank <= used_b:
                    return False
        return True

    def _tokens_below(self, node: int) -> list[int]:
        """The tokens that go on from a place in the trie, or the first of too many."""
        found, open_nodes = [], [node]
        while open_nodes and len(found) <= TOLD_APART:
            for child in self._below[open_nodes.pop()].values():
                open_nodes.append(child)
                if self._token[child] >= 0:
                    found.append(self._token[child])
        return found

    def _context(self, last: int, node: int) -> tuple[int, ...] | int | None:
        """What later tokens need to know of ``last``; None if none can go on from here."""
        key = last, node
        if key not in self._refused:
            tokens = self._tokens_below(node)
            if len(tokens) > TOLD_APART:
                self._refused[key] = last
            else:
                refused = tuple(t for t in tokens if not self._may_follow(last, t))
                self._refused[key] = None if len(refused) == len(tokens) else refused
        return self._refused[key]

    def _compile(self, state: int, byte: int, ends: bool) -> None:
        symbol, going_on, added = byte + 256 * ends, [], None
        for node, last, count in self._states[state]:
            child = self._below[node].get(symbol)
            if child is None:
                continue
            going_on.append((child, last, count))
            token = self._token[child]
            if token >= 0 and self._may_follow(last, token):
                newest, added = token, count + 1
        if ends:
            self._final[state, byte] = added + _ZERO
            return
        places, key = [(0, newest, 0)], [newest]
        for node, last, count in going_on:
            context = self._context(last, node)
            if context is not None:
                places.append((node, last, count - added))
                key.append((node, count - added, context))
        number = self._numbers.setdefault(tuple(key), len(self._states))
        if number == len(self._states):
            self._states.append(tuple(places))
            if number == len(self._inner):
                self._inner, self._final = (
                    np.concatenate([x, np.full_like(x, _UNKNOWN)]) for x in (self._inner, self._final)
                )
        self._inner[state, byte] = number * _WIDTH + added + _ZERO

    def _step(self, states: np.ndarray, data: np.ndarray, ends: bool) -> np.ndarray:
        table = self._final if ends else self._inner
        found = table[states, data]
        unknown = np.flatnonzero(found == _UNKNOWN)
        if len(unknown):
            for key in np.unique(states[unknown] * 256 + data[unknown]).tolist():
                self._compile(*divmod(key, 256), ends)
            table = self._final if ends else self._inner
            found[unknown] = table[states[unknown], data[unknown]]
        return found

    # --- reading -----------------------------------------------------------------

    def _read(
        self, data: np.ndarray, at: np.ndarray, lengths: np.ndarray, ends: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """State and number of tokens after each chunk, read from the given states on."""
        inner = lengths - ends
        order = np.argsort(-inner.astype(np.int8), kind="stable")
        longer = len(order) - np.searchsorted(np.sort(inner), np.arange(CHUNK), side="right")
        at, now, counts = at[order], states[order], np.zeros(len(order), np.int64)
        for k, n in enumerate(longer.tolist()):
            if not n:
                break
            found = self._step(now[:n], data[at[:n] + k], ends=False)
            now[:n] = found // _WIDTH
            counts[:n] += found % _WIDTH - _ZERO
        closed = np.flatnonzero(ends[order])
        last = data[at[closed] + inner[order[closed]]]
        counts[closed] += self._step(now[closed], last, ends=True).astype(np.int64) - _ZERO
        now[closed] = 0
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return now[back], counts[back]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of each word ``data[start:end]``; none is empty."""
        if len(self._states) > MAX_STATES:
            self._start_afresh()
        chunks = (ends - starts + CHUNK - 1) // CHUNK
        first = np.cumsum(chunks) - chunks
        word = np.repeat(np.arange(len(starts)), chunks)
        at = starts[word] + (np.arange(len(word)) - first[word]) * CHUNK
        lengths = np.minimum(ends[word] - at, CHUNK)
        closing = at + lengths == ends[word]
        after, counts = self._read(data, at, lengths, closing, np.zeros(len(word), np.int64))
        if len(word) == len(starts):
            return counts
        # The maps of the chunks: entries from (chunk, state before) to (state after, count).
        before = np.arange(len(word)) << 32
        while True:
            following = np.where(closing[before >> 32], -1, ((before >> 32) + 1 << 32) + after)
            missing = np.setdiff1d(following[following >= 0], before)
            if not len(missing):
                break
            own = missing >> 32
            new = self._read(data, at[own], lengths[own], closing[own], missing & 0xFFFFFFFF)
            before, after, counts = (
                np.concatenate(x) for x in ((before, missing), (after, new[0]), (counts, new[1]))
            )
        order = np.argsort(before)
        before, counts = before[order], np.append(counts[order], 0)
        link = np.append(np.searchsorted(before, following[order]), len(before))
        link[:-1][following[order] < 0] = len(before)
        while (link < len(before)).any():
            counts, link = counts + counts[link], link[link]
        return counts[np.searchsorted(before, first << 32)]


def from_tokenizer(tokenizer_json: str) -> CountingTransducer:
    return CountingTransducer(json.loads(tokenizer_json)["model"])
