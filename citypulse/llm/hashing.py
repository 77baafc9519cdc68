"""64-bit hashes of words and of runs of words, for whole arrays at once.

All arithmetic is modulo 2**64.  A word is the sum of a random number for each
byte times a power of an odd base, taken from running sums; a run of words is
the same over the words' mixed hashes (Rabin and Karp's rolling hash).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
BYTE_NUMBERS = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64, endpoint=False)


@lru_cache(4)
def _known_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    size = 1 << max(19, n.bit_length())
    if size > 1 << 19:  # for a very long text only; not worth keeping
        return _known_powers.__wrapped__(base, size)[:n]
    return _known_powers(base, size)[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(
    numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """A hash of ``numbers[start:end]`` for every pair of bounds."""
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * powers(base, len(numbers)), out=sums[1:])
    back = powers(pow(base, -1, 2**64), len(numbers) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return run_hashes(BYTE_NUMBERS[data], starts, ends, BYTE_BASE)


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window of ``width`` words begins, given each text's first word (one
    more than texts), and how many windows each text has.  None leaves its text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    before = np.cumsum(counts) - counts
    return np.repeat(first[:-1] - before, counts) + np.arange(counts.sum()), counts


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return run_hashes(words, starts, starts + width, WORD_BASE)


def sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of ``span`` values from each place on, as far as there are so many."""
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    more = span - reach
    return np.minimum(values[: len(values) - more], values[more:])
