"""Texts of an Arrow batch as one byte array, and the words in it, found with numpy.

The operators on text work on the UTF-8 bytes that Spark hands over, without a
Python string or a Python step per word.  Words are runs of anything but the six
ASCII white space characters; those bytes never occur inside a longer UTF-8
character, so byte positions and characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of text that are worked on at once; numpy needs some 50 times as much for a moment.
SLICE_BYTES = 400_000


def text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``slice_bytes`` of text.

    Yields the number of the first row, the bytes of all texts of the run behind
    one another, and the offsets of the texts in them (one more than rows).  A
    null is an empty text.  A longer text is a run of its own and stays whole.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(at, at[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, everything[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last
    # Arrow keeps what it has freed, and a worker process lives on after its task.
    pa.default_memory_pool().release_unused()


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it
    (one more than texts).  No word reaches from one text into the next.  ``between`` is
    true for the bytes that are part of no word."""
    inside = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts - 1] & inside[cuts]]
    starts[joined] = True
    ends[joined] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)
