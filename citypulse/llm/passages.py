"""Remove passages that an earlier document already holds.

Every run of ``WINDOW_WORDS`` consecutive words is hashed (Rabin and Karp).  A
window counts as repeated if the same one starts in a document with a smaller
id; neighbouring repeated windows grow together into maximal intervals of words,
and those are cut out.

How the counting is spread: each task hashes the windows of its own documents
and keeps, of equal ones, those of the smallest document; the others are decided
on the spot.  So a passage in a third of all documents leaves a task once.  The
rest travels in packed blocks, dealt to as many buckets as the size of the corpus
asks for, and a bucket sends back the places that it finds repeated.

Windows are dealt by their anchor, the smallest hash of half a window within them.
Equal windows have the same one, and so do most neighbours, so what is repeated in a
document comes back in a few rows for each passage, however many buckets there are.
An anchor that very many passages share, such as a common phrase, would fill its
bucket; the windows of such anchors, which are counted first, are dealt by their own hash.

Null texts have no words, short texts no windows, and both stay as they are.
Rows that share an id are one document to the counting, and each loses the places
found in any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.hashing import mixed, sliding_least, window_hashes, window_starts, word_hashes
from citypulse.llm.settled import identified, settled, text_bytes
from citypulse.llm.texts import text_slices, word_bounds
from citypulse.operators.joins import broadcast_if_small

WINDOW_WORDS = 50
#: Windows that a task compares among themselves before it sends them on.
TASK_WINDOWS = 500_000
#: Text behind the windows of one bucket; they take about 1.5 times as much memory.
BUCKET_BYTES = 6 << 20
#: Passages that may share an anchor; at least, and at most so many anchors may have more.
SHARED_ANCHORS, COMMON_ANCHORS = 5_000, 1_000_000

_BLOCK = "bucket INT, ids BINARY, starts BINARY, counts BINARY, hashes BINARY"
_BINARY = pa.binary()
_CUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length form of ids that stand in groups."""
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, int)
    return ids[first], np.diff(np.append(first, len(ids)))


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` as binary fields that begin and end at ``cuts``."""
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    ends = pa.py_buffer((cuts * width).astype(np.int32))
    return pa.Array.from_buffers(_BINARY, len(cuts) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _joined(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), kind)


def _not_first(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which hashes also occur with a smaller id."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    smallest = np.minimum.reduceat(ids[order], first)
    found = np.zeros(len(ids), bool)
    found[order] = ids[order] > np.repeat(smallest, np.diff(np.append(first, len(ids))))
    return found


def _blocks(hashes, ids, places, keys, buckets: int) -> pa.RecordBatch:
    """Windows of one task, a row for each bucket; those already found repeated go to a
    bucket of their document, without a hash.  Neighbouring windows are one entry."""
    decided = _not_first(hashes, ids)
    keys = mixed(np.where(decided, ids.view(np.uint64), keys))
    bucket = ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64) * 2 + decided
    order = np.argsort(bucket, kind="stable")
    bucket, ids, places = bucket[order], ids[order], places[order]
    each, sizes = _runs(bucket)
    row_cuts = np.append(0, np.cumsum(sizes))
    new = (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(np.append(True, new))
    counts = np.diff(np.append(first, len(ids))).astype(np.int32)
    cuts = np.searchsorted(first, row_cuts)
    packed = hashes[order[bucket % 2 == 0]].view(np.uint8).reshape(-1, 8)[:, :7]
    hash_cuts = np.append(0, np.cumsum(np.where(each % 2, 0, sizes)))
    columns = [_blobs(v, cuts) for v in (ids[first], places[first], counts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(each // 2, pa.int32()), *columns, _blobs(packed, hash_cuts)],
        ["bucket", "ids", "starts", "counts", "hashes"],
    )


def _anchors(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    gram = (width + 1) // 2
    grams = window_hashes(words, np.arange(len(words) - gram + 1), gram)
    return sliding_least(grams, width - gram + 1)[starts]


def _anchor_counts(batches, width: int) -> Iterator[pa.RecordBatch]:
    """How many passages have each anchor, a passage being neighbouring windows with one."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            begins, ends, first = word_bounds(data, offsets)
            starts, _ = window_starts(first, width)
            if len(starts):
                anchors = _anchors(word_hashes(data, begins, ends), starts, width)
                new = np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1))
                each, counts = np.unique(anchors[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array(counts)], ["anchor", "n"])


def _common_anchors(texts: DataFrame, width: int) -> np.ndarray:
    """The anchors that too many passages share, in order; at most ``COMMON_ANCHORS``."""
    counts = texts.mapInArrow(lambda b: _anchor_counts(b, width), "anchor BIGINT, n BIGINT")
    shared = settled(counts.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > SHARED_ANCHORS))
    total = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = shared.where(F.col("n") > total // COMMON_ANCHORS).select("anchor").toArrow().column(0)
    return np.sort(common.to_numpy().view(np.uint64))


def _hash_windows(batches, width: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            begins, ends, first = word_bounds(data, offsets)
            starts, counts = window_starts(first, width)
            if not len(starts):
                continue
            words = word_hashes(data, begins, ends)
            hashes, anchors = window_hashes(words, starts, width), _anchors(words, starts, width)
            if len(common):
                nearest = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)]
                anchors = np.where(nearest == anchors, hashes, anchors)
            places = (starts - np.repeat(first[:-1], counts)).astype(np.uint32)
            held.append((hashes, np.repeat(doc_ids[row : row + len(counts)], counts), places, anchors))
            n += len(starts)
            if n >= TASK_WINDOWS:
                yield _blocks(*map(np.concatenate, zip(*held, strict=True)), buckets)
                held, n = [], 0
    if held:
        yield _blocks(*map(np.concatenate, zip(*held, strict=True)), buckets)


def _find_repeated(table: pa.Table) -> pa.Table:
    """The places of a bucket's repeated windows, one row for each document."""
    hashed = pc.greater(pc.binary_length(table["hashes"]), 0)
    repeated = []
    for part in (table.filter(hashed), table.filter(pc.invert(hashed))):
        counts = _joined(part["counts"], np.int32)
        doc = np.repeat(_joined(part["ids"], np.int64), counts)
        shift = _joined(part["starts"], np.uint32) - (np.cumsum(counts) - counts)
        place = (np.repeat(shift, counts) + np.arange(len(doc))).astype(np.uint32)
        if part.num_rows and part["hashes"][0].as_py():
            full = np.zeros((len(doc), 8), np.uint8)
            full[:, :7] = _joined(part["hashes"], np.uint8).reshape(-1, 7)
            found = _not_first(full.view(np.uint64).ravel(), doc)
            doc, place = doc[found], place[found]
        repeated.append((doc, place))
    doc, place = map(np.concatenate, zip(*repeated, strict=True))
    order = np.lexsort((place, doc))
    each, counts = _runs(doc[order])
    blobs = _blobs(place[order], np.append(0, np.cumsum(counts)))
    return pa.table({"doc_id": pa.array(each, pa.int64()), "places": blobs})


def _grow_together(batches, width: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each document as maximal intervals of words."""
    for batch in batches:
        spans = []
        for blobs in batch.column("places").to_pylist():
            place = np.sort(np.frombuffer(b"".join(blobs), np.uint32)).astype(np.int64)
            gap = np.flatnonzero(place[1:] > place[:-1] + width)
            starts = place[np.append(0, gap + 1)]
            ends = place[np.append(gap, len(place) - 1)] + width
            spans.append([{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"]
        )


def repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``spans`` (start and end, in words) of all that an earlier
    document already holds; documents without any have no row."""
    texts = identified(documents)
    buckets = 1 + text_bytes(texts) // BUCKET_BYTES
    common = _common_anchors(texts, width)
    blocks = texts.mapInArrow(lambda b: _hash_windows(b, width, buckets, common), _BLOCK)
    places = blocks.groupBy("bucket").applyInArrow(_find_repeated, "doc_id BIGINT, places BINARY")
    return (
        places.groupBy("doc_id")
        .agg(F.collect_list("places").alias("places"))
        .mapInArrow(
            lambda b: _grow_together(b, width),
            "doc_id BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>",
        )
    )


def _without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which bytes lie in none of the ranges, which do not overlap within a text."""
    steps = np.zeros(len(data) + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) == 0


def _cut_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Words, words removed, and the text without them, for each text."""
    parts = []
    for row, data, offsets in text_slices(texts):
        begins, _, first = word_bounds(data, offsets)
        words = np.diff(first)
        left, own = texts[row : row + len(words)], spans[row : row + len(words)]
        removed = np.zeros(len(words), np.int64)
        found = own.flatten()
        if len(found):
            doc = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(own), 0).to_numpy())
            # Rows that share an id may be shorter than the one in which a passage was found.
            at = [np.minimum(found.field(k).to_numpy(), words[doc]) for k in (0, 1)]
            bounds = np.append(begins, len(data))
            cuts = [np.where(a < words[doc], bounds[first[doc] + a], offsets[doc + 1]) for a in at]
            np.add.at(removed, doc, at[1] - at[0])
            kept = _without(data, *cuts)
            ends = np.append(0, np.cumsum(kept))[offsets].astype(np.int32)
            buffers = [None, pa.py_buffer(ends), pa.py_buffer(data[kept])]
            left = pc.if_else(left.is_valid(), pa.Array.from_buffers(pa.string(), len(words), buffers), None)
        columns = [pa.array(words, pa.int64()), pa.array(removed), left.cast(pa.string())]
        parts.append(pa.StructArray.from_arrays(columns, _CUT.names))
    return pa.concat_arrays(parts) if parts else pa.array([], _CUT)


def without_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS, result: str = "cut"
) -> DataFrame:
    """Every document with all its columns, and one more, ``result``: a struct of
    ``n_words``, ``n_removed`` and the ``text`` that is left.

    White space between kept words stays as it was.
    """
    found = broadcast_if_small(settled(repeated_passages(documents, width)))
    found = found.selectExpr("doc_id AS __id", "spans AS __spans")
    joined = documents.join(found, documents["doc_id"] == found["__id"], "left")
    cut = F.arrow_udf(_cut_all, "struct<n_words: bigint, n_removed: bigint, text: string>")
    return joined.withColumn(result, cut(documents["text"], found["__spans"])).drop("__id", "__spans")
