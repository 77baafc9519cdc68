"""Exact duplicates by a tree of merged runs of digests.

Texts are equal when they are the same after A-Z became a-z; a null is an empty
text.  Each task sorts the SHA-256 digests of its documents into a run, in which
a digest stands once, with the id that stays and the number of its rows.  Runs
then meet in groups of ``FAN_IN``, are merged and meet again, so that a digest
held by a third of all rows is one entry of each run at every level.  Runs are
cut into ranges of the digest, so that no task merges more than a bounded part.

Rows that repeat an id as well as a text count in the size of their group and
share its outcome.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.settled import identified, settled
from citypulse.llm.texts import text_slices

#: Runs that one task merges.
FAN_IN = 16
#: Documents behind one range of digests.
RANGE_ROWS = 1_000_000

_RUN = "part INT, run INT, digests BINARY, ids BINARY, sizes BINARY"
_NAMES = ["part", "run", "digests", "ids", "sizes"]
_TYPES = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _digests(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, offsets in text_slices(batch.column("text")):
            lower = data.tobytes().lower()  # of bytes: A-Z only
            at = offsets.tolist()
            found += [hashlib.sha256(lower[a:b]).digest() for a, b in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"]
        )


def _merge(
    digests: np.ndarray, ids: np.ndarray, sizes: np.ndarray, keep_largest: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort digests (rows of four numbers) and join equal ones, compared in full."""
    order = np.lexsort((ids, *digests.T[::-1]))
    digests, ids, sizes = digests[order], ids[order], sizes[order]
    first = np.append(True, (digests[1:] != digests[:-1]).any(axis=1))
    first = np.flatnonzero(first[: len(digests)])
    last = np.append(first[1:], len(digests)) - 1
    return digests[first], ids[last if keep_largest else first], np.add.reduceat(sizes, first)


def _first_runs(batches, parts: int, keep_largest: bool) -> Iterator[pa.RecordBatch]:
    run = TaskContext.get().partitionId()
    for batch in batches:
        if not batch.num_rows:
            continue
        raw = b"".join(batch.column("digest").to_pylist())
        digests = np.frombuffer(raw, ">u8").astype(np.uint64).reshape(-1, 4)
        ids = batch.column("doc_id").to_numpy()
        merged = _merge(digests, ids, np.ones(len(ids), np.int64), keep_largest)
        part = ((merged[0][:, 0] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        rows = [
            (k, run, *(x[cuts[k] : cuts[k + 1]].tobytes() for x in merged))
            for k in np.flatnonzero(np.diff(cuts)).tolist()
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES)], _NAMES
        )


def _opened(table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    joined = (b"".join(table.column(c).to_pylist()) for c in ("digests", "ids", "sizes"))
    digests, ids, sizes = joined
    return (
        np.frombuffer(digests, np.uint64).reshape(-1, 4),
        np.frombuffer(ids, np.int64),
        np.frombuffer(sizes, np.int64),
    )


def _merge_runs(table: pa.Table, keep_largest: bool) -> pa.Table:
    merged = _merge(*_opened(table), keep_largest)
    run = table.column("run")[0].as_py() // FAN_IN
    row = (table.column("part")[0].as_py(), run, *(x.tobytes() for x in merged))
    return pa.table([pa.array([v], t) for v, t in zip(row, _TYPES)], names=_NAMES)


def _entries(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            digests, ids, sizes = _opened(batch.slice(k, 1))
            raw = pa.py_buffer(digests.astype(">u8").tobytes())
            whole = pa.Array.from_buffers(pa.binary(32), len(ids), [None, raw])
            yield pa.RecordBatch.from_arrays(
                [whole.cast(pa.binary()), pa.array(ids), pa.array(sizes)],
                ["digest", "keep_id", "group_size"],
            )


def exact_duplicates(documents: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Every document with the id that stays of its equals (the smallest, unless
    ``keep_largest``), their number, and the SHA-256 digest of the normalised text."""
    digests = settled(identified(documents).mapInArrow(_digests, "doc_id BIGINT, digest BINARY"))
    parts = 1 + digests.count() // RANGE_ROWS
    left = digests.rdd.getNumPartitions()
    runs = digests.mapInArrow(lambda b: _first_runs(b, parts, keep_largest), _RUN)
    while True:
        runs = runs.groupBy("part", F.expr(f"run DIV {FAN_IN}").alias("next")).applyInArrow(
            lambda table: _merge_runs(table, keep_largest), _RUN
        )
        left = -(-left // FAN_IN)
        if left <= 1:
            break
    merged = runs.mapInArrow(_entries, "digest BINARY, keep_id BIGINT, group_size BIGINT")
    return digests.join(merged, "digest").select("doc_id", "keep_id", "group_size", "digest")
