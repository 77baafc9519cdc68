"""Exact top-k search by inner product with vector-approximation files.

Vectors are made integer (``floor(scale * x)``) and kept in blocks with an approximation: in
each dimension the range of the block is cut into 256 cells, so a component takes one byte.
For a block of queries and a block of vectors, one product with the cells gives a lower and an
upper bound of every score.  Exact vectors are then read in the order of their upper bounds,
until the k-th best exact score is above all bounds that are left.

Every block of queries meets every block of vectors, so nothing is missed, and no task holds
more than one of each.  Vectors that are null, or hold a null, infinite or NaN component, take
no part, nor do those of another length than the query's.  Scaled components must stay below
2**31 / sqrt(dimensions).  Equal scores go to the smaller id; repeated ids are separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.settled import settled

BLOCK_ROWS = 2048
#: Exact vectors read between two looks at the bounds.
STEP = 64

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _pack(batches, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        vectors = batch.column("embedding")
        sizes = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            matrix = flat[starts[rows][:, None] + np.arange(size)]
            sound = np.isfinite(matrix).all(axis=1)
            rows, matrix = rows[sound], np.floor(matrix[sound] * scale).astype(np.int64)
            for at in range(0, len(rows), BLOCK_ROWS):
                own = slice(at, at + BLOCK_ROWS)
                columns = [[int(size)], [ids[rows[own]].tobytes()], [matrix[own].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                    ["size", "ids", "vectors"],
                )


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` best vectors of the block."""
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0) - low) // 256 + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    least = (queries * width).astype(np.float64) @ cells.T.astype(np.float64) + (queries @ low)[:, None]
    above = (np.maximum(queries, 0) @ (width - 1)).astype(np.float64)
    below = (np.minimum(queries, 0) @ (width - 1)).astype(np.float64)
    for query_id, query, sums, up, down in zip(query_ids, queries, least, above, below):
        others = np.flatnonzero(ids != query_id)
        if not len(others):
            continue
        upper, best = sums[others] + up, sums[others] + down
        certain = np.partition(best, -k)[-k] if len(best) > k else -np.inf
        near = np.flatnonzero(upper >= certain)
        near = near[np.argsort(-upper[near], kind="stable")]
        found_ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(near), STEP):
            if len(scores) == k and upper[near[at]] < scores[-1]:
                break
            read = others[near[at : at + STEP]]
            found_ids = np.append(found_ids, ids[read])
            scores = np.append(scores, vectors[read] @ query)
            order = np.lexsort((found_ids, -scores))[:k]
            found_ids, scores = found_ids[order], scores[order]
        yield query_id, found_ids, scores


def _search(batches, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
            if one["query_size"] != one["size"]:
                continue
            blocks = [np.frombuffer(one[c], np.int64) for c in ("query_ids", "queries", "ids", "vectors")]
            blocks[1], blocks[3] = (blocks[i].reshape(-1, one["size"]) for i in (1, 3))
            found = list(search_block(*blocks, k))
            if found:
                lengths = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], lengths)),
                        pa.array(np.concatenate([ids for _, ids, _ in found])),
                        pa.array(np.concatenate([scores for _, _, scores in found])),
                    ],
                    schema=_FOUND,
                )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` rows of ``vectors``
    with the largest inner product with each query, rows with the query's own id left out.
    Both tables have ``vec_id`` and ``embedding``."""

    def packed(table: DataFrame) -> DataFrame:
        rows = table.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>)")
        return rows.where("vec_id IS NOT NULL AND embedding IS NOT NULL").mapInArrow(
            lambda b: _pack(b, scale), "size INT, ids BINARY, vectors BINARY"
        )

    blocks = settled(packed(vectors))
    tasks = 1 + queries.count() // BLOCK_ROWS
    asked = settled(packed(queries.repartition(tasks))).toDF("query_size", "query_ids", "queries")
    found = blocks.crossJoin(asked).mapInArrow(
        lambda b: _search(b, k), "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
