"""Join building blocks that hold up on large, skewed fact tables.

``broadcast_if_small``
    Broadcasts a side only after a bounded count proves it small; beyond the
    bound the join is left to Spark's shuffle strategies (sort-merge, with
    adaptive skew splitting).

``join_spread``
    An inner join in which a key with a large share of all facts is dealt to many tasks.
    Facts pass by a hash table of the other side, so they are never sorted.

``left_join_keep_all``
    A left outer equi-join written as ``inner join`` plus ``left anti join``
    against the right side's distinct keys.  The outer join keeps every left
    row, but Spark can neither broadcast the left side of a left join nor split
    a skewed right side; with the fact table on the right (sensor LEFT JOIN
    readings) both limits bite.  The inner join lets the planner broadcast the
    small dimension, or split hot keys on both sides, and the distinct keys are
    pre-aggregated on the map side before they shuffle, so a key holding a third
    of all rows collapses to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.settings import DEFAULT_RULES

#: A key with more than one row in so many is frequent, and its rows go to so many tasks.
FREQUENT_SHARE, FREQUENT_PARTS = 1_000, 64
#: Rows dealt to one task.
TASK_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; reads no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_RULES.joins.broadcast_max_rows
) -> DataFrame:
    """``broadcast(df)`` when a bounded count proves it small, else ``df`` as is."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks ``rows`` are dealt to, so that a task's memory does not grow with the data."""
    return df.sparkSession.sparkContext.defaultParallelism + rows // TASK_ROWS


def frequent_keys(df: DataFrame, key: str, rows: int) -> list:
    """Values of ``key`` that more than one of its ``rows`` in ``FREQUENT_SHARE`` has; fewer than that many."""
    least = rows // FREQUENT_SHARE
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") > least).select(key).collect()]


def join_spread(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` JOIN ``right`` USING ``key``, where some keys may have a large share of ``right``.

    Rows of such keys are dealt to ``FREQUENT_PARTS`` tasks, and each gets the key's few
    rows of ``left``.
    """
    rows = right.count()
    tasks = tasks_for(right, rows + left.count())
    frequent = frequent_keys(right, key, rows)
    if not frequent:
        return left.repartition(tasks, key).hint("shuffle_hash").join(right.repartition(tasks, key), key)
    is_frequent = F.coalesce(F.col(key).isin(*frequent), F.lit(False))
    part = F.pmod(F.xxhash64(*right.columns), F.lit(FREQUENT_PARTS)).cast("int")
    parts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(FREQUENT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = right.withColumn("__part", F.when(is_frequent, part).otherwise(0))
    on = [key, "__part"]
    few = left.withColumn("__part", F.explode(parts)).repartition(tasks, *on).hint("shuffle_hash")
    return few.join(dealt.repartition(tasks, *on), on).drop("__part")


def left_join_keep_all(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    small_left: bool = False,
) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` USING ``on``, as inner join plus anti join.

    Output columns: the keys, the remaining left columns, then the remaining
    right columns (NULL for unmatched left rows), as Spark's ``join(..., "left")``
    returns them.  NULL keys never match, so such left rows come back padded.
    ``small_left`` marks a left side already proven small enough to broadcast.
    """
    on = list(on)
    if small_left:
        matched = F.broadcast(left).join(right, on, "inner")
    else:
        matched = join_spread(left, right, on[0]) if len(on) == 1 else left.join(right, on, "inner")
    right_keys = right.select(*on).distinct()
    unmatched = left.join(right_keys, on, "left_anti")
    right_only = [f for f in right.schema.fields if f.name not in on]
    padded = unmatched.select(
        *on,
        *[c for c in left.columns if c not in on],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_only],
    )
    return matched.unionByName(padded)


def join_small_on_null_safe_key(
    big: DataFrame, small: DataFrame, key: str, broadcast: bool
) -> DataFrame:
    """Left-join a per-key table onto ``big`` where NULL keys match each other.

    ``small`` has one row per value of ``key`` (NULL included).  When it is
    proven small it is broadcast, so ``big`` is not shuffled at all.
    """
    tmp = f"__{key}_k"
    renamed = small.withColumnRenamed(key, tmp)
    side = F.broadcast(renamed) if broadcast else renamed
    return big.join(side, big[key].eqNullSafe(side[tmp]), "left").drop(tmp)
