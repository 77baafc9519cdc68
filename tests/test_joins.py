"""Join helpers equal the plain Spark operators they replace, NULL keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from citypulse.operators.joins import (
    broadcast_if_small,
    join_small_on_null_safe_key,
    join_spread,
    left_join_keep_all,
    row_count_at_most,
)
from citypulse.streaming.jobs import latest_per_key
from tests.oracle import assert_rows_match, rows_of_spark

LEFT = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("c", 5)]
RIGHT = [("a", 10.0), ("a", 11.0), ("b", None), (None, 12.0), ("d", 13.0)]


def test_left_join_keep_all_equals_left_outer_join(spark):
    left = spark.createDataFrame(LEFT, "k string, x int")
    right = spark.createDataFrame(RIGHT, "k string, y double")
    for small in (False, True):
        got = left_join_keep_all(left, right, ["k"], small_left=small)
        want = left.join(right, ["k"], "left")
        assert got.columns == want.columns
        assert_rows_match(rows_of_spark(got), rows_of_spark(want))


def test_null_safe_join_of_a_per_key_table(spark):
    big = spark.createDataFrame(LEFT, "k string, x int")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    for broadcast in (False, True):
        got = join_small_on_null_safe_key(big, counts, "k", broadcast)
        assert sorted((r.k or "", r.n) for r in got.collect()) == [
            ("", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 2), ("c", 2)
        ]


def test_size_check_is_bounded(spark):
    df = spark.range(10)
    assert row_count_at_most(df, 10) and not row_count_at_most(df, 9)
    assert broadcast_if_small(df, 9) is df


def test_latest_per_key_takes_the_newest_batch(spark):
    updates = spark.createDataFrame(
        [("a", None, 1.0, 0), ("a", None, 2.0, 3), ("a", "x", 5.0, 1), (None, None, 7.0, 2)],
        "k string, k2 string, v double, batch_id long",
    )
    got = sorted(
        ((r.k or "", r.k2 or "", r.v) for r in latest_per_key(updates, ["k", "k2"]).collect())
    )
    assert got == [("", "", 7.0), ("a", "", 2.0), ("a", "x", 5.0)]


def test_a_frequent_key_is_dealt_to_many_tasks(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k STRING, x INT")
    right = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 'a' WHEN id = 1 THEN 'b' END AS k", "id AS y")
    joined = join_spread(left.hint("merge"), right, "k")
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    expected = [("a", x, y) for y in range(0, 3000, 3) for x in (1, 2)] + [("b", 3, 1)]
    assert sorted((r.k, r.x, r.y) for r in rows) == sorted(expected)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "__part" in plan


def test_facts_are_not_sorted_for_a_large_registry(spark, capsys):
    left = spark.createDataFrame([("a", 1), ("b", 3)], "k STRING, x INT")
    right = spark.range(5000).selectExpr("IF(id % 3 = 0, 'a', string(id)) AS k", "id AS y")
    joined = join_spread(left, right, "k")
    assert joined.count() == 1667
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
