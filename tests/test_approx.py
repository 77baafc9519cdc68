"""Approximate distinct counts stay within 5% of the exact ones and are 0 only when exact is."""

from __future__ import annotations

from pyspark.sql import functions as F

from citypulse.plans import queries


def _check(approx, exact, keys, approx_col, exact_col):
    a = approx.withColumnRenamed(approx_col, "approx")
    e = exact.withColumnRenamed(exact_col, "exact")
    cond = None
    for k in keys:
        part = a[k].eqNullSafe(e[k])
        cond = part if cond is None else cond & part
    joined = a.join(e, cond, "full_outer").select("approx", "exact").collect()
    assert joined and all(r.approx is not None and r.exact is not None for r in joined)
    for r in joined:
        assert (r.approx == 0) == (r.exact == 0)
        assert abs(r.approx - r.exact) <= 0.05 * r.exact


def test_active_sensors_approx(spark, sf001_dir):
    _check(
        queries.active_sensors_approx(spark, sf001_dir),
        queries.active_sensors_distinct(spark, sf001_dir),
        ["zone_id"],
        "active_sensor_count_by_zone",
        "active_sensor_count_by_zone",
    )


def test_reporting_sensors_approx(spark, odd_dir):
    exact = (
        queries.enrich_events(spark, odd_dir)
        .where(
            (F.col("reading_id").isNotNull() | F.col("event_id").isNotNull())
            & F.col("date").isNotNull()
        )
        .groupBy("zone_id", "date")
        .agg(F.count_distinct("sensor_id").alias("exact"))
    )
    _check(
        queries.reporting_sensors_approx(spark, odd_dir),
        exact,
        ["zone_id", "date"],
        "reporting_sensors",
        "exact",
    )
