"""Physical plans keep the intended shape: pushdown, broadcasts, no Python, pruning."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from citypulse.plans import queries


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_enrichment_runs_in_the_jvm_with_pushed_filters(spark, tiny_dir):
    plan = plan_of(queries.enrich_sensor_data(spark, tiny_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastExchange" in plan
    assert "GreaterThan(pressure,800.0)" in plan
    # The zone count is an aggregate joined back, never a window over zone_id.
    assert "Window" not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_of(queries.daily_zone_aggregates(spark, tiny_dir))
    weather_schema = [
        line for line in plan.splitlines() if line.startswith("ReadSchema") and "humidity" in line
    ]
    assert weather_schema and all("rainfall" not in s for s in weather_schema)


def test_per_event_enrichment_broadcasts_the_registry(spark, tiny_dir):
    plan = plan_of(queries.enrich_events(spark, tiny_dir))
    assert "BroadcastHashJoin Inner" in plan
    assert "SortMergeJoin" not in plan


def test_validation_reads_the_feeds_without_a_shuffle(spark, tiny_dir):
    assert "Exchange" not in plan_of(queries.validate_weather(spark, tiny_dir))
    assert "REPARTITION" not in plan_of(queries.validation_summary(spark, tiny_dir))


def test_daily_indicators_scan_each_feed_once(spark, tiny_dir):
    plan = plan_of(queries.daily_zone_aggregates(spark, tiny_dir))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len([s for s in scans if "humidity" in s]) == 1
    assert len([s for s in scans if "avg_speed" in s]) == 1


@pytest.mark.parametrize(
    "query", ["sensor_uptime_daily", "extreme_weather_sensor_days", "sensor_daily_summary", "zone_density_per_km2"]
)
def test_facts_are_summed_before_sensors_are_looked_up(spark, tiny_dir, query):
    tree = plan_of(getattr(queries, query)(spark, tiny_dir)).split("\n\n")[0]
    # From the result down to the scans: below the join with the sensors, facts are sums already.
    facts = tree[tree.rindex("Join") :].split("BroadcastExchange")[0]
    assert "HashAggregate" in facts and "Scan" in facts
