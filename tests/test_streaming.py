"""Streams restarted from their checkpoints end with exactly the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.operators import enrich, rollups
from citypulse.plans import queries
from citypulse.plans.tables import CityTables
from citypulse.settings import JoinSettings, Rules
from citypulse.streaming import jobs
from tests.oracle import assert_rows_match, rows_of_spark
from tests.test_worked_example import SENSORS, TRAFFIC, WEATHER, ZONES

PARTS = 3


def _append_part(df, key: str, part: int, folder: str) -> None:
    df.where(F.pmod(F.hash(key), F.lit(PARTS)) == part).write.mode("append").parquet(folder)


@pytest.fixture
def feeds(spark, odd_dir):
    """Fresh feed folders that receive the readings and events in three deliveries."""
    root = tempfile.mkdtemp(prefix="feeds-")
    w = spark.read.schema(schemas.WEATHER).parquet(os.path.join(odd_dir, "weather_readings.parquet"))
    t = spark.read.schema(schemas.TRAFFIC).parquet(os.path.join(odd_dir, "traffic_events.parquet"))
    return {
        "root": root,
        "weather": (w, os.path.join(root, "weather")),
        "traffic": (t, os.path.join(root, "traffic")),
    }


def _deliver(feeds, part: int) -> None:
    w, wdir = feeds["weather"]
    t, tdir = feeds["traffic"]
    _append_part(w, "reading_id", part, wdir)
    _append_part(t, "event_id", part, tdir)


def _run_in_deliveries(spark, feeds, start, name):
    """Deliver one part, run; deliver the rest, run again on the same checkpoint."""
    out = os.path.join(feeds["root"], name, "out")
    chk = os.path.join(feeds["root"], name, "checkpoint")

    def run():
        weather = jobs.read_feed(spark, feeds["weather"][1], schemas.WEATHER, 1)
        traffic = jobs.read_feed(spark, feeds["traffic"][1], schemas.TRAFFIC, 1)
        jobs.run_available(start(weather, traffic, out, chk))

    _deliver(feeds, 0)
    run()
    for part in range(1, PARTS):
        _deliver(feeds, part)
    run()
    return out


def _facts_only(df):
    return df.where(F.col("reading_id").isNotNull() | F.col("event_id").isNotNull())


def test_stream_daily_aggregates_keep_state_across_restart(spark, odd_dir, feeds):
    t = CityTables.from_parquet_dir(spark, odd_dir)

    def start(weather, traffic, out, chk):
        return jobs.stream_zone_daily_aggregates(
            weather, traffic, t.sensors_valid, t.zones_valid, out, chk
        )

    out = _run_in_deliveries(spark, feeds, start, "daily")
    got = jobs.read_upserts(spark, out, schemas.DAILY_AGG, ["zone_id", "zone_name", "date"])
    want = rollups.daily_zone_aggregates(_facts_only(enrich.enrich_events(*t.validated())))
    assert_rows_match(rows_of_spark(got), rows_of_spark(want))


def test_stream_valid_facts_equal_validated_feeds(spark, odd_dir):
    from citypulse.plans import queries

    t = CityTables.from_parquet_dir(spark, odd_dir)
    got = queries.stream_valid_facts(spark, odd_dir)
    want = jobs.valid_fact_stream(t.weather, t.traffic).select(*jobs.VALID_FACT_COLUMNS)
    assert got.columns == jobs.VALID_FACT_COLUMNS
    assert_rows_match(rows_of_spark(got), rows_of_spark(want))


def test_stream_enrich_events_equal_batch_fact_rows(spark, odd_dir):
    from citypulse.plans import queries

    t = CityTables.from_parquet_dir(spark, odd_dir)
    got = queries.stream_enrich_events(spark, odd_dir)
    want = _facts_only(enrich.enrich_events(*t.validated())).select(*jobs.STREAM_ENRICHED_COLUMNS)
    assert got.columns == jobs.STREAM_ENRICHED_COLUMNS
    assert_rows_match(rows_of_spark(got), rows_of_spark(want))


def test_alert_windows_drop_rows_that_come_too_late(spark, tmp_path):
    """Three deliveries, made up for the test: the last holds a row that is 30 minutes behind
    the newest stamp, and one that is a day behind."""
    from citypulse.plans import queries
    from citypulse.sources.readers import read_raw_parquet

    def save(name, rows):
        frame = spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).coalesce(1)
        frame.write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    def hot(stamp):
        return ("WR_" + stamp, "S_1", stamp, 39.0, 40.0, 1010.0, 10.0, 0.0)

    save("sensors", [("S_1", "TEMPERATURE", "Z_A", "20230115", 48.8, 2.3, "ACTIVE")])
    save("city_zones", [("Z_A", "Centre", "COMMERCIAL", 50000, 2.5, "District 01")])
    save("traffic_events", [])
    for stamps in (["20250302120000"], ["20250302130000"], ["20250302123000", "20250301123000"]):
        save("weather_readings", [hot(s) for s in stamps])
    assert read_raw_parquet(spark, str(tmp_path / "weather_readings.parquet"), "weather_readings").count() == 4
    found = queries.stream_zone_alert_windows(spark, str(tmp_path)).collect()
    assert sorted(str(r.window_start) for r in found) == [
        "2025-03-02 12:00:00", "2025-03-02 12:30:00", "2025-03-02 13:00:00"
    ]
    assert all(r.alerts == 1 for r in found)


def test_large_registry_is_joined_without_sorting_facts(spark, odd_dir, capsys):
    t = CityTables.from_parquet_dir(spark, odd_dir)
    facts = jobs.valid_fact_stream(t.weather, t.traffic)
    rules = Rules(joins=JoinSettings(broadcast_max_rows=0))
    large = jobs.enriched_fact_stream(facts, t.sensors_valid, t.zones_valid, rules)
    assert large.count() == jobs.enriched_fact_stream(facts, t.sensors_valid, t.zones_valid).count()
    large.explain()
    assert "ShuffledHashJoin [sensor_id" in capsys.readouterr().out


def test_backlog_is_taken_in_batches_of_limited_size(spark, tmp_path):
    folder = str(tmp_path / "feed")
    spark.createDataFrame([(str(k),) for k in range(3)], "reading_id STRING").repartition(3, "reading_id").write.parquet(folder)
    feed = jobs.read_feed(spark, folder, schemas.WEATHER, max_bytes_per_trigger=1)
    files = len(spark.read.parquet(folder).inputFiles())
    query = feed.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    jobs.run_available(query)
    assert files > 1 and len({p.batchId for p in query.recentProgress if p.numInputRows}) > 1


def test_a_backlog_is_enriched_in_batches(spark, tmp_path, monkeypatch):
    feeds = {
        "sensors": (SENSORS, schemas.SENSORS), "city_zones": (ZONES, schemas.ZONES),
        "weather_readings": (WEATHER, schemas.WEATHER), "traffic_events": (TRAFFIC, schemas.TRAFFIC),
    }
    for name, (rows, schema) in feeds.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    folders = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    monkeypatch.setattr(queries, "_stream_folders", lambda *_: folders)
    found = queries.stream_enrich_events(spark, str(tmp_path), bytes_per_batch=1)
    batches = [f for f in os.listdir(tmp_path / "checkpoint" / "commits") if f.isdigit()]
    assert len(batches) >= 2
    once = queries.enrich_events(spark, str(tmp_path)).where("reading_id IS NOT NULL OR event_id IS NOT NULL")
    assert_rows_match(rows_of_spark(found), rows_of_spark(once.select(*found.columns)))
