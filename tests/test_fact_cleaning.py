from __future__ import annotations

import os

import pytest

from citypulse import schemas
from citypulse.plans.fact_cleaning import clean_fact_feeds
from citypulse.plans.tables import CityTables
from citypulse.sources import readers
from citypulse.sources.readers import with_event_time


@pytest.fixture()
def feeds(spark, tmp_path):
    """A folder of made-up feeds with every kind of fault."""
    rows = {
        "sensors": [("s1", "T", "Z1", "20240101", 1.0, 2.0, "ACTIVE"), ("s1", "T", "Z1", "20240101", 1.0, 2.0, "OFFLINE"),
                    ("far", "T", "Z1", "20240101", 91.0, 2.0, "ACTIVE")],
        "weather_readings": [
            ("w1", "s1", "20250401120000", 20.0, 50.0, 1000.0, 1.0, 0.0), ("w1", "s1", "20250401120000", 20.0, 50.0, 1000.0, 1.0, 0.0),
            ("w2", "s1", "not a stamp", 60.0, 100.0, 800.1, None, None), ("w3", "far", "20250402120000", None, 100.1, 800.0, 1.0, 0.0),
            ("w4", " s1", "20250402120000", float("nan"), 5.0, 900.0, 1.0, 0.0)],
        "traffic_events": [("t1", "s1", "20250401080000", 0, 200.0, "LOW", "NONE"), ("t2", "S1", "20250401080000", -1, float("nan"), None, None),
                           ("t3", "s1", "20250401080000", None, 10.0, None, None)],
        "city_zones": [],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, schemas.RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_every_fact_is_filed_once_with_its_faults(spark, feeds, tmp_path):
    out = str(tmp_path / "out")
    tables = CityTables.from_parquet_dir(spark, feeds)
    for _ in range(2):  # a rerun replaces what the first run wrote
        found = {r.record_id: tuple(r)[2:] for r in clean_fact_feeds(spark, tables, out).collect()}
        assert found == {
            "w1": ("2025-04-01", 2, None), "w2": (None, 1, None),
            "w3": ("2025-04-02", 1, "sensor_id,temperature,humidity,pressure"), "w4": ("2025-04-02", 1, "sensor_id,temperature"),
            "t1": ("2025-04-01", 1, None), "t2": ("2025-04-01", 1, "sensor_id,vehicle_count,avg_speed"),
            "t3": ("2025-04-01", 1, "vehicle_count"),
        }
        for name, clean, rejected in (("weather_readings", {"w1", "w2"}, {"w3", "w4"}), ("traffic_events", {"t1"}, {"t2", "t3"})):
            kept = spark.read.parquet(os.path.join(out, "clean", name))
            assert set(kept.columns) == {*schemas.RAW_SCHEMAS[name].fieldNames(), "date"}
            assert sorted(r[0] for r in kept.collect()) == sorted(clean)
            aside = spark.read.parquet(os.path.join(out, "rejected", name))
            assert aside.columns == [*schemas.RAW_SCHEMAS[name].fieldNames(), "failed_columns"]
            assert sorted(r[0] for r in aside.collect()) == sorted(rejected)


def test_clean_facts_are_clean(spark, odd_dir, tmp_path):
    raw = CityTables.from_parquet_dir(spark, odd_dir)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    clean = clean_fact_feeds(spark, raw, first).where("failed_columns IS NULL").drop("copies")
    weather, traffic = (
        with_event_time(readers.read_raw_parquet(spark, os.path.join(first, "clean", name), name))
        for name in ("weather_readings", "traffic_events")
    )
    read = CityTables(raw.sensors, weather, traffic, raw.zones)
    again = clean_fact_feeds(spark, read, second)
    assert again.where("failed_columns IS NOT NULL OR copies > 1").count() == 0
    assert sorted(map(tuple, again.drop("copies").collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
