"""Episodes, the weather of each event and densities on rows made up for each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from citypulse.operators.episodes import alert_episodes
from citypulse.operators.weather_traffic import rain_impact_on_traffic, zone_density_per_km2
from citypulse.sources.readers import with_event_time

DAY = dt.datetime(2025, 4, 1)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def stamp(minutes: float) -> str:
    return f"{at(minutes):%Y%m%d%H%M%S}"


def test_an_hour_still_joins_and_a_second_more_does_not(spark):
    rows = [
        ("s", "JAM", at(1400), "r1", None), ("s", "JAM", at(1460), None, "e1"), ("s", "JAM", at(1460), None, "e1"),
        ("s", "JAM", at(1520), "r2", None), ("s", "JAM", at(1580 + 1 / 60), "r3", None), ("s", "JAM", None, "r4", None),
        ("s", "OFFLINE", at(1460), None, "e1"), ("t", "JAM", at(1581), "r5", None),
    ]
    alerts = spark.createDataFrame(rows, "sensor_id STRING, alert_type STRING, event_ts TIMESTAMP, reading_id STRING, event_id STRING")
    assert {tuple(r) for r in alert_episodes(alerts).collect()} == {
        ("s", "JAM", at(1400), at(1520), 3), ("s", "JAM", at(1580 + 1 / 60), at(1580 + 1 / 60), 1),
        ("s", "OFFLINE", at(1460), at(1460), 1), ("t", "JAM", at(1581), at(1581), 1),
    }


def test_alerts_are_dealt_once_to_the_tasks_asked_for(spark):
    rows = [("s", "JAM", at(k), f"r{k % 50}", None) for k in range(0, 200, 2)]
    alerts = spark.createDataFrame(rows, "sensor_id STRING, alert_type STRING, event_ts TIMESTAMP, reading_id STRING, event_id STRING")
    episodes = alert_episodes(alerts, tasks=37)
    assert [tuple(r) for r in episodes.collect()] == [("s", "JAM", at(0), at(198), 100)]
    plan = episodes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "stretch" in dealt[-1] and ", 37)" in dealt[-1] and not any("reading_id" in line.split("ENSURE")[0] for line in dealt)


@pytest.fixture(scope="module")
def sensors(spark):
    rows = [("w", "Z"), ("w", "Z"), ("w2", "Z"), ("t", "Z"), ("t", "Y"), ("t", None)]
    return spark.createDataFrame(rows, "sensor_id STRING, zone_id STRING")


READINGS = "reading_id STRING, sensor_id STRING, timestamp STRING, rainfall DOUBLE"
EVENTS = "event_id STRING, sensor_id STRING, timestamp STRING, vehicle_count INT, avg_speed DOUBLE"


def test_an_event_takes_the_latest_reading_of_its_zone(spark, sensors):
    readings = [("b", "w", stamp(600), 0.0), ("a", "w2", stamp(600), 1.0), ("c", "w", stamp(700), None),
                ("d", "w", stamp(800), float("nan")), ("e", "w2", stamp(900), 0.0), ("x", "w", "junk", 9.0)]
    events = [("1", "t", stamp(599.9), 1, 10.0), ("2", "t", stamp(600), 2, 20.0), ("2", "t", stamp(600), 2, 20.0),
              ("3", "t", stamp(660), 4, 30.0), ("4", "t", stamp(660.1), 8, 40.0), ("5", "t", stamp(701), 16, 50.0),
              ("6", "t", stamp(801), 32, 60.0), ("7", "t", stamp(959), 64, 70.0), ("8", "t", stamp(1025), 128, 80.0)]
    found = rain_impact_on_traffic(
        sensors, with_event_time(spark.createDataFrame(readings, READINGS)), with_event_time(spark.createDataFrame(events, EVENTS))
    )
    assert {tuple(r) for r in found.collect()} == {
        ("Z", 0, "RAIN", 3, 8, 70 / 3), ("Z", 0, "UNKNOWN", 3, 56, 50.0), ("Z", 0, "DRY", 1, 64, 70.0),
        ("Z", 1, "UNKNOWN", 2, 129, 45.0), ("Y", 0, "UNKNOWN", 7, 128, 290 / 7), ("Y", 1, "UNKNOWN", 2, 129, 45.0),
    }


def test_a_zone_with_two_areas_counts_once(spark, sensors):
    zones = spark.createDataFrame([("Z", 2.0), ("Z", 4.0), ("Z", float("nan")), ("Y", float("nan"))], "zone_id STRING, area_km2 DOUBLE")
    readings = with_event_time(spark.createDataFrame([("a", "w", stamp(1), 0.0), ("a", "w", stamp(1), 0.0), ("b", "w", "junk", 0.0)], READINGS))
    events = with_event_time(spark.createDataFrame([("1", "t", stamp(5), 6, 10.0), ("2", "t", stamp(1441), 8, 10.0)], EVENTS))
    found = zone_density_per_km2(sensors, readings, events, zones)
    assert {tuple(r) for r in found.collect()} == {
        ("Z", "2025-04-01", 4.0, 2, 6, 0.5, 1.5), ("Z", "2025-04-02", 4.0, 0, 8, 0.0, 2.0),
    }
