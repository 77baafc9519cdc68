from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citypulse.operators.expectations import expected_speeds, forecast_zone_traffic
from citypulse.plans import queries
from citypulse.plans.tables import CityTables
from citypulse.sources.readers import with_event_time

FIRST = dt.date(2025, 4, 21)


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_forecasts_beat_last_week(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    t = CityTables.from_parquet_dir(spark, tables_dir)
    rows = queries.forecast_zone_traffic(spark, tables_dir).collect()
    places = t.sensors_valid.where("zone_id IS NOT NULL").select("sensor_id", "zone_id").distinct()
    hourly = (
        t.traffic_valid.where("event_ts IS NOT NULL").join(places, "sensor_id")
        .groupBy("zone_id", "date", F.substring("timestamp", 9, 2).cast("int").alias("hour"))
        .agg(F.sum("vehicle_count").alias("n")).collect()
    )
    known = {(r.zone_id, r.date, r.hour): r.n for r in hourly}
    zones = {z for z, date, _ in known if date < FIRST.isoformat()}
    assert len(rows) == len({tuple(r)[:3] for r in rows}) == len(zones) * 7 * 24
    errors, totals = [0.0, 0.0], defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        assert r.actual_vehicles == known.get((r.zone_id, r.date, r.hour), 0)
        assert math.isfinite(r.forecast_vehicles) and r.forecast_vehicles >= 0
        before = (dt.date.fromisoformat(r.date) - dt.timedelta(7)).isoformat()
        for k, guess in enumerate((r.forecast_vehicles, known.get((r.zone_id, before, r.hour), 0))):
            errors[k] += abs(r.actual_vehicles - guess)
            totals[r.date, r.hour][k] += r.actual_vehicles - guess
    assert errors[0] <= errors[1]
    assert sum(abs(a) for a, _ in totals.values()) <= sum(abs(b) for _, b in totals.values())


SENSORS = "sensor_id STRING, zone_id STRING"
EVENTS = "event_id STRING, sensor_id STRING, timestamp STRING, vehicle_count INT, avg_speed DOUBLE"


def events(spark, rows):
    return with_event_time(spark.createDataFrame(rows, EVENTS))


def test_forecast_of_a_steady_zone(spark):
    """One sensor that counts 10 vehicles at 8 every day, and 24 on Mondays."""
    sensors = spark.createDataFrame([("s", "Z"), ("s", "Z"), ("s", None), ("new", "Y")], SENSORS)
    days = [dt.date(2025, 3, 31) + dt.timedelta(k) for k in range(21)]
    rows = [(f"e{d}", "s", f"{d:%Y%m%d}080000", 24 if d.weekday() == 0 else 10, 50.0) for d in days]
    late = [("x", "new", "20250422080000", 5, 50.0), ("y", "s", "20250422090000", 7, 50.0)]
    found = {(r.zone_id, r.date, r.hour): r for r in forecast_zone_traffic(sensors, events(spark, rows + late), FIRST).collect()}
    assert len(found) == 168 and {z for z, *_ in found} == {"Z"}
    assert found["Z", "2025-04-21", 8].forecast_vehicles == pytest.approx(12 + (24 - 12) * 3 / 24)
    assert found["Z", "2025-04-22", 8].forecast_vehicles == pytest.approx(12 + (10 - 12) * 3 / 24)
    assert found["Z", "2025-04-22", 9].forecast_vehicles == 0
    assert found["Z", "2025-04-22", 9].actual_vehicles == 7
    again = forecast_zone_traffic(sensors, events(spark, rows), FIRST).collect()
    assert {tuple(r)[:3]: r.forecast_vehicles for r in again} == {k: r.forecast_vehicles for k, r in found.items()}


def test_nothing_to_learn_from(spark):
    sensors = spark.createDataFrame([("s", "Z")], SENSORS)
    late = events(spark, [("x", "s", "20250422080000", 5, 30.0)])
    assert forecast_zone_traffic(sensors, late, FIRST).count() == 0
    assert [r.expected_speed for r in expected_speeds(late, dt.datetime(2025, 4, 21)).collect()] == [50.0]
    assert expected_speeds(events(spark, []), dt.datetime(2025, 4, 21)).count() == 0


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_usual_speeds_explain_most(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    traffic = CityTables.from_parquet_dir(spark, tables_dir).traffic_valid
    once = {r.event_id: r for r in traffic.where("event_ts IS NOT NULL").select("event_id", "date", "avg_speed").collect()}
    past = [r.avg_speed for r in once.values() if r.date < FIRST.isoformat()]
    mean = sum(past) / len(past)
    rows = queries.unexpected_slowdowns(spark, tables_dir).collect()
    assert sorted(r.event_id for r in rows) == sorted(i for i, r in once.items() if r.date >= FIRST.isoformat())
    assert all(0 <= r.expected_speed <= 200 for r in rows)
    assert sum(abs(r.avg_speed - r.expected_speed) for r in rows) <= 0.85 * sum(abs(r.avg_speed - mean) for r in rows)


def test_an_event_s_own_speed_changes_nothing(spark, odd_dir):
    traffic = CityTables.from_parquet_dir(spark, odd_dir).traffic_valid
    since = dt.datetime(2025, 4, 21)
    judged = F.col("date") >= "2025-04-21"
    changed = traffic.withColumns({
        "avg_speed": F.when(judged, 3.0).otherwise(F.col("avg_speed")),
        "traffic_density": F.when(judged, "CRITICAL").otherwise(F.col("traffic_density")),
        "incident_type": F.when(judged, "JAM").otherwise(F.col("incident_type")),
    })
    before, after = ({r.event_id: r.expected_speed for r in expected_speeds(x, since).collect()} for x in (traffic, changed))
    assert before == after
