"""A small city worked by hand: both enrichments, alerts and daily indicators.

Three sensors in two zones on Tuesday 2025-07-15 (values made up for the test):

* S_001 in Z_A, ACTIVE: readings at 08:00 (32.5 °C) and 19:00 (39.2 °C), one event at 12:00.
* S_002 in Z_B, MAINTENANCE: no reading, events at 08:15 (120 vehicles) and 18:30
  (600 vehicles, CRITICAL, JAM).
* S_003 in Z_A, OFFLINE: one reading at 07:30.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.operators import enrich, rollups
from citypulse.plans.tables import CityTables
from citypulse.sources.readers import with_event_time, with_installation_date

SENSORS = [
    ("S_001", "TEMPERATURE", "Z_A", "20230115", 48.85, 2.35, "ACTIVE"),
    ("S_002", "TRAFFIC", "Z_B", "20230201", 48.86, 2.36, "MAINTENANCE"),
    ("S_003", "AIR_QUALITY", "Z_A", "20230301", 48.87, 2.37, "OFFLINE"),
]
WEATHER = [
    ("WR_1", "S_001", "20250715080000", 32.5, 55.0, 1013.0, 12.0, 0.0),
    ("WR_2", "S_001", "20250715190000", 39.2, 40.0, 1010.0, 18.0, 0.0),
    ("WR_3", "S_003", "20250715073000", 28.0, 60.0, 1012.0, 10.0, 0.0),
]
TRAFFIC = [
    ("TE_1", "S_002", "20250715081500", 120, 35.0, "MEDIUM", "NONE"),
    ("TE_2", "S_002", "20250715183000", 600, 12.0, "CRITICAL", "JAM"),
    ("TE_3", "S_001", "20250715120000", 50, 45.0, "LOW", "NONE"),
]
ZONES = [
    ("Z_A", "Centre", "COMMERCIAL", 50000, 2.5, "District 01"),
    ("Z_B", "Aéroport", "INDUSTRIAL", 1000, 12.0, "District 02"),
]


@pytest.fixture(scope="module")
def city(spark) -> CityTables:
    return CityTables(
        sensors=with_installation_date(spark.createDataFrame(SENSORS, schemas.SENSORS)),
        weather=with_event_time(spark.createDataFrame(WEATHER, schemas.WEATHER)),
        traffic=with_event_time(spark.createDataFrame(TRAFFIC, schemas.TRAFFIC)),
        zones=spark.createDataFrame(ZONES, schemas.ZONES),
    )


def test_as_written_enrichment(city):
    rows = enrich.enrich_sensor_data(*city.validated())
    assert rows.columns == schemas.ENRICHED_COLUMNS
    got = sorted(
        (r.sensor_id, r.date, r.reading_id, r.event_id, r.time_slot, r.is_peak_hour,
         r.weather_alert, r.day_of_week, r.active_sensor_count_by_zone)
        for r in rows.collect()
    )
    assert got == [
        ("S_001", "2025-07-15", "WR_1", "TE_3", "Morning", 1, 0, "TUESDAY", 2),
        ("S_001", "2025-07-15", "WR_2", "TE_3", "Evening", 1, 1, "TUESDAY", 2),
        ("S_002", None, None, None, "Unknown", 0, 0, "Unknown", 0),
        ("S_003", "2025-07-15", "WR_3", None, "Morning", 1, 0, "TUESDAY", 2),
    ]


def _daily(df):
    return {
        (r.zone_id, r.date): (
            None if r.avg_temp is None else round(r.avg_temp, 4),
            None if r.avg_humidity is None else round(r.avg_humidity, 4),
            r.avg_speed,
            r.vehicles_total,
            r.active_sensors_in_zone,
        )
        for r in df.collect()
    }


def test_daily_indicators_both_ways(city):
    as_written = rollups.daily_zone_aggregates(enrich.enrich_sensor_data(*city.validated()))
    assert _daily(as_written) == {
        ("Z_A", "2025-07-15"): (33.2333, 51.6667, 45.0, 100, 2),
        ("Z_B", None): (None, None, None, 0, 0),
    }
    exact = rollups.daily_zone_aggregates(enrich.enrich_events(*city.validated()))
    assert _daily(exact) == {
        ("Z_A", "2025-07-15"): (33.2333, 51.6667, 45.0, 50, 1),
        ("Z_B", "2025-07-15"): (None, None, 23.5, 720, 0),
    }


def test_pushed_down_daily_equals_grouping_the_rows(city):
    sensors, weather, traffic, zones = city.validated()
    sz = enrich.join_sensor_zones(sensors, zones)
    stats = enrich.sensor_day_stats(weather, traffic)
    pushed = rollups.daily_zone_aggregates_from_facts(sz, stats)
    grouped = rollups.daily_zone_aggregates(enrich.enrich_sensor_data(*city.validated()))
    assert _daily(pushed) == _daily(grouped)


def test_fanout_two_readings_three_events(spark):
    """2 readings x 3 events on one sensor-day give 6 rows and 3x the vehicles per reading."""
    sensors = [("S_9", "TRAFFIC", "Z_A", "20230101", 0.0, 0.0, "ACTIVE")]
    weather = [(f"WR_{i}", "S_9", f"2025030{1}0{i}0000", 10.0, 50.0, 1000.0, 1.0, 0.0) for i in (1, 2)]
    traffic = [(f"TE_{i}", "S_9", f"202503010{i}3000", 10 * i, 30.0, "LOW", "NONE") for i in (1, 2, 3)]
    t = CityTables(
        sensors=with_installation_date(spark.createDataFrame(sensors, schemas.SENSORS)),
        weather=with_event_time(spark.createDataFrame(weather, schemas.WEATHER)),
        traffic=with_event_time(spark.createDataFrame(traffic, schemas.TRAFFIC)),
        zones=spark.createDataFrame(ZONES, schemas.ZONES),
    )
    rows = enrich.enrich_sensor_data(*t.validated())
    assert rows.count() == 6
    assert rows.agg(F.sum("vehicle_count")).first()[0] == 2 * (10 + 20 + 30)
    assert rows.select("active_sensor_count_by_zone").distinct().first()[0] == 6
