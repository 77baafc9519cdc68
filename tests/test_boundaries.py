"""Threshold, NULL, NaN and malformed-stamp cases, one built row per case."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.functions import metrics, stamps
from citypulse.operators import enrich, quality

NAN = math.nan


def _kept(spark, schema, rows, validate):
    df = spark.createDataFrame(rows, schema)
    return validate(df).collect()


def test_sensor_bounds(spark):
    base = ["S", "T", "Z", "20230101"]
    rows = [
        (*base, -90.0, -180.0, "ACTIVE"),
        (*base, 90.0, 180.0, "OFFLINE"),
        (*base, 90.01, 0.0, "ACTIVE"),
        (*base, 0.0, -180.01, "ACTIVE"),
        (*base, None, 0.0, "ACTIVE"),
        (*base, NAN, 0.0, "ACTIVE"),
        (*base, 0.0, 0.0, "active"),
        (*base, 0.0, 0.0, "ACTIVE "),
        (*base, 0.0, 0.0, "RETIRED"),
        (*base, 0.0, 0.0, None),
    ]
    kept = _kept(spark, schemas.SENSORS, rows, quality.validate_sensors)
    assert [(r.latitude, r.status) for r in kept] == [(-90.0, "ACTIVE"), (90.0, "OFFLINE")]


@pytest.mark.parametrize(
    "temperature,humidity,pressure,keep",
    [
        (-50.0, 0.0, 800.1, True),
        (60.0, 100.0, NAN, True),
        (-50.1, 50.0, 1000.0, False),
        (60.1, 50.0, 1000.0, False),
        (NAN, 50.0, 1000.0, False),
        (None, 50.0, 1000.0, False),
        (20.0, -0.1, 1000.0, False),
        (20.0, 100.1, 1000.0, False),
        (20.0, NAN, 1000.0, False),
        (20.0, 50.0, 800.0, False),
        (20.0, 50.0, None, False),
    ],
)
def test_weather_bounds(spark, temperature, humidity, pressure, keep):
    row = ("WR", "S", "20250101000000", temperature, humidity, pressure, 1.0, 0.0)
    kept = _kept(spark, schemas.WEATHER, [row], quality.validate_weather)
    assert bool(kept) is keep


@pytest.mark.parametrize(
    "count,speed,keep",
    [(0, 0.0, True), (0, 200.0, True), (-1, 10.0, False), (None, 10.0, False),
     (1, -0.1, False), (1, 200.1, False), (1, NAN, False), (1, None, False)],
)
def test_traffic_bounds(spark, count, speed, keep):
    row = ("TE", "S", "20250101000000", count, speed, "LOW", "NONE")
    assert bool(_kept(spark, schemas.TRAFFIC, [row], quality.validate_traffic)) is keep


@pytest.mark.parametrize(
    "population,area,keep",
    [(0, 0.01, True), (5, NAN, True), (-1, 1.0, False), (None, 1.0, False),
     (5, 0.0, False), (5, None, False)],
)
def test_zone_bounds(spark, population, area, keep):
    row = ("Z", "Name", "PARK", population, area, "District 01")
    assert bool(_kept(spark, schemas.ZONES, [row], quality.validate_zones)) is keep


def test_validators_are_idempotent(spark, odd_dir):
    from citypulse.plans.tables import CityTables

    t = CityTables.from_parquet_dir(spark, odd_dir)
    assert quality.validate_weather(t.weather_valid).count() == t.weather_valid.count()
    assert quality.validate_sensors(t.sensors_valid).count() == t.sensors_valid.count()
    assert quality.validate_traffic(t.traffic_valid).count() == t.traffic_valid.count()
    assert quality.validate_zones(t.zones_valid).count() == t.zones_valid.count()


# stamp, temperature, wind -> time_slot, peak, weather_alert, day_of_week, date
METRIC_CASES = [
    ("20240101055959", 0.0, 50.0, "Night", 0, 0, "MONDAY", "2024-01-01"),
    ("20240101060000", 35.0, NAN, "Morning", 0, 0, "MONDAY", "2024-01-01"),
    ("20240101095959", -0.1, None, "Morning", 1, 1, "MONDAY", "2024-01-01"),
    ("20240101120000", None, 50.1, "Afternoon", 0, 1, "MONDAY", "2024-01-01"),
    ("20240101170000", 35.1, 0.0, "Afternoon", 1, 1, "MONDAY", "2024-01-01"),
    ("20240101195959", NAN, None, "Evening", 1, 0, "MONDAY", "2024-01-01"),
    ("20240101200000", 20.0, 0.0, "Evening", 0, 0, "MONDAY", "2024-01-01"),
    ("2024010108", 40.0, 0.0, "Morning", 1, 1, "MONDAY", None),
    ("20240101250000", 20.0, 0.0, "Evening", 0, 0, "MONDAY", None),
    ("20240230080000", 20.0, 0.0, "Morning", 1, 0, "THURSDAY", None),
    ("20250230080000", 20.0, 0.0, "Morning", 1, 0, "FRIDAY", None),
    ("20241301080000", 40.0, 60.0, "Unknown", 0, 0, "Unknown", None),
    ("20240132080000", 40.0, 60.0, "Unknown", 0, 0, "Unknown", None),
    ("bad", 40.0, 60.0, "Unknown", 0, 0, "Unknown", None),
    (None, 40.0, 60.0, "Unknown", 0, 0, "Unknown", None),
    (" 20240101080000", 40.0, 60.0, "Unknown", 0, 0, "Unknown", None),
    ("20240101080000Z", 40.0, 0.0, "Morning", 1, 1, "MONDAY", None),
    ("2024-01-01T08:00:00", 40.0, 0.0, "Unknown", 0, 0, "Unknown", None),
    ("1704096000000", 40.0, 0.0, "Unknown", 0, 0, "Unknown", None),
]


def test_sensor_metrics_and_dates(spark):
    df = spark.createDataFrame(
        [c[:3] for c in METRIC_CASES], "timestamp string, temperature double, wind_speed double"
    )
    m = metrics.sensor_metrics("timestamp", "temperature", "wind_speed")
    ts = stamps.parse_event_timestamp("timestamp")
    out = df.select(
        *[c.alias(n) for n, c in m.items()], stamps.event_date("timestamp", ts).alias("date")
    ).collect()
    assert [tuple(r) for r in out] == [c[3:] for c in METRIC_CASES]


def test_metrics_of_a_table_read_each_stamp_once(spark):
    df = spark.createDataFrame(
        [c[:3] for c in METRIC_CASES], "timestamp string, temperature double, wind_speed double"
    )
    out = metrics.with_sensor_metrics(df, "timestamp", "temperature", "wind_speed")
    assert [tuple(r)[3:] for r in out.collect()] == [c[3:7] for c in METRIC_CASES]
    through_enrichment = enrich.with_metrics(df)
    plan = through_enrichment._jdf.queryExecution().optimizedPlan().toString()
    assert through_enrichment.columns == out.columns
    assert plan.count("make_date") == 1


def test_event_timestamp_is_wall_clock_read_as_utc(spark):
    df = spark.createDataFrame([("20250301123456",), ("20250301240000",)], "timestamp string")
    got = df.select(F.unix_seconds(stamps.parse_event_timestamp("timestamp"))).collect()
    assert got[0][0] == int(dt.datetime(2025, 3, 1, 12, 34, 56, tzinfo=dt.timezone.utc).timestamp())
    assert got[1][0] is None


@pytest.mark.parametrize(
    "text,expected",
    [("20230115", dt.date(2023, 1, 15)), ("20230230", None), ("00000000", None),
     ("20231301", None), ("2023011", None), ("2023-01-15", None), ("", None), (None, None),
     (" 20230115", None)],
)
def test_installation_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "installation_date string")
    assert df.select(stamps.parse_installation_date("installation_date")).first()[0] == expected


def test_stamp_and_day_agree_at_the_edges(spark):
    """Second 60, a line break at the end and year 0 are no stamps."""
    texts = {
        "20250301235959": "2025-03-01",
        "20250301123460": None,
        "20250301235960": None,
        "20250301120000\n": None,
        "00000301120000": None,
        "00010301120000": "0001-03-01",
        "20250301240000": None,
        "20250301006000": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(
        "t", stamps.parse_event_timestamp("t").alias("ts")
    )
    rows = rows.select("t", stamps.event_date("t", "ts").alias("day"), stamps.date_text_of("ts").alias("same"))
    found = {r.t: (r.day, r.same) for r in rows.collect()}
    assert found == {t: (day, day) for t, day in texts.items()}
    dates = spark.createDataFrame([("20250301\n",), ("20250301",)], "t STRING")
    assert [r[0] is None for r in dates.select(stamps.parse_installation_date("t")).collect()] == [True, False]
