"""Registry repair, sensor calibration and the weekly report on rows made up for each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.operators.calibration import weather_sensor_calibration, with_median_of_others
from citypulse.operators.registry import repair_sensor_registry
from citypulse.operators.weekly import weekly_city_report
from citypulse.plans.registry_repair import write_json_arrays
from citypulse.sources.readers import read_sensors_json, with_event_time

NAN = float("nan")


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        ("a", "T", " z1 ", "2024-02-29", 1.0, NAN, "active"),
        ("a", "T", "gone", "20240229", 91.0, 2.0, "ACTIVE "),
        ("a", None, None, None, None, None, "broken"),
        ("b", "T", "Z1", "20240230", 0.0, 2.0, "OFFLINE"),
        ("b", "U", "Z2", "2024-1-1", -0.0, 2.0, "ACTIVE"),
    ]
    zones = spark.createDataFrame([("Z1",), ("z2",), (None,)], "zone_id STRING")
    return repair_sensor_registry(spark.createDataFrame(rows, schemas.SENSORS), zones), zones


def test_one_agreed_value_stays_and_the_rest_is_named(repaired):
    assert {tuple(r) for r in repaired[0].collect()} == {
        ("a", "T", "Z1", "20240229", 1.0, 2.0, "ACTIVE", None),
        ("b", None, None, None, 0.0, 2.0, None, "sensor_type,zone_id,installation_date,status"),
    }


def test_repairing_again_changes_nothing(repaired):
    registry, zones = repaired
    assert sorted(repair_sensor_registry(registry, zones).collect()) == sorted(registry.collect())


@pytest.mark.parametrize("rows_per_file", [1, 3, 1000])
def test_every_sensor_comes_back_from_json_arrays(spark, tmp_path, rows_per_file):
    sensors = spark.range(20).select(
        F.format_string('s"%d', "id").alias("sensor_id"), F.lit("T").alias("sensor_type"), F.lit("né\n").alias("zone_id"),
        F.lit("20240101").alias("installation_date"), F.lit(None).cast("double").alias("latitude"),
        (F.col("id") / 7).alias("longitude"), F.lit("ACTIVE").alias("status"),
    )
    path = str(tmp_path / "sensors.json")
    write_json_arrays(sensors, "sensor_id", path, rows_per_file)
    assert sorted(read_sensors_json(spark, path).drop("installation_dt").collect(), key=str) == sorted(sensors.collect(), key=str)
    write_json_arrays(sensors.limit(0), "sensor_id", path)
    assert read_sensors_json(spark, path).count() == 0


def test_median_leaves_the_row_itself_out(spark):
    rows = [("one", 5.0), ("two", 1.0), ("two", 3.0)] + [("odd", v) for v in (1.0, 2.0, 2.0, 7.0, 9.0)]
    rows += [("even", v) for v in (4.0, 1.0, 8.0, 2.0)]
    found = with_median_of_others(spark.createDataFrame(rows, "g STRING, v DOUBLE"), "v", ["g"]).collect()
    assert sorted(tuple(r) for r in found if r.g != "one") == [
        ("even", 1.0, 4.0), ("even", 2.0, 4.0), ("even", 4.0, 2.0), ("even", 8.0, 2.0),
        ("odd", 1.0, 4.5), ("odd", 2.0, 4.5), ("odd", 2.0, 4.5), ("odd", 7.0, 2.0), ("odd", 9.0, 2.0),
        ("two", 1.0, 3.0), ("two", 3.0, 1.0),
    ]
    assert [r.others_v for r in found if r.g == "one"] == [None]


READING = "reading_id STRING, sensor_id STRING, timestamp STRING, temperature DOUBLE, humidity DOUBLE"


def test_sensors_are_compared_in_hours_with_two_others(spark, capsys):
    sensors = spark.createDataFrame([("a", "Z"), ("a", "Z"), ("b", "Z"), ("c", "Z"), ("c", None)], "sensor_id STRING, zone_id STRING")
    rows = [
        ("1", "a", "20250401100000", 10.0, 50.0), ("1", "a", "20250401100000", 10.0, 50.0), ("2", "a", "20250401105959", 20.0, 70.0),
        ("3", "b", "20250401103000", 12.0, 40.0), ("4", "c", "20250401103000", 14.0, 44.0),
        ("5", "a", "20250401110000", 99.0, 1.0), ("6", "b", "20250401110000", 12.0, 40.0), ("7", "c", "soon", 12.0, 40.0),
    ]
    readings = with_event_time(spark.createDataFrame(rows, READING))
    # Readings are dealt out before repeats are sought among them.
    weather_sensor_calibration(sensors, readings).explain()
    assert "hashpartitioning(reading_id" in (plan := capsys.readouterr().out) and "REPARTITION_BY_NUM" in plan
    assert {tuple(r) for r in weather_sensor_calibration(sensors, readings).collect()} == {
        ("a", "Z", 1, 15.0, 13.0, 60.0, 42.0), ("b", "Z", 1, 12.0, 14.5, 40.0, 52.0), ("c", "Z", 1, 14.0, 13.5, 44.0, 50.0),
    }


def test_a_fact_counts_once_in_each_area_and_weeks_begin_on_monday(spark):
    sensors = spark.createDataFrame([("s", "A"), ("s", "B"), ("t", None)], "sensor_id STRING, zone_id STRING")
    zones = spark.createDataFrame([("A", " North "), ("B", "North"), ("C", "South")], "zone_id STRING, district STRING")
    event = "event_id STRING, sensor_id STRING, timestamp STRING, vehicle_count INT, avg_speed DOUBLE, incident_type STRING"
    events = spark.createDataFrame(
        [
            ("1", "s", "20250406235959", 5, 40.0, "JAM"), ("1", "s", "20250406235959", 5, 40.0, "JAM"),
            ("2", "s", "20250407000000", 7, 60.0, "jam"), ("3", "t", "20250421000000", 9, 20.0, None),
            ("4", "unknown", "20250407000000", 100, 60.0, "JAM"), ("5", "s", "later", 100, 60.0, "JAM"),
        ],
        event,
    )
    readings = spark.createDataFrame([("1", "s", "20250414120000", 8.0, 1.0)], READING)
    report = weekly_city_report(sensors, with_event_time(readings), with_event_time(events), zones)
    weeks = [("2025-03-31", 5, None, 1, 40.0, None), ("2025-04-07", 7, 2, 0, 60.0, None), ("2025-04-14", 0, -7, 0, None, 8.0)]
    areas = [("CITY", "CITY"), ("ZONE", "A"), ("ZONE", "B"), ("DISTRICT", "North")]
    assert {tuple(r) for r in report.collect()} == {(*a, *w) for a in areas for w in weeks} | {
        ("CITY", "CITY", "2025-04-21", 9, 9, 0, 20.0, None)
    }
