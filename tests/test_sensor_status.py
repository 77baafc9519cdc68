from __future__ import annotations

import datetime as dt
import os
import pathlib

import pytest

from citypulse import schemas
from citypulse.plans import queries, result_sql
from citypulse.streaming import jobs, sensor_status
from tests.oracle import assert_rows_match, duck, rows_of_spark, rows_of_sql

DAY = dt.datetime(2025, 4, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


class Feeds:
    """Made-up facts of sensors a and b, delivered file by file to streams that start anew, on their
    checkpoints, for each delivery."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root
        self.sensors = spark.createDataFrame([("a",), ("a",), ("b",)], "sensor_id STRING")
        self.deliver([], [])

    def deliver(self, readings, events):
        stamp = "{:%Y%m%d%H%M%S}".format
        w = [(i, s, stamp(at(h)), t, 50.0, 1000.0, None, None) for i, s, h, t in readings]
        t = [(i, s, stamp(at(h)), n, 50.0, None, None) for i, s, h, n in events]
        for name, rows in (("weather_readings", w), ("traffic_events", t)):
            made = self.spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).coalesce(1)
            made.write.mode("append").parquet(os.path.join(self.root, name))

    def run(self, start) -> str:
        feeds = [jobs.read_feed(self.spark, os.path.join(self.root, n), schemas.RAW_SCHEMAS[n], 1) for n in ("weather_readings", "traffic_events")]
        out, checkpoint = (os.path.join(self.root, start.__name__, x) for x in ("out", "checkpoint"))
        jobs.run_available(start(*feeds, self.sensors, out, checkpoint))
        return out


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, str(tmp_path))


def test_silences_are_reported_while_they_last_and_corrected(spark, feeds):
    def outages():
        out = feeds.run(sensor_status.stream_reporting_times)
        return {tuple(r) for r in sensor_status.sensor_outages(spark, out).collect()}

    feeds.deliver([("1", "a", 0, 1.0), ("2", "a", 24, 1.0), ("3", "unknown", 90, 1.0)], [("4", "b", 23, 1)])
    assert outages() == set()  # exactly 24 hours are no silence
    feeds.deliver([], [("5", "b", 60, 1)])
    assert outages() == {("a", at(24), None), ("b", at(23), at(60))}
    feeds.deliver([("6", "a", 70, 1.0)], [("4", "b", 23, 1)])
    assert outages() == {("a", at(24), at(70)), ("b", at(23), at(60))}
    feeds.deliver([("7", "b", 40, 1.0), ("8", "a", 30, 1.0)], [])  # two late facts
    assert outages() == {("a", at(30), at(70))}


def test_a_late_fact_never_replaces_a_newer_one(spark, feeds):
    def state():
        out = feeds.run(sensor_status.stream_sensor_state)
        found = sensor_status.sensor_state(spark, out).collect()
        return {(r.sensor_id, r.reading_id, r.event_ts, r.temperature, r.event_id, r.traffic_event_ts, r.vehicle_count) for r in found}

    feeds.deliver([("5", "a", 5, 20.0)], [])
    assert state() == {("a", "5", at(5), 20.0, None, None, None)}
    feeds.deliver([("1", "a", 4, 10.0), ("6", "a", 5, 30.0), ("9", "a", 9, 99.0)], [("7", "a", 1, 3), ("8", "b", 2, 4)])
    want = {("a", "5", at(5), 20.0, "7", at(1), 3), ("b", None, None, None, "8", at(2), 4)}
    assert state() == want
    feeds.deliver([("4", "a", 5, 15.0)], [("7", "a", 1, 3)])
    assert state() == {("a", "4", at(5), 15.0, "7", at(1), 3), ("b", None, None, None, "8", at(2), 4)}


def test_feeds_given_as_uris(spark, tiny_dir):
    uri = pathlib.Path(tiny_dir).resolve().as_uri()
    want = rows_of_sql(duck(tiny_dir), result_sql.SENSOR_OUTAGES)
    assert_rows_match(rows_of_spark(queries.stream_sensor_outages(spark, uri)), want)
