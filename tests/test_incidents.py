"""Merged incidents beside a comparison of all pairs of reports, and their aftermath, on rows made up
for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from citypulse.operators.aftermath import incident_aftermath
from citypulse.operators.incidents import merge_incident_reports, neighbouring_runs
from citypulse.sources.readers import with_event_time

SENSORS = "sensor_id STRING, latitude DOUBLE, longitude DOUBLE"
EVENTS = "event_id STRING, sensor_id STRING, timestamp STRING, incident_type STRING"
START = dt.datetime(2025, 4, 1, 20)


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def all_pairs(sensors, events):
    """Incidents by comparing every report with every other."""
    places = {}
    for s, *place in sensors:
        places.setdefault(s, set()).add(tuple(place))
    reports = {e: (s, dt.datetime.strptime(t, "%Y%m%d%H%M%S"), kind) for e, s, t, kind in events if s in places and kind}
    group = {e: {e} for e in reports}
    for a, (s, t, kind) in reports.items():
        for b, (r, u, other) in reports.items():
            if a < b and kind == other and abs(t - u) <= dt.timedelta(minutes=15) and group[a] is not group[b]:
                if any(km(p, q) <= 0.3 for p in places[s] for q in places[r]):
                    group[a] |= group[b]
                    for e in group[b]:
                        group[e] = group[a]
    return {
        (min(g), reports[min(g)][2], min(reports[e][1] for e in g), max(reports[e][1] for e in g), len(g), len({reports[e][0] for e in g}))
        for g in group.values()
    }


def test_equals_the_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    # A row of sensors 200 m apart, some at the same place, some at two, and some across the 180th meridian.
    sensors = [(f"s{k}", 48.0 + k // 2 * 0.0018, 2.0) for k in range(30)]
    sensors += [("s1", 10.0, 179.999), ("s2", 10.0, -179.9995), ("p", 90.0, 5.0), ("q", 89.999, -120.0), ("s3", 48.0018, 2.0)]
    events = []
    for k in range(260):
        at = START + dt.timedelta(seconds=draw.randrange(0, 36_000, 60))
        sensor = draw.choice([*sensors, ("unknown",)])[0]
        events.append((f"e{k}", sensor, f"{at:%Y%m%d%H%M%S}", draw.choice(["JAM", "JAM", "ACCIDENT", None])))
    found = merge_incident_reports(
        spark.createDataFrame(sensors, SENSORS), with_event_time(spark.createDataFrame(events + events[:50], EVENTS))
    )
    want = all_pairs(sensors, events)
    assert len(want) > 20 and max(w[4] for w in want) > 5
    assert {tuple(r) for r in found.collect()} == want


def test_fifteen_minutes_still_link_and_no_rows_give_none(spark):
    sensors = spark.createDataFrame([("a", 0.0, -0.0), ("b", -0.0, 0.0)], SENSORS)
    rows = [("1", "a", "20250401235000", "JAM"), ("2", "b", "20250402000500", "JAM"), ("3", "a", "20250402002001", "JAM")]
    events = with_event_time(spark.createDataFrame(rows, EVENTS))
    assert sorted((r.incident_id, r.reports) for r in merge_incident_reports(sensors, events).collect()) == [("1", 2), ("3", 1)]
    assert merge_incident_reports(sensors, events.limit(0)).count() == 0


def test_close_places_are_compared_only_if_they_report_at_about_the_same_time(spark, capsys):
    # 400 places within a few metres; two of them report in adjoining stretches of time.
    spots = spark.range(400).selectExpr(
        "'JAM' AS incident_type", "48 + id * 1e-7 AS latitude", "2D AS longitude", "IF(id = 399, 1, id * 3) AS stretch",
        "stretch * 100 AS start_us", "stretch * 100 AS end_us", "format_string('%03d', id) AS run",
    )
    found = neighbouring_runs(spots, 0.3, 0.3 / 6371, 100)
    assert [tuple(r) for r in found.collect()] == [("000", "399")]
    found.explain()
    join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "stretch" in join


def test_aftermath_counts_quarters_from_the_incident(spark):
    sensors = spark.createDataFrame([("a", "Z"), ("a", "Z"), ("b", "Z"), ("c", "Y")], "sensor_id STRING, zone_id STRING")
    rows = [
        ("0", "a", "20250401110710", 10.0, None),  # a second too early
        ("1", "a", "20250401110711", 20.0, None),
        ("2", "b", "20250401120711", 30.0, "JAM"), ("2", "b", "20250401120711", 30.0, "JAM"),
        ("3", "a", "20250401120711", 50.0, "jam"),
        ("4", "a", "20250401122210", 70.0, None), ("5", "a", "20250401122211", 80.0, None),
        ("6", "b", "20250401140710", 40.0, None), ("7", "b", "20250401140711", 90.0, None),
        ("8", "c", "20250401120711", 99.0, None),
    ]
    events = with_event_time(spark.createDataFrame(rows, "event_id STRING, sensor_id STRING, timestamp STRING, avg_speed DOUBLE, incident_type STRING"))
    assert sorted(tuple(r) for r in incident_aftermath(sensors, events).collect()) == [
        ("Z", "JAM", -60, 1, 20.0, 15.0), ("Z", "JAM", 0, 2, 60.0, 57.5), ("Z", "JAM", 15, 1, 80.0, 57.5), ("Z", "JAM", 105, 1, 40.0, 65.0),
    ]
