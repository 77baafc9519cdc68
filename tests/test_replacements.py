from __future__ import annotations

import math
import os
import random

import pytest

from citypulse.operators import replacements
from citypulse.operators.replacements import replacement_sensors
from citypulse.plans import queries
from citypulse.plans.tables import CityTables

SCHEMA = "sensor_id STRING, sensor_type STRING, latitude DOUBLE, longitude DOUBLE, status STRING"


def brute_force(rows):
    states, places = {}, {}
    for i, kind, lat, lon, status in rows:
        states.setdefault(i, set()).add(status == "ACTIVE")
        places.setdefault(i, set()).add((kind, lat, lon))
    found = {}
    for i, own in places.items():
        for kind, lat, lon in own if states[i] == {False} else ():
            near = []
            for j, others in places.items():
                for other, lat2, lon2 in others if states[j] == {True} else ():
                    if other == kind:
                        a, b = math.radians(lat), math.radians(lat2)
                        h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon - lon2) / 2) ** 2
                        d = 2 * 6371 * math.asin(min(1, math.sqrt(h)))
                        near.append((round(d, 6), j, d))
            found[i, kind, lat, lon] = min(near)[1:] if near else (None, None)
    return found


def check(rows, found):
    want, got = brute_force(rows), {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert got.keys() == want.keys()
    for key, (sensor, distance) in want.items():
        assert got[key][0] == sensor, (key, got[key], want[key])
        assert got[key][1] == pytest.approx(distance, abs=1e-6)


def test_poles_the_180th_meridian_and_states(spark):
    rows = [
        ("down_pole", "T", 90.0, 12.0, "OFFLINE"), ("a", "T", 89.0, -170.0, "ACTIVE"), ("b", "T", 88.0, 12.0, "ACTIVE"),
        ("down_date_line", "T", 10.0, 179.999, "MAINTENANCE"), ("c", "T", 10.0, -179.999, "ACTIVE"), ("d", "T", 10.0, 179.9, "ACTIVE"),
        ("down_tie", "T", 0.0, 0.0, "OFFLINE"), ("f", "T", 0.0, 0.5, "ACTIVE"), ("e", "T", 0.0, -0.5, "ACTIVE"),
        ("down_here", "T", 48.0, 2.0, "OFFLINE"), ("g", "T", 48.0, 2.0, "ACTIVE"), ("g0", "T", 48.0, 2.0, "ACTIVE"),
        ("mixed", "T", 48.0, 2.0, "ACTIVE"), ("mixed", "T", 48.0, 2.0, "OFFLINE"),
        ("down_alone", "N", 1.0, 1.0, "OFFLINE"), ("down_alone", "N", 2.0, 1.0, "MAINTENANCE"),
        ("down_here", "T", 48.0, 2.0, "OFFLINE"),
    ]
    check(rows, replacement_sensors(spark.createDataFrame(rows, SCHEMA)))


def test_few_comparisons_where_the_working_ones_are_all_far_away(spark, monkeypatch):
    monkeypatch.setattr(replacements, "FEW", 5)
    chance = random.Random(2)
    rows = [(f"s{k}", "T", (45 if k % 2 else 47) + chance.random() / 10, 5 + chance.random() / 10, "ACTIVE" if k % 2 else "OFFLINE") for k in range(600)]
    rows += [(f"r{k}", "T", chance.uniform(-90, 90), chance.uniform(-180, 180), chance.choice(["ACTIVE", "OFFLINE"])) for k in range(300)]
    check(rows, replacement_sensors(spark.createDataFrame(rows, SCHEMA)))


def test_odd_registry(spark, odd_dir):
    rows = CityTables.from_parquet_dir(spark, odd_dir).sensors_valid.select(*SCHEMA.replace("STRING", "").replace("DOUBLE", "").replace(" ", "").split(",")).collect()
    check([tuple(r) for r in rows], queries.replacement_sensors(spark, odd_dir))


def test_no_sensors(spark):
    assert replacement_sensors(spark.createDataFrame([], SCHEMA)).count() == 0
