"""Readers: fixed schemas, the CSV fallback rule, and partitioned round trips."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from citypulse import schemas
from citypulse.sources import readers

TRAFFIC_ROWS = [
    ("TE_1", "S_1", "20250301080000", 10, 40.0, "LOW", "NONE"),
    ("TE_2", "S_1", "2025030108", 5, 20.0, "HIGH", "ACCIDENT - lorry on its side"),
]


def test_fallback_to_sibling_csv_when_parquet_is_missing(spark):
    folder = tempfile.mkdtemp(prefix="fallback-")
    csv = os.path.join(folder, "traffic_events.csv")
    with open(csv, "w", encoding="utf-8") as f:
        f.write("event_id,sensor_id,timestamp,vehicle_count,avg_speed,traffic_density,incident_type\n")
        for r in TRAFFIC_ROWS:
            f.write(",".join(str(v) for v in r) + "\n")
    df = readers.read_traffic(spark, os.path.join(folder, "traffic_events.parquet"))
    rows = sorted(df.collect())
    assert [r.event_id for r in rows] == ["TE_1", "TE_2"]
    assert rows[0].date == "2025-03-01" and rows[1].event_ts is None
    assert readers.traffic_csv_fallback_path("/x/feed") == "/x/feed.csv"


def test_corrupt_parquet_fails_instead_of_falling_back(spark):
    folder = tempfile.mkdtemp(prefix="corrupt-")
    path = os.path.join(folder, "traffic_events.parquet")
    with open(path, "wb") as f:
        f.write(b"not a parquet file")  # made up for the test: a damaged delivery
    with open(os.path.join(folder, "traffic_events.csv"), "w") as f:
        f.write("event_id\nTE_9\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        readers.read_traffic(spark, path).collect()
