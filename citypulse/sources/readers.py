"""Readers of the four feeds, each with its fixed schema and derived columns.

Every reader returns a lazy DataFrame: files are listed, nothing is read until an
action runs, so filters and column pruning of later steps reach the file scan.

* sensors: multi-line JSON array (fields bind by name) or Parquet; adds
  ``installation_dt``.
* weather readings: headed CSV (fields bind by position, PERMISSIVE: a bad field
  becomes NULL and the row stays) or Parquet; adds ``event_ts`` and ``date``.
* traffic events: Parquet, falling back to a sibling CSV file when the Parquet
  path does not exist; adds ``event_ts`` and ``date``.
* zones: headed UTF-8 CSV or Parquet, text kept byte for byte.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from citypulse import schemas
from citypulse.functions.stamps import event_date, parse_event_timestamp, parse_installation_date


def with_installation_date(sensors: DataFrame) -> DataFrame:
    """Add ``installation_dt``: the date named by ``installation_date``, or NULL."""
    return sensors.withColumn("installation_dt", parse_installation_date("installation_date"))


def with_event_time(facts: DataFrame) -> DataFrame:
    """Add ``event_ts`` (parsed stamp) and ``date`` (its day as yyyy-MM-dd text)."""
    return facts.withColumn("event_ts", parse_event_timestamp("timestamp")).withColumn(
        "date", event_date("timestamp", "event_ts")
    )


def _csv_reader(spark: SparkSession, schema, multi_line: bool = False):
    # No inference, header line skipped, binding by position, PERMISSIVE mode.
    # ``enforceSchema`` keeps positional binding even if header names differ.
    # Quoted fields spanning lines need ``multi_line``, which makes each file
    # unsplittable (one task per file), so the fact feeds leave it off unless asked to;
    # without it, a record with a line break in a text field is read as two.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        # Keep text byte for byte: no trimming of leading or trailing spaces.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
    )


# --- raw tables ------------------------------------------------------------


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw feed stored as Parquet, read with its fixed schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[table]).parquet(path)


def read_sensors_parquet(spark: SparkSession, path: str) -> DataFrame:
    return with_installation_date(read_raw_parquet(spark, path, "sensors"))


def read_weather_parquet(spark: SparkSession, path: str) -> DataFrame:
    return with_event_time(read_raw_parquet(spark, path, "weather_readings"))


def read_traffic_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Traffic events from Parquet with the fixed schema, plus ``event_ts`` and ``date``."""
    return with_event_time(read_raw_parquet(spark, path, "traffic_events"))


def read_zones_parquet(spark: SparkSession, path: str) -> DataFrame:
    return read_raw_parquet(spark, path, "city_zones")


# --- interchange formats ---------------------------------------------------


def read_sensors_json(spark: SparkSession, path: str) -> DataFrame:
    """Sensor registry from one multi-line JSON array of objects.

    Fields bind by name, unknown fields are ignored and nothing is inferred.
    A multi-line JSON file cannot be split, so each file is read by one task;
    deliver a large registry as several files.
    """
    raw = (
        spark.read.schema(schemas.SENSORS)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("allowNonNumericNumbers", True)
        .json(path)
    )
    return with_installation_date(raw)


def read_weather_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Weather readings from headed CSV, malformed fields read as NULL, rows kept."""
    raw = _csv_reader(spark, schemas.WEATHER, multi_line).csv(path)
    return with_event_time(raw)


def read_zones_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Zone registry from headed UTF-8 CSV with the fixed schema; names may hold line breaks."""
    return _csv_reader(spark, schemas.ZONES, multi_line).csv(path)


def read_traffic_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    raw = _csv_reader(spark, schemas.TRAFFIC, multi_line).csv(path)
    return with_event_time(raw)


def traffic_csv_fallback_path(path: str) -> str:
    """Sibling CSV of a traffic path: ``x.parquet`` becomes ``x.csv``, else ``.csv`` is appended."""
    if path.endswith(".parquet"):
        return re.sub(r"\.parquet$", ".csv", path)
    return path + ".csv"


def read_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Traffic events from Parquet, or from the sibling CSV when the path is missing.

    Only a missing path falls back.  A present but unreadable Parquet file is
    not masked: it fails the job when its rows are read.
    """
    try:
        return read_traffic_parquet(spark, path)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() != "PATH_NOT_FOUND" and (
            "PATH_NOT_FOUND" not in str(err)
        ):
            raise
    return read_traffic_csv(spark, traffic_csv_fallback_path(path))
