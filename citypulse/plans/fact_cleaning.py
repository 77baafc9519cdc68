"""The job that cleans both fact feeds and files what it rejects.

It writes to one output folder:

``clean/weather_readings``, ``clean/traffic_events``
    every clean fact once, with the feed's own columns, partitioned by date; later jobs can
    read these folders in place of the raw feeds
``rejected/weather_readings``, ``rejected/traffic_events``
    every other fact once, with ``failed_columns``
``report``
    one row per fact: source, record_id, date, copies and failed_columns

A rerun replaces all of them.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.cleaning import checked_events, checked_readings
from citypulse.plans.tables import CityTables

REPORT = "source STRING, record_id STRING, date STRING, copies BIGINT, failed_columns STRING"


def _write(df: DataFrame, path: str, by_date: bool = False) -> None:
    if by_date:
        df = df.hint("rebalance", "date")  # a busy day is split, quiet ones are packed
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy("date") if by_date else writer).parquet(path)


def clean_fact_feeds(spark: SparkSession, tables: CityTables, output_path: str) -> DataFrame:
    """Clean both feeds into ``output_path`` and return the report as it was written."""
    feeds = {
        "weather": ("weather_readings", checked_readings(tables.weather, tables.sensors_valid, tables.rules)),
        "traffic": ("traffic_events", checked_events(tables.traffic, tables.sensors_valid, tables.rules)),
    }
    report = os.path.join(output_path, "report")
    for source, (name, checked) in feeds.items():
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = checked.where("failed_columns IS NULL").drop("copies", "failed_columns")
            rejected = checked.where("failed_columns IS NOT NULL").drop("copies", "date")
            _write(clean, os.path.join(output_path, "clean", name), by_date=True)
            _write(rejected, os.path.join(output_path, "rejected", name))
            record_id = F.col(checked.columns[0]).alias("record_id")
            _write(
                checked.select(record_id, "date", "copies", "failed_columns"),
                os.path.join(report, f"source={source}"),
            )
        finally:
            checked.unpersist()
    written = spark.read.schema(REPORT).parquet(report)
    return written.select("source", "record_id", "date", "copies", "failed_columns")
