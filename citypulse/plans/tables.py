"""The four city feeds as one bundle, raw and validated.

``CityTables`` holds lazy DataFrames only; building one reads no rows.  The
validated frames are plain filters over the raw ones, so each query's plan
starts at the file scan with its filters pushed down.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators import quality
from citypulse.settings import DEFAULT_RULES, Rules
from citypulse.sources import readers

TABLE_NAMES = ("sensors", "weather_readings", "traffic_events", "city_zones")


@dataclass
class CityTables:
    """Raw feeds (with derived stamp and date columns) and their validated forms."""

    sensors: DataFrame
    weather: DataFrame
    traffic: DataFrame
    zones: DataFrame
    rules: Rules = DEFAULT_RULES

    @classmethod
    def from_parquet_dir(
        cls, spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES
    ) -> CityTables:
        """Read ``sensors``, ``weather_readings``, ``traffic_events`` and ``city_zones``
        Parquet files (or folders) under ``tables_dir``, each with its fixed schema."""

        def path(name: str) -> str:
            return os.path.join(tables_dir, f"{name}.parquet")

        return cls(
            sensors=readers.read_sensors_parquet(spark, path("sensors")),
            weather=readers.read_weather_parquet(spark, path("weather_readings")),
            traffic=readers.read_traffic_parquet(spark, path("traffic_events")),
            zones=readers.read_zones_parquet(spark, path("city_zones")),
            rules=rules,
        )

    @cached_property
    def sensors_valid(self) -> DataFrame:
        return quality.validate_sensors(self.sensors, self.rules.validation)

    @cached_property
    def weather_valid(self) -> DataFrame:
        return quality.validate_weather(self.weather, self.rules.validation)

    @cached_property
    def traffic_valid(self) -> DataFrame:
        return quality.validate_traffic(self.traffic, self.rules.validation)

    @cached_property
    def zones_valid(self) -> DataFrame:
        return quality.validate_zones(self.zones, self.rules.validation)

    def validated(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Validated sensors, readings, events and zones, in the enrichment's argument order."""
        return self.sensors_valid, self.weather_valid, self.traffic_valid, self.zones_valid
