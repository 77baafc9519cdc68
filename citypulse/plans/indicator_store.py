"""A stored dataset of daily zone indicators that takes in deliveries of facts.

The store is a folder with two parts:

``facts/<feed>/delivery=<name>/date=<day>``
    the valid facts of each delivery
``indicators/date=<day>``
    the daily zone indicators over the facts of all deliveries

A delivery names the days that it touches.  Only these are computed anew, from the facts of those
days alone, and only their folders are replaced; the files of all other days stay as they are.
A delivery that is taken in again replaces its own facts, so nothing changes.  If a run fails half
way, taking in the delivery again completes it (but for days that a mended one no longer has).
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse import schemas
from citypulse.operators import enrich, rollups
from citypulse.operators.joins import broadcast_if_small
from citypulse.operators.quality import validate_traffic, validate_weather
from citypulse.settings import DEFAULT_RULES, Rules
from citypulse.sources.readers import with_event_time

_FEEDS = {"weather_readings": validate_weather, "traffic_events": validate_traffic}
_PLACES = T.StructType([T.StructField("delivery", T.StringType()), T.StructField("date", T.StringType())])


@dataclass(frozen=True)
class IndicatorStore:
    """The store in ``path``, over the given valid sensors and zones."""

    spark: SparkSession
    path: str
    sensors_valid: DataFrame
    zones_valid: DataFrame
    rules: Rules = DEFAULT_RULES

    def _facts_path(self, feed: str) -> str:
        return os.path.join(self.path, "facts", feed)

    def _facts(self, feed: str, days: list[str]) -> DataFrame:
        """The facts of all deliveries on ``days``; only the folders of these are read."""
        schema = T.StructType([*schemas.RAW_SCHEMAS[feed].fields, *_PLACES.fields])
        stored = self.spark.read.schema(schema).parquet(self._facts_path(feed))
        return with_event_time(stored.where(F.col("date").isin(days)).drop("date", "delivery"))

    def _keep(self, feed: str, facts: DataFrame, delivery: str) -> list[str]:
        """Store the delivery's facts in place of those it had before; the days of either."""
        claimed = facts.join(
            broadcast_if_small(self.sensors_valid.select("sensor_id").distinct(), self.rules.joins.broadcast_max_rows),
            "sensor_id",
            "left_semi",
        )
        valid = _FEEDS[feed](claimed, self.rules.validation).where(F.col("date").isNotNull())
        path = os.path.join(self._facts_path(feed), f"delivery={delivery}")
        before = self._days(path)
        (
            valid.select(*schemas.RAW_SCHEMAS[feed].fieldNames(), "date")
            .hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("date")
            .parquet(path)
        )
        return [*before, *self._days(path)]

    def _days(self, path: str) -> list[str]:
        """The days that a dataset partitioned by date has folders for."""
        try:
            stored = self.spark.read.schema("date STRING").parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r.date for r in stored.select("date").distinct().collect()]

    def take_in(self, delivery: str, weather: DataFrame, traffic: DataFrame) -> list[str]:
        """Take in the readings and events of a delivery (with ``event_ts`` and ``date``), bring the
        indicators of the days it touches up to date, and return these days.

        A day is touched by a valid fact of a valid sensor.  A delivery that had other facts
        when it was taken in before also touches the days of those.
        """
        if not re.fullmatch(r"[\w-]+", delivery):
            raise ValueError("the name of a delivery may hold letters, digits, _ and - only")
        days = sorted(
            {*self._keep("weather_readings", weather, delivery), *self._keep("traffic_events", traffic, delivery)}
        )
        if days:
            enriched = enrich.enrich_events(
                self.sensors_valid,
                self._facts("weather_readings", days),
                self._facts("traffic_events", days),
                self.zones_valid,
                self.rules,
            )
            daily = rollups.daily_zone_aggregates(enriched.where(F.col("date").isNotNull()))
            # A row without a total for each day, so that a day that lost all its facts is emptied.
            computed = self.spark.createDataFrame([(d,) for d in days], "date STRING")
            (
                daily.unionByName(computed, allowMissingColumns=True)
                .repartition("date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date")
                .parquet(os.path.join(self.path, "indicators"))
            )
        return days

    def indicators(self) -> DataFrame:
        """The stored daily zone indicators."""
        stored = self.spark.read.schema(schemas.DAILY_AGG).parquet(os.path.join(self.path, "indicators"))
        return stored.where(F.col("vehicles_total").isNotNull()).select(*schemas.DAILY_AGG_COLUMNS)
