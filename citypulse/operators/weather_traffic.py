"""Zones' traffic beside the weather at the time, and beside their size.

Facts belong to zones through the sensor registry: to each distinct zone on the valid rows of
their sensor, however often these rows repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.metrics import is_peak_hour
from citypulse.operators.joins import broadcast_if_small
from citypulse.settings import DEFAULT_RULES, Rules

#: Stretches of time over which a zone's events are spread to tasks.
STRETCH_MINUTES = 5


def in_zones(facts: DataFrame, sensors_valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``facts`` with ``zone_id``, once for each distinct non-NULL zone of their sensor."""
    places = sensors_valid.where(F.col("zone_id").isNotNull()).select("sensor_id", "zone_id").distinct()
    return facts.join(broadcast_if_small(places, rules.joins.broadcast_max_rows), "sensor_id")


def _minute(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 60_000_000)


def with_latest_reading(
    events: DataFrame, readings: DataFrame, value: str, max_age_minutes: int = 60
) -> DataFrame:
    """Each event with ``value`` of its zone's latest reading at or before its ``event_ts``, NULL if
    that is older than ``max_age_minutes`` or there is none.

    Both have ``zone_id`` and ``event_ts``; readings also ``reading_id``, the smallest of which
    counts among readings of the same moment.  Readings are first reduced to one per zone and
    moment.  These few are then handed to every short stretch of time that can use them, so a
    zone that holds most events is spread over as many tasks as it has stretches.
    """
    latest = readings.groupBy("zone_id", "event_ts").agg(
        F.min(F.struct("reading_id", value)).getField(value).alias("_value")
    )
    first = F.floor(_minute(F.col("event_ts")) / STRETCH_MINUTES)
    last = F.floor((_minute(F.col("event_ts")) + max_age_minutes) / STRETCH_MINUTES)
    reading_rows = latest.select(
        "zone_id", "event_ts", F.explode(F.sequence(first, last)).alias("_stretch"),
        F.struct(F.col("event_ts").alias("at"), F.col("_value").alias("value")).alias("_reading"),
    )
    event_rows = events.withColumn("_stretch", first)
    # At one moment, readings (not NULL) come before events.
    by_time = Window.partitionBy("zone_id", "_stretch").orderBy("event_ts", F.col("_reading").isNull())
    found = F.last("_reading", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    fresh = F.col("event_ts") <= F.col("_found.at") + F.expr(f"INTERVAL {max_age_minutes} MINUTES")
    return (
        event_rows.withColumn("_event", F.lit(True))
        .unionByName(reading_rows, allowMissingColumns=True)
        .withColumn("_found", found)
        .where(F.col("_event"))
        .select(*events.columns, F.when(fresh, F.col("_found.value")).alias(value))
    )


def rain_impact_on_traffic(
    sensors_valid: DataFrame, weather_valid: DataFrame, traffic_valid: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Traffic per zone, in rush hours and outside them, while it rained and while it was dry.

    An event takes the weather of its zone's latest reading, from any sensor, at most an hour
    old: RAIN if its rainfall is above 0, DRY if it is another number, else UNKNOWN.
    """
    timed = F.col("event_ts").isNotNull()
    readings = in_zones(weather_valid.where(timed).select("sensor_id", "reading_id", "event_ts", "rainfall"), sensors_valid, rules)
    events = in_zones(
        traffic_valid.where(timed).select("sensor_id", "event_ts", "timestamp", "vehicle_count", "avg_speed"),
        sensors_valid,
        rules,
    )
    rainfall = F.nanvl("rainfall", F.lit(None))
    weather = F.when(rainfall > 0, "RAIN").when(rainfall.isNotNull(), "DRY").otherwise("UNKNOWN")
    hour = F.substring("timestamp", 9, 2).cast("int")
    return (
        with_latest_reading(events, readings, "rainfall")
        .groupBy("zone_id", is_peak_hour(hour, rules.features).alias("is_peak_hour"), weather.alias("weather"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("vehicle_count").cast("long").alias("vehicles_total"),
            F.avg("avg_speed").alias("avg_speed"),
        )
    )


def zone_density_per_km2(
    sensors_valid: DataFrame,
    weather_valid: DataFrame,
    traffic_valid: DataFrame,
    zones_valid: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Daily readings and vehicles of each zone, in all and per km² of its area.

    A zone registered with several areas counts once, with the largest.  Facts are summed per
    sensor and day before their zone is looked up, repeated facts included.
    """
    areas = (
        zones_valid.where(~F.isnan("area_km2")).groupBy("zone_id").agg(F.max("area_km2").alias("area_km2"))
    )
    facts = weather_valid.select("sensor_id", "date", F.lit(1).alias("reading"), F.lit(0).alias("vehicles")).union(
        traffic_valid.select("sensor_id", "date", F.lit(0), "vehicle_count")
    )
    sums = F.sum("reading").alias("reading"), F.sum("vehicles").alias("vehicles")
    days = facts.where(F.col("date").isNotNull()).groupBy("sensor_id", "date").agg(*sums)
    daily = (
        in_zones(days, sensors_valid, rules)
        .groupBy("zone_id", "date")
        .agg(F.sum("reading").alias("readings"), F.sum("vehicles").alias("vehicles_total"))
    )
    return daily.join(broadcast_if_small(areas, rules.joins.broadcast_max_rows), "zone_id").select(
        "zone_id",
        "date",
        "area_km2",
        "readings",
        "vehicles_total",
        (F.col("readings") / F.col("area_km2")).alias("readings_per_km2"),
        (F.col("vehicles_total") / F.col("area_km2")).alias("vehicles_per_km2"),
    )
