"""The weekly report on traffic and weather for the whole city, its districts and its zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.joins import broadcast_if_small
from citypulse.settings import DEFAULT_RULES, Rules


def sensor_areas(sensors_valid: DataFrame, zones_valid: DataFrame) -> DataFrame:
    """Each sensor's areas, once each: the city, its zones and their districts."""
    zones = sensors_valid.where(F.col("zone_id").isNotNull()).select("sensor_id", "zone_id").distinct()
    districts = zones_valid.select("zone_id", F.trim("district").alias("area")).where("area IS NOT NULL").distinct()
    city = sensors_valid.select("sensor_id", F.lit("CITY").alias("level"), F.lit("CITY").alias("area"))
    return (
        city.union(zones.select("sensor_id", F.lit("ZONE"), "zone_id"))
        .union(zones.join(districts, "zone_id").select("sensor_id", F.lit("DISTRICT"), "area"))
        .distinct()
    )


def weekly_city_report(
    sensors_valid: DataFrame,
    weather_valid: DataFrame,
    traffic_valid: DataFrame,
    zones_valid: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per area and week (from Monday on) with a fact: vehicles, their change from the week
    before, incidents, and mean speed and temperature.

    A fact delivered repeatedly counts once, and once in each area of its sensor.  Facts are
    summed per sensor and week before they meet their areas, so the whole city, which holds
    every fact, is as little work as a zone.  ``vehicles_change`` is NULL if the area has no
    fact in the week before.
    """
    incident = F.col("incident_type").isin(*rules.alerts.incident_types)
    week = F.trunc(F.to_date("date"), "week").alias("week")
    dated = F.col("date").isNotNull()
    events = traffic_valid.where(dated).select(
        "event_id", "sensor_id", week, F.col("vehicle_count").cast("long").alias("vehicles"),
        F.coalesce(incident, F.lit(False)).cast("long").alias("incidents"), "avg_speed",
    ).dropDuplicates(["event_id"]).drop("event_id")
    readings = weather_valid.where(dated).select(
        "reading_id", "sensor_id", week, "temperature"
    ).dropDuplicates(["reading_id"]).drop("reading_id")
    measures = ("avg_speed", "temperature")
    weekly = events.unionByName(readings, allowMissingColumns=True).groupBy("sensor_id", "week").agg(
        F.sum("vehicles").alias("vehicles"),
        F.sum("incidents").alias("incidents"),
        *(F.sum(m).alias(m) for m in measures),
        *(F.count(m).alias(f"n_{m}") for m in measures),
    )
    areas = broadcast_if_small(sensor_areas(sensors_valid, zones_valid), rules.joins.broadcast_max_rows)
    speed, temperature = (F.try_divide(F.sum(m), F.sum(f"n_{m}")) for m in measures)
    report = weekly.join(areas, "sensor_id").groupBy("level", "area", "week").agg(
        F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles_total"),
        F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents"),
        speed.alias("avg_speed"),
        temperature.alias("avg_temp"),
    )
    by_week = Window.partitionBy("level", "area").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    change = F.when(follows, F.col("vehicles_total") - F.lag("vehicles_total").over(by_week))
    return report.select(
        "level", "area", F.date_format("week", "yyyy-MM-dd").alias("week_start"), "vehicles_total",
        change.alias("vehicles_change"), "incidents", "avg_speed", "avg_temp",
    )
