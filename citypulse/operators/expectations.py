"""What to expect of traffic, learned from past weeks: volumes to come and usual speeds.

A few counts in the feeds are absurdly high.  Both models are built so that these carry no
weight: volumes count them as an ordinary busy interval, speeds rest on medians.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.operators.joins import broadcast_if_small
from citypulse.operators.weather_traffic import in_zones
from citypulse.settings import DEFAULT_RULES, Rules

#: The share of counts that are ordinary, and how many times the highest of these is absurd.
ORDINARY = 0.99
ABSURD = 5
#: An hour of the week is believed as much as all days together once it was seen so many times.
WEEKS_TO_TRUST = 21
#: Classes of volume for which the usual speed is learned.
VOLUME_CLASSES = 40
#: km/h expected where there is nothing to learn from.
UNLEARNED_SPEED = 50.0


def forecast_zone_traffic(
    sensors_valid: DataFrame,
    traffic_valid: DataFrame,
    first_day: dt.date,
    days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Vehicles of each zone in every hour of the ``days`` from ``first_day`` on: the forecast from
    the time before, and the actual number as far as events are known.

    The forecast is the zone's mean of that hour over all past days, moved towards the mean of
    the same weekday by how many weeks there are of it.  Hours without events count as 0.
    Zones without past events have no forecast.
    """
    timed = traffic_valid.where(F.col("event_ts").isNotNull())
    past = F.col("date") < first_day.isoformat()
    known = timed.where(past).agg(
        F.min("date").alias("first"), F.percentile_approx("vehicle_count", ORDINARY).alias("high")
    ).first()
    start = dt.date.fromisoformat(known.first) if known.first else first_day
    length = (first_day - start).days
    high = F.lit(known.high or 0)
    ordinary = F.when(F.col("vehicle_count") > ABSURD * high, high).otherwise(F.col("vehicle_count"))
    hour = F.substring("timestamp", 9, 2).cast("int")
    events = in_zones(timed.select("sensor_id", "date", "timestamp", "vehicle_count"), sensors_valid, rules)
    # One row per zone, with the vehicles seen in each of the 168 hours of the week.
    slot = (hour * 10 + F.dayofweek(F.col("date").cast("date"))).alias("slot")
    profiles = (
        events.where(past)
        .groupBy("zone_id", slot)
        .agg(F.sum(ordinary).alias("vehicles"))
        .groupBy("zone_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "vehicles"))).alias("seen"))
    )
    coming = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1)), F.expr("INTERVAL 1 DAY"))
    hours = profiles.withColumn("day", F.explode(coming)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))

    def seen(weekday: Column) -> Column:
        return F.coalesce(F.try_element_at("seen", F.col("hour") * 10 + weekday), F.lit(0))

    # How often the day's weekday occurred since the first day.
    weeks = F.floor((F.lit(length) - 1 - F.pmod(F.datediff(F.lit(first_day), "day") - 1, F.lit(7))) / 7) + 1
    any_day = sum(seen(F.lit(k)) for k in range(1, 8)) / max(length, 1)
    same_weekday = F.when(weeks > 0, seen(F.dayofweek("day")) / weeks).otherwise(any_day)
    last_day = (first_day + dt.timedelta(days - 1)).isoformat()
    actual = (
        events.where(F.col("date").between(first_day.isoformat(), last_day))
        .groupBy("zone_id", "date", hour.alias("hour"))
        .agg(F.sum("vehicle_count").alias("vehicles"))
    )
    return (
        hours.select(
            "zone_id",
            F.date_format("day", "yyyy-MM-dd").alias("date"),
            "hour",
            (any_day + (same_weekday - any_day) * weeks / (weeks + WEEKS_TO_TRUST)).alias("forecast_vehicles"),
        )
        .join(actual, ["zone_id", "date", "hour"], "left")
        .select("zone_id", "date", "hour", F.coalesce("vehicles", F.lit(0)).alias("actual_vehicles"), "forecast_vehicles")
    )


def expected_speeds(traffic_valid: DataFrame, since: dt.datetime) -> DataFrame:
    """Each event from ``since`` on (UTC) once, with the speed that is usual for its volume.

    The usual speed is the median among earlier events with about as many vehicles.  Nothing is
    learned from the events that are judged, and of these only the volume is looked at, so
    an event far below its ``expected_speed`` is a slowdown that traffic does not explain.
    """
    events = traffic_valid.where(F.col("event_ts").isNotNull()).dropDuplicates(["event_id"])
    border = F.lit(since.replace(tzinfo=dt.timezone.utc))
    past = events.where(F.col("event_ts") < border)
    high, usual = past.agg(
        F.percentile_approx("vehicle_count", ORDINARY), F.percentile_approx("avg_speed", 0.5)
    ).first()
    # All counts above the ordinary ones are one class.
    volume = F.least(
        F.lit(VOLUME_CLASSES), F.floor(F.col("vehicle_count") * F.lit(VOLUME_CLASSES / max(high or 1, 1)))
    )
    speeds = past.groupBy(volume.alias("volume")).agg(F.percentile_approx("avg_speed", 0.5).alias("learned"))
    fallback = F.lit(UNLEARNED_SPEED if usual is None else usual)
    return (
        events.where(F.col("event_ts") >= border)
        .withColumn("volume", volume)
        .join(broadcast_if_small(speeds), "volume", "left")
        .select(
            "event_id", "sensor_id", "event_ts", "vehicle_count", "avg_speed",
            F.coalesce("learned", fallback).alias("expected_speed"),
        )
    )
