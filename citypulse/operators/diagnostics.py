"""Data-quality reports: what the joins drop, multiply or cannot read.

These explain the gaps between the raw feeds and the enrichments: facts no
sensor claims, sensors without zones or facts, sensor-days the same-day join
multiplies or loses, repeated deliveries and unreadable stamps.  All are semi,
anti or aggregate joins against distinct keys, so a hot sensor or zone is
reduced map-side before any shuffle and nothing is paired row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.metrics import weather_alert
from citypulse.functions.stamps import lenient_stamp_parts
from citypulse.settings import DEFAULT_RULES, Rules


def _ids(df: DataFrame, col: str = "sensor_id") -> DataFrame:
    return df.select(col).distinct()


def fact_keys(weather_valid: DataFrame, traffic_valid: DataFrame) -> DataFrame:
    """source, record_id and sensor_id of every valid reading and event, repeats kept."""
    return weather_valid.select(
        F.lit("weather").alias("source"), F.col("reading_id").alias("record_id"), "sensor_id"
    ).unionByName(
        traffic_valid.select(
            F.lit("traffic").alias("source"), F.col("event_id").alias("record_id"), "sensor_id"
        )
    )


def orphan_facts(
    sensors_raw: DataFrame,
    sensors_valid: DataFrame,
    weather_valid: DataFrame,
    traffic_valid: DataFrame,
) -> DataFrame:
    """Valid facts whose sensor_id matches no valid sensor, with the reason.

    ``unregistered`` when no sensor row at all carries that exact id, else
    ``invalid_sensor``.
    """
    orphans = fact_keys(weather_valid, traffic_valid).join(
        _ids(sensors_valid), "sensor_id", "left_anti"
    )
    registered = _ids(sensors_raw).withColumn("registered", F.lit(True))
    return orphans.join(registered, "sensor_id", "left").select(
        "source",
        "record_id",
        "sensor_id",
        F.when(F.col("registered"), "invalid_sensor").otherwise("unregistered").alias("reason"),
    )


def silent_sensors(
    sensors_valid: DataFrame, weather_valid: DataFrame, traffic_valid: DataFrame
) -> DataFrame:
    """Distinct valid sensor ids with no valid reading and no valid event of that exact id."""
    reporting = _ids(weather_valid).unionByName(_ids(traffic_valid))
    return _ids(sensors_valid).join(reporting, "sensor_id", "left_anti")


def sensors_without_zone(
    sensors_valid: DataFrame, zones_raw: DataFrame, zones_valid: DataFrame
) -> DataFrame:
    """Valid sensor rows with no valid zone of exactly their zone_id, with the reason.

    ``no_zone`` for a NULL zone_id, ``unknown_zone`` when no zone row has that
    id, else ``invalid_zone``.
    """
    unmatched = sensors_valid.select("sensor_id", "zone_id").join(
        _ids(zones_valid, "zone_id"), "zone_id", "left_anti"
    )
    known = _ids(zones_raw, "zone_id").withColumn("known", F.lit(True))
    return unmatched.join(known, "zone_id", "left").select(
        "sensor_id",
        "zone_id",
        F.when(F.col("zone_id").isNull(), "no_zone")
        .when(F.col("known"), "invalid_zone")
        .otherwise("unknown_zone")
        .alias("reason"),
    )


def _claimed(facts: DataFrame, sensors_valid: DataFrame) -> DataFrame:
    """Facts of a valid sensor, or sums of them; repeated registry rows multiply nothing.

    Sum up first where that is possible: the join brings all rows of a sensor to one task.
    An inner join, since Spark would move a semi join below the sums.
    """
    return facts.join(_ids(sensors_valid), "sensor_id")


def sensor_day_counts(
    sensors_valid: DataFrame, weather_valid: DataFrame, traffic_valid: DataFrame
) -> DataFrame:
    """Per (sensor_id, date) of a valid sensor with a dated fact: reading and event
    counts, mean reading temperature and event vehicle total (0 if none)."""
    facts = weather_valid.select(
        "sensor_id", "date", F.lit(1).alias("is_reading"), "temperature",
        F.lit(None).cast("int").alias("vehicle_count"),
    ).unionByName(
        traffic_valid.select(
            "sensor_id", "date", F.lit(0).alias("is_reading"),
            F.lit(None).cast("double").alias("temperature"), "vehicle_count",
        )
    )
    days = facts.where(F.col("date").isNotNull()).groupBy("sensor_id", "date").agg(
        F.sum("is_reading").cast("long").alias("readings"),
        F.sum(1 - F.col("is_reading")).cast("long").alias("events"),
        F.avg("temperature").alias("avg_temp"),
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("long").alias("vehicles_total"),
    )
    return _claimed(days, sensors_valid)


def fanout_sensor_days(
    sensors_valid: DataFrame, weather_valid: DataFrame, traffic_valid: DataFrame
) -> DataFrame:
    """Sensor-days with both readings and events, and the rows the same-day join makes."""
    return (
        sensor_day_counts(sensors_valid, weather_valid, traffic_valid)
        .where((F.col("readings") > 0) & (F.col("events") > 0))
        .select(
            "sensor_id", "date", "readings", "events",
            (F.col("readings") * F.col("events")).alias("joined_rows"),
        )
    )


def lost_traffic_events(
    sensors_valid: DataFrame, weather_valid: DataFrame, traffic_valid: DataFrame
) -> DataFrame:
    """Valid events of valid sensors with no valid reading of that sensor on their day.

    Events with a NULL date are lost too, since NULL never matches.
    """
    reading_days = weather_valid.where(F.col("date").isNotNull()).select(
        "sensor_id", "date"
    ).distinct()
    events = _claimed(
        traffic_valid.select("event_id", "sensor_id", "date", "vehicle_count"), sensors_valid
    )
    return events.join(reading_days, ["sensor_id", "date"], "left_anti").select(
        "event_id", "sensor_id", "date", "vehicle_count"
    )


def extreme_weather_sensor_days(
    sensors_valid: DataFrame, weather_valid: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sensor-days with at least one extreme reading (lenient stamp rule applies)."""
    parts = lenient_stamp_parts("timestamp")
    flagged = weather_valid.where(F.col("date").isNotNull()).select(
        "sensor_id",
        "date",
        F.when(
            parts["usable"], weather_alert("temperature", "wind_speed", rules.features)
        ).otherwise(0).alias("alert"),
    )
    days = (
        flagged.groupBy("sensor_id", "date")
        .agg(
            F.sum("alert").cast("long").alias("alert_readings"),
            F.count(F.lit(1)).alias("readings"),
        )
        .where(F.col("alert_readings") > 0)
    )
    return _claimed(days, sensors_valid)


def repeated_fact_ids(weather_raw: DataFrame, traffic_raw: DataFrame) -> DataFrame:
    """Reading or event ids delivered more than once, with the number of copies."""

    def copies(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return (
            df.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), F.col(id_col).alias("record_id"), "copies")
        )

    return copies(weather_raw, "weather", "reading_id").unionByName(
        copies(traffic_raw, "traffic", "event_id")
    )


def unparsable_stamps(weather_valid: DataFrame, traffic_valid: DataFrame) -> DataFrame:
    """Per source: valid facts whose stamp does not parse, and how many the lenient rule reads."""

    def counts(df: DataFrame, source: str) -> DataFrame:
        unparsed = F.col("event_ts").isNull()
        usable = lenient_stamp_parts("timestamp")["usable"]
        return df.agg(
            F.count_if(unparsed).cast("long").alias("unparsed"),
            F.count_if(unparsed & usable).cast("long").alias("still_usable"),
        ).select(F.lit(source).alias("source"), "unparsed", "still_usable")

    return counts(weather_valid, "weather").unionByName(counts(traffic_valid, "traffic"))


def zone_sensor_inventory(sensors_valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per zone: distinct sensors by status and the number of valid rows.

    De-duplicating (zone, sensor, status) first turns three distinct counts into
    plain conditional counts over one shuffle, instead of one expanded copy of
    the rows per distinct count.
    """
    per_status = sensors_valid.groupBy("zone_id", "sensor_id", "status").agg(
        F.count(F.lit(1)).alias("n")
    )
    active, maintenance, offline = (
        rules.validation.active_status,
        rules.alerts.maintenance_status,
        rules.alerts.offline_status,
    )
    return per_status.groupBy("zone_id").agg(
        F.count_if(F.col("status") == active).cast("long").alias("active_sensors"),
        F.count_if(F.col("status") == maintenance).cast("long").alias("maintenance_sensors"),
        F.count_if(F.col("status") == offline).cast("long").alias("offline_sensors"),
        F.sum("n").cast("long").alias("sensor_rows"),
    )


MINUTES_PER_DAY = 24 * 60


def sensor_uptime_daily(sensors_valid: DataFrame, weather_valid: DataFrame) -> DataFrame:
    """Per valid sensor and day: distinct minutes with a valid, parsed reading and their share.

    ``minutes_reported`` counts distinct minute stamps (repeated deliveries of a
    minute count once); ``uptime`` divides by the minutes of a day.  A sensor
    whose uptime falls day after day is failing before it goes silent.  The
    distinct count is planned as a (sensor, day, minute) aggregate, so a sensor
    reporting every minute is spread over many tasks.
    """
    minutes = weather_valid.where(F.col("event_ts").isNotNull()).select(
        "sensor_id", "date", F.substring("timestamp", 9, 4).alias("minute")
    )
    days = minutes.groupBy("sensor_id", "date").agg(
        F.count_distinct("minute").cast("long").alias("minutes_reported")
    )
    return _claimed(days, sensors_valid).withColumn(
        "uptime", F.col("minutes_reported") / F.lit(float(MINUTES_PER_DAY))
    )
