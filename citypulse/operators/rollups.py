"""Daily zone indicators and the traffic and weather profiles built on enrichments.

Every rollup is a ``groupBy`` whose partial aggregate runs map-side, so a hot
zone or day is reduced before the shuffle.  NULL keys form their own groups and
text keys compare exactly (Unicode form, case and spaces stay apart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.functions.stamps import stamp_hour
from citypulse.operators.enrich import approx_distinct
from citypulse.settings import DEFAULT_RULES, Rules


def daily_zone_aggregates(enriched: DataFrame) -> DataFrame:
    """Per (zone_id, zone_name, date): mean temperature, humidity and speed,
    vehicle total (NULL counted as 0) and the zone's active-sensor figure.

    Works on either enrichment; every row counts, so over the as-written one
    fan-out re-weights the means and multiplies vehicles.
    """
    return enriched.groupBy("zone_id", "zone_name", "date").agg(
        F.avg("temperature").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("avg_speed").alias("avg_speed"),
        F.sum(F.coalesce(F.col("vehicle_count"), F.lit(0))).cast("long").alias("vehicles_total"),
        F.max("active_sensor_count_by_zone").alias("active_sensors_in_zone"),
    ).select(*schemas.DAILY_AGG_COLUMNS)


def _event_rows(enriched_events: DataFrame) -> DataFrame:
    return enriched_events.where(F.col("event_id").isNotNull())


def _reading_rows(enriched_events: DataFrame) -> DataFrame:
    return enriched_events.where(F.col("reading_id").isNotNull())


def hourly_zone_traffic(enriched_events: DataFrame) -> DataFrame:
    """Events per zone, day and hour (0-23 of the parsed stamp) with volume and mean speed."""
    return (
        _event_rows(enriched_events)
        .where(F.col("event_ts").isNotNull())
        .withColumn("hour", stamp_hour("timestamp"))
        .groupBy("zone_id", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("vehicle_count").cast("long").alias("vehicles_total"),
            F.avg("avg_speed").alias("avg_speed"),
        )
    )


def peak_hour_traffic_by_zone(enriched_events: DataFrame) -> DataFrame:
    """Events per zone and day split by the rush-hour flag, with volume and mean speed."""
    return (
        _event_rows(enriched_events)
        .groupBy("zone_id", "date", "is_peak_hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("vehicle_count").cast("long").alias("vehicles_total"),
            F.avg("avg_speed").alias("avg_speed"),
        )
    )


def time_slot_weather_profile(enriched_events: DataFrame) -> DataFrame:
    """Readings per zone and part of day (Unknown included) with means and alert count."""
    return (
        _reading_rows(enriched_events)
        .groupBy("zone_id", "time_slot")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("avg_temp"),
            F.avg("humidity").alias("avg_humidity"),
            F.sum("weather_alert").cast("long").alias("weather_alerts"),
        )
    )


def day_of_week_traffic_profile(enriched_events: DataFrame) -> DataFrame:
    """Events per zone and weekday (Unknown included): count, vehicles and distinct days."""
    return (
        _event_rows(enriched_events)
        .groupBy("zone_id", "day_of_week")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("vehicle_count").cast("long").alias("vehicles_total"),
            F.count_distinct("date").cast("long").alias("days"),
        )
    )


def top_zones_by_daily_vehicles(daily: DataFrame, k: int = 5) -> DataFrame:
    """For each day, the ``k`` zone rows with the most vehicles.

    Ties go to the smaller zone_id, then zone_name (byte order, NULL first).
    The ranking window runs over the already aggregated zone-day rows, so each
    day's partition holds at most one row per zone name.
    """
    order = Window.partitionBy("date").orderBy(
        F.col("vehicles_total").desc(), F.col("zone_id").asc(), F.col("zone_name").asc_nulls_first()
    )
    return (
        daily.where(F.col("date").isNotNull() & F.col("zone_id").isNotNull())
        .select("date", "zone_id", "zone_name", "vehicles_total")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "zone_id", "zone_name", "vehicles_total")
    )


def reporting_sensors_approx(enriched_events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reporting sensors per zone and day (fact rows with a date)."""
    return (
        enriched_events.where(
            (F.col("reading_id").isNotNull() | F.col("event_id").isNotNull())
            & F.col("date").isNotNull()
        )
        .groupBy("zone_id", "date")
        .agg(approx_distinct(F.col("sensor_id"), lg_k).alias("reporting_sensors"))
    )


def reconcile_daily_aggregates(as_written: DataFrame, exact: DataFrame) -> DataFrame:
    """Both daily indicator sets side by side per (zone_id, zone_name, date), NULL matching NULL."""
    keys = ["zone_id", "zone_name", "date"]
    a = as_written.select(
        *[F.col(k).alias(f"a_{k}") for k in keys],
        F.col("vehicles_total").alias("vehicles_as_written"),
        F.col("avg_temp").alias("avg_temp_as_written"),
    )
    b = exact.select(
        *[F.col(k).alias(f"b_{k}") for k in keys],
        F.col("vehicles_total").alias("vehicles_exact"),
        F.col("avg_temp").alias("avg_temp_exact"),
    )
    cond = None
    for k in keys:
        part = F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
        cond = part if cond is None else cond & part
    joined = a.join(b, cond, "full_outer")
    # A side that lacks the group has its non-nullable count NULL; take keys from the other.
    a_present = F.col("vehicles_as_written").isNotNull()
    return joined.select(
        *[F.when(a_present, F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k) for k in keys],
        "vehicles_as_written",
        "vehicles_exact",
        "avg_temp_as_written",
        "avg_temp_exact",
    )


def compare_active_counts(row_counts: DataFrame, sensor_counts: DataFrame) -> DataFrame:
    """Per zone (NULL matching NULL): the joined-row count beside the distinct-sensor count."""
    a = row_counts.select(
        F.col("zone_id").alias("a_zone"), F.col("active_sensor_count_by_zone").alias("active_rows")
    )
    b = sensor_counts.select(
        F.col("zone_id").alias("b_zone"),
        F.col("active_sensor_count_by_zone").alias("active_sensors"),
    )
    joined = a.join(b, F.col("a_zone").eqNullSafe(F.col("b_zone")), "full_outer")
    return joined.select(
        F.when(F.col("active_rows").isNotNull(), F.col("a_zone"))
        .otherwise(F.col("b_zone"))
        .alias("zone_id"),
        "active_rows",
        "active_sensors",
    )


def daily_zone_aggregates_from_facts(
    sensor_zones: DataFrame, stats: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The as-written daily indicators without building the same-day join's rows.

    Equal to :func:`daily_zone_aggregates` over ``enrich_sensor_data``: that join
    pairs each of a sensor-day's W readings with each of its T events, so every
    reading counts max(T, 1) times and every event W times.  ``stats`` holds the
    per sensor-day sums and counts (``enrich.sensor_day_stats``); they are
    weighted by the partner count, joined to the zoned sensor rows and summed per
    zone and day.  The zone's ACTIVE rows are summed from the same rows, so each
    feed is read once, and the cost grows with the facts, not with W x T.
    """
    repeat = F.greatest(F.coalesce(F.col("n_e"), F.lit(0)), F.lit(1))
    sensor_days = stats.select(
        "sensor_id",
        "date",
        (F.col("n_w") * repeat).alias("n_rows"),
        (F.col("s_t") * repeat).alias("s_t"),
        (F.col("c_t") * repeat).alias("c_t"),
        (F.col("s_h") * repeat).alias("s_h"),
        (F.col("c_h") * repeat).alias("c_h"),
        (F.col("s_s") * F.col("n_w")).alias("s_s"),
        (F.col("c_s") * F.col("n_w")).alias("c_s"),
        (F.col("s_v") * F.col("n_w")).alias("s_v"),
    )
    active = F.col("status") == rules.validation.active_status
    # One row per sensor and day at most, so a plain left join has no hot sensor.
    rows = sensor_zones.select("sensor_id", "zone_id", "zone_name", "status").join(
        sensor_days, "sensor_id", "left"
    )
    daily = rows.groupBy("zone_id", "zone_name", "date").agg(
        F.try_divide(F.sum("s_t"), F.sum("c_t")).alias("avg_temp"),
        F.try_divide(F.sum("s_h"), F.sum("c_h")).alias("avg_humidity"),
        F.try_divide(F.sum("s_s"), F.sum("c_s")).alias("avg_speed"),
        F.coalesce(F.sum("s_v"), F.lit(0)).cast("long").alias("vehicles_total"),
        F.sum(F.when(active, F.coalesce("n_rows", F.lit(1))).otherwise(0)).alias("active_rows"),
    )
    # This window is over zone-days, not over facts.
    in_zone = F.sum("active_rows").over(Window.partitionBy("zone_id"))
    return daily.withColumn("active_sensors_in_zone", in_zone.cast("long")).select(
        *schemas.DAILY_AGG_COLUMNS
    )


def zone_incident_hotspots(
    enriched_events: DataFrame, incident_types: tuple[str, ...] = ("ACCIDENT", "ROADWORK", "JAM")
) -> DataFrame:
    """Incidents per zone, hour of day (0-23) and type over the whole period.

    Event rows with a parsed stamp whose incident_type is exactly one of
    ``incident_types``; ``incidents`` counts them, ``sensors`` and ``days`` the
    distinct reporting sensors and dates.  Shows where and when road works,
    jams and accidents cluster, for patrol and works planning.
    """
    return (
        _event_rows(enriched_events)
        .where(F.col("event_ts").isNotNull() & F.col("incident_type").isin(*incident_types))
        .withColumn("hour", stamp_hour("timestamp"))
        .groupBy("zone_id", "hour", "incident_type")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_distinct("sensor_id").cast("long").alias("sensors"),
            F.count_distinct("date").cast("long").alias("days"),
        )
    )


def zone_weather_extremes(enriched_events: DataFrame) -> DataFrame:
    """Per zone and day: coldest and warmest reading, strongest wind, extreme readings.

    Reading rows with a date; ``extreme_readings`` sums the weather_alert flag.
    For heat-wave, frost and storm monitoring at zone level.
    """
    return (
        _reading_rows(enriched_events)
        .where(F.col("date").isNotNull())
        .groupBy("zone_id", "date")
        .agg(
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.max(F.nanvl("wind_speed", F.lit(None).cast("double"))).alias("max_wind"),
            F.sum("weather_alert").cast("long").alias("extreme_readings"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
