"""Ready-to-run jobs over a folder holding the four feeds as Parquet.

Each function takes a session and the folder that holds ``sensors.parquet``,
``weather_readings.parquet``, ``traffic_events.parquet`` and
``city_zones.parquet`` and returns a lazy DataFrame (jobs that write, write
under the session's shared checkpoint folder and return what they read back).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.functions import metrics as fm
from citypulse.functions.stamps import stamp_hour
from citypulse.operators import (
    aftermath, calibration, diagnostics, enrich, expectations, incidents, quality, replacements, rollups, weather_traffic, weekly,
)
from citypulse.operators.episodes import alert_episodes as merge_into_episodes
from citypulse.operators.joins import row_count_at_most, tasks_for
from citypulse.plans import fact_cleaning, registry_repair, scratch
from citypulse.plans.tables import CityTables
from citypulse.sources import readers
from citypulse.streaming import jobs as streaming
from citypulse.streaming import sensor_status


def _tables(spark: SparkSession, tables_dir: str) -> CityTables:
    return CityTables.from_parquet_dir(spark, tables_dir)


def _both_feeds(t: CityTables, *cols) -> DataFrame:
    """Every reading and event (valid or not) with source and record_id, repeats kept."""
    w = t.weather.select(
        F.lit("weather").alias("source"), F.col("reading_id").alias("record_id"), *cols
    )
    e = t.traffic.select(
        F.lit("traffic").alias("source"), F.col("event_id").alias("record_id"), *cols
    )
    return w.unionByName(e)


# --- validation ------------------------------------------------------------


def validate_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor rows with plausible coordinates and a known status."""
    t = _tables(spark, tables_dir)
    return t.sensors_valid.select(*schemas.SENSORS.fieldNames())


def validate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with plausible temperature, humidity and pressure."""
    t = _tables(spark, tables_dir)
    return t.weather_valid.select(*schemas.WEATHER.fieldNames())


def validate_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a non-negative vehicle count and a plausible speed."""
    t = _tables(spark, tables_dir)
    return t.traffic_valid.select(*schemas.TRAFFIC.fieldNames())


def validate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones with a non-negative population and a positive area."""
    t = _tables(spark, tables_dir)
    return t.zones_valid.select(*schemas.ZONES.fieldNames())


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after validation for each raw table."""
    t = _tables(spark, tables_dir)
    return quality.validation_summary(
        {
            "sensors": t.sensors,
            "weather_readings": t.weather,
            "traffic_events": t.traffic,
            "city_zones": t.zones,
        },
        t.rules.validation,
    )


# --- scalar features -------------------------------------------------------


def parse_installation_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor row's installation text and the date it names."""
    t = _tables(spark, tables_dir)
    return t.sensors.select("sensor_id", "installation_date", "installation_dt")


def parse_event_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's and event's stamp text and parsed timestamp."""
    return _both_feeds(_tables(spark, tables_dir), "timestamp", "event_ts")


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's and event's calendar day as yyyy-MM-dd text."""
    return _both_feeds(_tables(spark, tables_dir), "date")


def time_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's and event's stamp hour and part of day."""
    t = _tables(spark, tables_dir)
    rows = _both_feeds(t, "timestamp").withColumn("hour", stamp_hour("timestamp"))
    return rows.select(
        "source", "record_id", "hour", fm.time_slot("hour", t.rules.features).alias("time_slot")
    )


def is_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's and event's stamp hour and rush-hour flag."""
    t = _tables(spark, tables_dir)
    rows = _both_feeds(t, "timestamp").withColumn("hour", stamp_hour("timestamp"))
    return rows.select(
        "source",
        "record_id",
        "hour",
        fm.is_peak_hour("hour", t.rules.features).alias("is_peak_hour"),
    )


def weather_alert_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's extreme-weather flag (temperature or wind)."""
    t = _tables(spark, tables_dir)
    return t.weather.select(
        "reading_id",
        fm.weather_alert("temperature", "wind_speed", t.rules.features).alias("weather_alert"),
    )


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's and event's weekday name, from its parsed day."""
    rows = _both_feeds(_tables(spark, tables_dir), "date")
    return rows.select("source", "record_id", fm.weekday_name("date").alias("day_of_week"))


def sensor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reading features under the lenient stamp rule."""
    t = _tables(spark, tables_dir)
    return enrich.with_metrics(t.weather, t.rules).select(
        "reading_id", "time_slot", "is_peak_hour", "weather_alert", "day_of_week"
    )


# --- joins and enrichments -------------------------------------------------


def _sensor_zones(t: CityTables) -> DataFrame:
    return enrich.join_sensor_zones(t.sensors_valid, t.zones_valid, t.rules)


def join_sensor_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone attributes on every valid sensor row."""
    return _sensor_zones(_tables(spark, tables_dir))


def _sensor_weather(t: CityTables) -> DataFrame:
    sz = _sensor_zones(t)
    small = row_count_at_most(sz, t.rules.joins.broadcast_max_rows)
    return enrich.join_sensor_weather(sz, t.weather_valid, small)


def join_sensor_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zoned sensor row with every valid reading of that sensor."""
    return _sensor_weather(_tables(spark, tables_dir))


def join_sensor_day_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-reading row with every valid event of the same sensor and day."""
    t = _tables(spark, tables_dir)
    return enrich.join_sensor_day_traffic(_sensor_weather(t), t.traffic_valid)


def _enriched(t: CityTables) -> DataFrame:
    return enrich.enrich_sensor_data(*t.validated(), t.rules)


def _enriched_events(t: CityTables) -> DataFrame:
    return enrich.enrich_events(*t.validated(), t.rules)


def enrich_sensor_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-written enrichment with features and the zone's active row count."""
    return _enriched(_tables(spark, tables_dir))


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-fact enrichment with features and the distinct active sensor count."""
    return _enriched_events(_tables(spark, tables_dir))


def active_count_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, joined rows of ACTIVE sensors in the as-written enrichment."""
    t = _tables(spark, tables_dir)
    return enrich.zone_active_row_counts(_sensor_zones(t), t.weather_valid, t.traffic_valid, t.rules)


def active_sensors_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, distinct valid ACTIVE sensors."""
    t = _tables(spark, tables_dir)
    return enrich.active_sensors_distinct(t.sensors_valid, t.rules)


def active_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, approximate distinct valid ACTIVE sensors."""
    t = _tables(spark, tables_dir)
    return enrich.active_sensors_approx(t.sensors_valid, rules=t.rules)


def compare_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, the as-written active row count beside the distinct sensor count."""
    t = _tables(spark, tables_dir)
    rows = enrich.zone_active_row_counts(_sensor_zones(t), t.weather_valid, t.traffic_valid, t.rules)
    return rollups.compare_active_counts(rows, enrich.active_sensors_distinct(t.sensors_valid, t.rules))


# --- alerts ----------------------------------------------------------------


# --- daily indicators and profiles -----------------------------------------


def _daily_as_written(t: CityTables) -> DataFrame:
    stats = enrich.sensor_day_stats(t.weather_valid, t.traffic_valid)
    return rollups.daily_zone_aggregates_from_facts(_sensor_zones(t), stats, t.rules)


def _daily_exact(t: CityTables) -> DataFrame:
    return rollups.daily_zone_aggregates(_enriched_events(t))


def daily_zone_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily zone indicators over the as-written enrichment."""
    return _daily_as_written(_tables(spark, tables_dir))


def daily_zone_aggregates_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily zone indicators over the per-fact enrichment."""
    return _daily_exact(_tables(spark, tables_dir))


def reconcile_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written and per-fact daily indicators side by side."""
    t = _tables(spark, tables_dir)
    return rollups.reconcile_daily_aggregates(_daily_as_written(t), _daily_exact(t))


def hourly_zone_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic volume and speed per zone and day."""
    return rollups.hourly_zone_traffic(_enriched_events(_tables(spark, tables_dir)))


def peak_hour_traffic_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per zone and day, split into rush-hour and other events."""
    return rollups.peak_hour_traffic_by_zone(_enriched_events(_tables(spark, tables_dir)))


def time_slot_weather_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather per zone and part of day over the whole period."""
    return rollups.time_slot_weather_profile(_enriched_events(_tables(spark, tables_dir)))


def day_of_week_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per zone and weekday over the whole period."""
    return rollups.day_of_week_traffic_profile(_enriched_events(_tables(spark, tables_dir)))


def top_zones_by_daily_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the five zones with the most vehicles."""
    return rollups.top_zones_by_daily_vehicles(_daily_exact(_tables(spark, tables_dir)))


def reporting_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per zone and day."""
    return rollups.reporting_sensors_approx(_enriched_events(_tables(spark, tables_dir)))


def sensor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day: readings, events, mean temperature and vehicles."""
    t = _tables(spark, tables_dir)
    return diagnostics.sensor_day_counts(t.sensors_valid, t.weather_valid, t.traffic_valid)


# --- data-quality reports --------------------------------------------------


def fanout_sensor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days the same-day join multiplies, with the rows it makes."""
    t = _tables(spark, tables_dir)
    return diagnostics.fanout_sensor_days(t.sensors_valid, t.weather_valid, t.traffic_valid)


def lost_traffic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events of valid sensors that the same-day join drops."""
    t = _tables(spark, tables_dir)
    return diagnostics.lost_traffic_events(t.sensors_valid, t.weather_valid, t.traffic_valid)


def extreme_weather_sensor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days with extreme readings."""
    t = _tables(spark, tables_dir)
    return diagnostics.extreme_weather_sensor_days(t.sensors_valid, t.weather_valid, t.rules)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid facts no valid sensor claims, with the reason."""
    t = _tables(spark, tables_dir)
    return diagnostics.orphan_facts(t.sensors, t.sensors_valid, t.weather_valid, t.traffic_valid)


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sensors with no valid reading and no valid event."""
    t = _tables(spark, tables_dir)
    return diagnostics.silent_sensors(t.sensors_valid, t.weather_valid, t.traffic_valid)


def sensors_without_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sensor rows that get no zone attributes, with the reason."""
    t = _tables(spark, tables_dir)
    return diagnostics.sensors_without_zone(t.sensors_valid, t.zones, t.zones_valid)


def repeated_fact_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading and event ids delivered more than once."""
    t = _tables(spark, tables_dir)
    return diagnostics.repeated_fact_ids(t.weather, t.traffic)


def unparsable_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid facts with unparsable stamps, and how many the lenient rule reads."""
    t = _tables(spark, tables_dir)
    return diagnostics.unparsable_stamps(t.weather_valid, t.traffic_valid)


def zone_sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sensors per zone by status."""
    t = _tables(spark, tables_dir)
    return diagnostics.zone_sensor_inventory(t.sensors_valid, t.rules)


# --- sources and sinks -----------------------------------------------------


def read_traffic_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic events read from Parquet with the fixed schema, stamp parsed."""
    return readers.read_traffic_parquet(spark, os.path.join(tables_dir, "traffic_events.parquet"))


# --- streaming -------------------------------------------------------------


#: Facts are sorted by day or dealt to tasks by sensor in memory, so a backlog is taken in batches of this size.
BATCH_BYTES = 512 * 1024**2


def _stream_inputs(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
):
    t = _tables(spark, tables_dir)
    weather, traffic = (
        streaming.read_feed(
            spark, os.path.join(tables_dir, f"{name}.parquet"), schemas.RAW_SCHEMAS[name], files_per_batch, bytes_per_batch
        )
        for name in ("weather_readings", "traffic_events")
    )
    return t, weather, traffic


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    run = scratch.run_folder(spark, name)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def stream_valid_facts(spark: SparkSession, tables_dir: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Both feeds ingested as streams: valid facts appended by date; the folder read back."""
    t, weather, traffic = _stream_inputs(spark, tables_dir, bytes_per_batch=bytes_per_batch)
    out, chk = _stream_folders(spark, "stream-valid-facts")
    streaming.run_available(streaming.stream_valid_facts(weather, traffic, out, chk, t.rules))
    return spark.read.schema(streaming.VALID_FACT_SCHEMA).parquet(out).select(
        *streaming.VALID_FACT_COLUMNS
    )


def stream_enrich_events(spark: SparkSession, tables_dir: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Arriving facts enriched with sensor, zone and time features; the output read back."""
    t, weather, traffic = _stream_inputs(spark, tables_dir, bytes_per_batch=bytes_per_batch)
    out, chk = _stream_folders(spark, "stream-enrich")
    streaming.run_available(
        streaming.stream_enrich_events(
            weather, traffic, t.sensors_valid, t.zones_valid, out, chk, t.rules
        )
    )
    return spark.read.schema(schemas.struct_of(streaming.STREAM_ENRICHED_COLUMNS)).parquet(out)


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised continuously from arriving facts; the output read back."""
    t, weather, traffic = _stream_inputs(spark, tables_dir)
    out, chk = _stream_folders(spark, "stream-alerts")
    streaming.run_available(
        streaming.stream_alerts(weather, traffic, t.sensors_valid, t.zones_valid, out, chk, t.rules)
    )
    return spark.read.schema(schemas.struct_of(streaming.STREAM_ALERT_COLUMNS)).parquet(out)


def stream_zone_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fact daily zone indicators kept current by a stream; the current rows."""
    t, weather, traffic = _stream_inputs(spark, tables_dir)
    out, chk = _stream_folders(spark, "stream-daily")
    streaming.run_available(
        streaming.stream_zone_daily_aggregates(
            weather, traffic, t.sensors_valid, t.zones_valid, out, chk, t.rules
        )
    )
    return streaming.read_upserts(spark, out, schemas.DAILY_AGG, ["zone_id", "zone_name", "date"])


def stream_zone_alert_windows(
    spark: SparkSession, tables_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Alerts per zone in 15-minute event-time windows, late rows dropped; current rows.

    The feeds are folders of files in order of arrival, of which each batch takes
    ``files_per_batch``; what earlier batches held decides which rows are late.
    """
    t, weather, traffic = _stream_inputs(spark, tables_dir, files_per_batch)
    out, chk = _stream_folders(spark, "stream-alert-windows")
    streaming.run_available(
        streaming.stream_zone_alert_windows(
            weather, traffic, t.sensors_valid, t.zones_valid, out, chk, rules=t.rules
        )
    )
    return streaming.read_upserts(
        spark,
        out,
        streaming.ZONE_ALERT_WINDOW_SCHEMA,
        ["zone_id", "window_start", "window_end", "alert_type"],
    )


def stream_sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that fell silent for more than a day, kept current by a stream; the silences now."""
    t, weather, traffic = _stream_inputs(spark, tables_dir)
    out, chk = _stream_folders(spark, "stream-outages")
    streaming.run_available(
        sensor_status.stream_reporting_times(weather, traffic, t.sensors_valid, out, chk, t.rules)
    )
    return sensor_status.sensor_outages(spark, out)


def stream_sensor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known values of every sensor, kept current by a stream; the values now."""
    t, weather, traffic = _stream_inputs(spark, tables_dir)
    out, chk = _stream_folders(spark, "stream-state")
    streaming.run_available(
        sensor_status.stream_sensor_state(weather, traffic, t.sensors_valid, out, chk, t.rules)
    )
    return sensor_status.sensor_state(spark, out)


# --- further reports -------------------------------------------------------


def zone_incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per zone, hour of day and type over the whole period."""
    return rollups.zone_incident_hotspots(_enriched_events(_tables(spark, tables_dir)))


def zone_weather_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and day: temperature range, strongest wind and extreme readings."""
    return rollups.zone_weather_extremes(_enriched_events(_tables(spark, tables_dir)))


def sensor_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid sensor and day: minutes with a valid reading and their share of the day."""
    t = _tables(spark, tables_dir)
    return diagnostics.sensor_uptime_daily(t.sensors_valid, t.weather_valid)


def rain_impact_on_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per zone in rain and in dry weather, in rush hours and outside them."""
    t = _tables(spark, tables_dir)
    return weather_traffic.rain_impact_on_traffic(t.sensors_valid, t.weather_valid, t.traffic_valid, t.rules)


def zone_density_per_km2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings and vehicles per km² of each zone."""
    t = _tables(spark, tables_dir)
    return weather_traffic.zone_density_per_km2(*t.validated(), t.rules)


def incident_aftermath(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed in each zone around its incidents, beside what is usual at that hour."""
    t = _tables(spark, tables_dir)
    return aftermath.incident_aftermath(t.sensors_valid, t.traffic_valid, rules=t.rules)


def merge_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of one accident, jam or road work from neighbouring sensors, as one incident."""
    t = _tables(spark, tables_dir)
    return incidents.merge_incident_reports(t.sensors_valid, t.traffic_valid, rules=t.rules)


def weekly_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and weather of each week for the city, its districts and its zones."""
    t = _tables(spark, tables_dir)
    return weekly.weekly_city_report(*t.validated(), t.rules)


def weather_sensor_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each weather sensor measures beside the others of its zone."""
    t = _tables(spark, tables_dir)
    return calibration.weather_sensor_calibration(t.sensors_valid, t.weather_valid, rules=t.rules)


def replacement_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sensor that is down, the nearest working one of its type."""
    return replacements.replacement_sensors(_tables(spark, tables_dir).sensors_valid)


# --- learned from past weeks -------------------------------------------------


def forecast_zone_traffic(
    spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 4, 21)
) -> DataFrame:
    """Vehicles of each zone and hour in the week from ``first_day`` on, as forecast before it."""
    t = _tables(spark, tables_dir)
    return expectations.forecast_zone_traffic(t.sensors_valid, t.traffic_valid, first_day, rules=t.rules)


def unexpected_slowdowns(
    spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2025, 4, 21)
) -> DataFrame:
    """Events from ``since`` on with the speed that is usual for their volume."""
    return expectations.expected_speeds(_tables(spark, tables_dir).traffic_valid, since)


# --- keeping feeds clean -------------------------------------------------------


def clean_fact_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both fact feeds split into clean and rejected facts; the written report on each fact."""
    return fact_cleaning.clean_fact_feeds(spark, _tables(spark, tables_dir), scratch.run_folder(spark, "cleaning"))


def repair_sensor_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor registry with one mended row per sensor, written for the batch job and read back."""
    path = os.path.join(scratch.run_folder(spark, "registry"), "sensors.json")
    return registry_repair.repaired_registry(spark, _tables(spark, tables_dir), path)
