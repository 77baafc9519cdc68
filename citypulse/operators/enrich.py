"""Joining sensors, zones and facts, and the enrichment built on the joins.

Two enrichments exist side by side:

``enrich_sensor_data`` (as written)
    sensors -> zones -> readings -> same-day traffic events.  W readings and T
    events of one sensor-day give W x T rows; events on a day without a valid
    reading are lost; the zone's "active" count counts joined rows over all
    dates.  It is kept because published figures were computed this way.

``enrich_events`` (per fact)
    one row per valid reading or event of each zoned sensor, each with its own
    stamp and day; the zone count is the number of distinct ACTIVE sensors.
    Linear in the facts, and the form to use for new work.

Scale notes.  The zone count is never a window over ``zone_id`` (one task per
zone, and the busiest zone holds most sensors).  It is an aggregate over
pre-aggregated sensor-day counts, joined back through a broadcast of one row
per zone whose size is checked first.  Sensor-to-fact joins are written as
inner + anti joins (see :mod:`citypulse.operators.joins`) so the dimension can
be broadcast and hot sensors split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.functions.metrics import with_sensor_metrics
from citypulse.operators.joins import (
    broadcast_if_small,
    join_small_on_null_safe_key,
    left_join_keep_all,
    row_count_at_most,
)
from citypulse.settings import DEFAULT_RULES, Rules

WEATHER_FACT_COLUMNS = ["sensor_id", *schemas.READING_COLUMNS, "date"]
TRAFFIC_FACT_COLUMNS = [
    "sensor_id", "event_id", "timestamp", "vehicle_count", "avg_speed", "traffic_density",
    "incident_type", "event_ts", "date",
]


def join_sensor_zones(
    sensors_valid: DataFrame, zones_valid: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Zone attributes on every valid sensor row; unknown or invalid zones give NULLs.

    ``sensors_valid`` carries ``installation_dt``.  Keys match by exact text and
    NULL never matches; a repeated zone_id gives one row per zone row.  Zones are
    broadcast once a bounded count proves them small.
    """
    zones = broadcast_if_small(zones_valid, rules.joins.broadcast_max_rows)
    return sensors_valid.join(zones, "zone_id", "left").select(*schemas.SENSOR_ZONE_COLUMNS)


def join_sensor_weather(
    sensor_zones: DataFrame, weather_valid: DataFrame, small_sensors: bool = False
) -> DataFrame:
    """Each zoned sensor row paired with every valid reading of that exact sensor_id.

    A sensor without readings stays once with NULL reading columns and NULL
    date; readings naming unknown sensors are absent.
    """
    joined = left_join_keep_all(
        sensor_zones,
        weather_valid.select(*WEATHER_FACT_COLUMNS),
        ["sensor_id"],
        small_left=small_sensors,
    )
    return joined.select(*schemas.SENSOR_ZONE_COLUMNS, *schemas.READING_COLUMNS, "date")


def _traffic_for_day_join(traffic_valid: DataFrame) -> DataFrame:
    return traffic_valid.select(
        "sensor_id",
        "date",
        "event_id",
        F.col("timestamp").alias("traffic_timestamp"),
        "vehicle_count",
        "avg_speed",
        "traffic_density",
        "incident_type",
        F.col("event_ts").alias("traffic_event_ts"),
    )


TRAFFIC_DAY_COLUMNS = [
    "event_id", "traffic_timestamp", "vehicle_count", "avg_speed", "traffic_density",
    "incident_type", "traffic_event_ts",
]

SENSOR_DAY_TRAFFIC_COLUMNS = [
    *schemas.SENSOR_ZONE_COLUMNS, *schemas.READING_COLUMNS, "date", *TRAFFIC_DAY_COLUMNS,
]


def join_sensor_day_traffic(sensor_weather: DataFrame, traffic_valid: DataFrame) -> DataFrame:
    """Each sensor-reading row paired with every valid event of that sensor and day.

    NULL dates never match.  The event's stamp columns are renamed
    ``traffic_timestamp`` and ``traffic_event_ts`` so both facts' stamps can
    coexist.  A plain left join: the reading side, which carries the fan-out,
    is the one adaptive execution can split when a sensor-day is hot.
    """
    joined = sensor_weather.join(
        _traffic_for_day_join(traffic_valid), ["sensor_id", "date"], "left"
    )
    return joined.select(*SENSOR_DAY_TRAFFIC_COLUMNS)


def sensor_day_stats(weather_valid: DataFrame, traffic_valid: DataFrame) -> DataFrame:
    """Per (sensor_id, date) of a valid reading: reading count and measure sums and
    counts, plus the same-day valid events' count, vehicle sum and speed sum/count.

    Both feeds are reduced per sensor-day before the shuffle (partial aggregates
    run map-side), so a hot sensor costs one row per day and task.  Readings with
    a NULL date form their own group and never meet an event.
    """
    readings = weather_valid.groupBy("sensor_id", "date").agg(
        F.count(F.lit(1)).alias("n_w"),
        F.sum("temperature").alias("s_t"),
        F.count("temperature").alias("c_t"),
        F.sum("humidity").alias("s_h"),
        F.count("humidity").alias("c_h"),
    )
    events = (
        traffic_valid.where(F.col("date").isNotNull())
        .groupBy("sensor_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n_e"),
            F.sum(F.coalesce(F.col("vehicle_count"), F.lit(0))).alias("s_v"),
            F.sum("avg_speed").alias("s_s"),
            F.count("avg_speed").alias("c_s"),
        )
    )
    return readings.join(events, ["sensor_id", "date"], "left")


def zone_active_row_counts(
    sensor_zones: DataFrame,
    weather_valid: DataFrame,
    traffic_valid: DataFrame,
    rules: Rules = DEFAULT_RULES,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Per zone_id (NULL a group), the number of same-day-join rows whose sensor is ACTIVE.

    Equal to counting ACTIVE rows of :func:`join_sensor_day_traffic` per zone,
    without building those rows: a sensor row yields one row per reading
    multiplied by the number of same-day events (at least 1), or a single row
    when the sensor has no reading.  Built on :func:`sensor_day_stats` (pass
    ``stats`` to share one with other consumers in the same plan).
    """
    if stats is None:
        stats = sensor_day_stats(weather_valid, traffic_valid)
    rows_per_sensor = (
        stats.select(
            "sensor_id",
            (
                F.col("n_w") * F.greatest(F.coalesce(F.col("n_e"), F.lit(0)), F.lit(1))
            ).alias("rows"),
        )
        .groupBy("sensor_id")
        .agg(F.sum("rows").alias("rows"))
    )
    per_row = sensor_zones.select("zone_id", "sensor_id", "status").join(
        rows_per_sensor, "sensor_id", "left"
    )
    return per_row.groupBy("zone_id").agg(
        F.coalesce(
            F.sum(
                F.when(
                    F.col("status") == rules.validation.active_status,
                    F.coalesce(F.col("rows"), F.lit(1)),
                )
            ),
            F.lit(0),
        )
        .cast("long")
        .alias("active_sensor_count_by_zone")
    )


def active_sensors_distinct(sensors_valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per zone_id of valid sensors (NULL a group): distinct ACTIVE sensor_ids, 0 if none.

    Spark plans the distinct count as an aggregate on (zone_id, sensor_id)
    first, so a zone holding most sensors is spread over many tasks.
    """
    return sensors_valid.groupBy("zone_id").agg(
        F.count_distinct(
            F.when(F.col("status") == rules.validation.active_status, F.col("sensor_id"))
        )
        .cast("long")
        .alias("active_sensor_count_by_zone")
    )


def approx_distinct(col: Column, lg_k: int = 14) -> Column:
    """Approximate distinct count of the non-NULL values of ``col``.

    A DataSketches HLL sketch with 2^lg_k buckets (about 0.8% relative error at
    lg_k 14): small groups are held as exact hash lists, so a count of a few
    dozen is not off by one, and sketches merge map-side, so a hot group never
    needs an exact distinct shuffle.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def active_sensors_approx(
    sensors_valid: DataFrame, lg_k: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Approximate distinct ACTIVE sensors per zone, 0 when the zone has none."""
    return sensors_valid.groupBy("zone_id").agg(
        approx_distinct(
            F.when(F.col("status") == rules.validation.active_status, F.col("sensor_id")), lg_k
        ).alias("active_sensor_count_by_zone")
    )


def zones_are_few(
    sensor_zones: DataFrame, small_sensors: bool, rules: Rules = DEFAULT_RULES
) -> bool:
    """Whether one row per zone_id of the zoned sensors is small enough to broadcast; if
    the sensors themselves are, so are their zones."""
    return small_sensors or row_count_at_most(
        sensor_zones.select("zone_id").distinct(), rules.joins.broadcast_max_rows
    )


def with_metrics(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add time_slot, is_peak_hour, weather_alert and day_of_week from the reading."""
    return with_sensor_metrics(df, "timestamp", "temperature", "wind_speed", rules.features)


def enrich_sensor_data(
    sensors_valid: DataFrame,
    weather_valid: DataFrame,
    traffic_valid: DataFrame,
    zones_valid: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The as-written enrichment: zones, readings and same-day events per sensor.

    Adds the reading features and ``active_sensor_count_by_zone``, the number of
    joined rows of the zone whose sensor is ACTIVE.  Fan-out and repeats are
    kept as they are.
    """
    sensor_zones = join_sensor_zones(sensors_valid, zones_valid, rules)
    small_sensors = row_count_at_most(sensor_zones, rules.joins.broadcast_max_rows)
    rows = join_sensor_day_traffic(
        join_sensor_weather(sensor_zones, weather_valid, small_sensors), traffic_valid
    )
    counts = zone_active_row_counts(sensor_zones, weather_valid, traffic_valid, rules)
    out = join_small_on_null_safe_key(
        with_metrics(rows, rules), counts, "zone_id", zones_are_few(sensor_zones, small_sensors, rules)
    )
    return out.select(*schemas.ENRICHED_COLUMNS)


def fact_rows(weather_valid: DataFrame, traffic_valid: DataFrame) -> DataFrame:
    """Valid readings and events in one frame, each with its own stamp and day."""
    return weather_valid.select(*WEATHER_FACT_COLUMNS).unionByName(
        traffic_valid.select(*TRAFFIC_FACT_COLUMNS), allowMissingColumns=True
    )


def enrich_events(
    sensors_valid: DataFrame,
    weather_valid: DataFrame,
    traffic_valid: DataFrame,
    zones_valid: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Per-fact enrichment: one row per valid reading or event of each zoned sensor.

    A sensor with no fact keeps one NULL-padded row.  Features come from the
    row's own stamp (events have no temperature or wind, so never a weather
    alert), and ``active_sensor_count_by_zone`` is the zone's number of distinct
    ACTIVE sensors.
    """
    sensor_zones = join_sensor_zones(sensors_valid, zones_valid, rules)
    small_sensors = row_count_at_most(sensor_zones, rules.joins.broadcast_max_rows)
    joined = left_join_keep_all(
        sensor_zones, fact_rows(weather_valid, traffic_valid), ["sensor_id"], small_sensors
    )
    counts = active_sensors_distinct(sensors_valid, rules)
    out = join_small_on_null_safe_key(
        with_metrics(joined, rules), counts, "zone_id", zones_are_few(sensor_zones, small_sensors, rules)
    )
    return out.select(*schemas.EVENT_ENRICHED_COLUMNS)
