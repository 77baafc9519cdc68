"""Fixed schemas of the four raw feeds and of the published datasets.

Schemas are always given explicitly: inference would cost a pass over the data
and could change types from one delivery to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", S),
        T.StructField("sensor_type", S),
        T.StructField("zone_id", S),
        T.StructField("installation_date", S),  # yyyyMMdd text
        T.StructField("latitude", D),
        T.StructField("longitude", D),
        T.StructField("status", S),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("reading_id", S),
        T.StructField("sensor_id", S),
        T.StructField("timestamp", S),  # yyyyMMddHHmmss text
        T.StructField("temperature", D),
        T.StructField("humidity", D),
        T.StructField("pressure", D),
        T.StructField("wind_speed", D),
        T.StructField("rainfall", D),
    ]
)

TRAFFIC = T.StructType(
    [
        T.StructField("event_id", S),
        T.StructField("sensor_id", S),
        T.StructField("timestamp", S),  # yyyyMMddHHmmss text
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("avg_speed", D),
        T.StructField("traffic_density", S),
        T.StructField("incident_type", S),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("zone_id", S),
        T.StructField("zone_name", S),
        T.StructField("zone_type", S),
        T.StructField("population", T.LongType()),
        T.StructField("area_km2", D),
        T.StructField("district", S),
    ]
)

RAW_SCHEMAS = {
    "sensors": SENSORS,
    "weather_readings": WEATHER,
    "traffic_events": TRAFFIC,
    "city_zones": ZONES,
}

# Column order of the enrichment outputs.
SENSOR_ZONE_COLUMNS = [
    "zone_id", "sensor_id", "sensor_type", "installation_date", "latitude", "longitude",
    "status", "installation_dt", "zone_name", "zone_type", "population", "area_km2", "district",
]
READING_COLUMNS = [
    "reading_id", "timestamp", "temperature", "humidity", "pressure", "wind_speed",
    "rainfall", "event_ts",
]
METRIC_COLUMNS = ["time_slot", "is_peak_hour", "weather_alert", "day_of_week"]

ENRICHED_COLUMNS = [
    "sensor_id", "date", "zone_id", "sensor_type", "installation_date", "latitude",
    "longitude", "status", "installation_dt", "zone_name", "zone_type", "population",
    "area_km2", "district", "reading_id", "timestamp", "temperature", "humidity",
    "pressure", "wind_speed", "rainfall", "event_ts", "event_id", "traffic_timestamp",
    "vehicle_count", "avg_speed", "traffic_density", "incident_type", "traffic_event_ts",
    *METRIC_COLUMNS, "active_sensor_count_by_zone",
]

# The per-fact enrichment has no separate traffic stamp columns: each row keeps
# its own fact's timestamp and event_ts.
EVENT_ENRICHED_COLUMNS = [
    c for c in ENRICHED_COLUMNS if c not in ("traffic_timestamp", "traffic_event_ts")
]

DAILY_AGG_COLUMNS = [
    "zone_id", "zone_name", "date", "avg_temp", "avg_humidity", "avg_speed",
    "vehicles_total", "active_sensors_in_zone",
]


def _field_types() -> dict[str, T.DataType]:
    types: dict[str, T.DataType] = {}
    for schema in RAW_SCHEMAS.values():
        for f in schema.fields:
            types.setdefault(f.name, f.dataType)
    types.update(
        {
            "installation_dt": T.DateType(),
            "event_ts": T.TimestampType(),
            "traffic_event_ts": T.TimestampType(),
            "traffic_timestamp": S,
            "date": S,
            "time_slot": S,
            "is_peak_hour": T.IntegerType(),
            "weather_alert": T.IntegerType(),
            "day_of_week": S,
            "active_sensor_count_by_zone": T.LongType(),
            "alert_type": S,
            "avg_temp": D,
            "avg_humidity": D,
            "vehicles_total": T.LongType(),
            "active_sensors_in_zone": T.LongType(),
        }
    )
    return types


FIELD_TYPES = _field_types()


def struct_of(columns: list[str]) -> T.StructType:
    """Schema with the given columns, typed as in the published datasets."""
    return T.StructType([T.StructField(c, FIELD_TYPES[c]) for c in columns])


ENRICHED = struct_of(ENRICHED_COLUMNS)
ALERTS = struct_of([*ENRICHED_COLUMNS, "alert_type"])
EVENT_ENRICHED = struct_of(EVENT_ENRICHED_COLUMNS)
EVENT_ALERTS = struct_of([*EVENT_ENRICHED_COLUMNS, "alert_type"])
DAILY_AGG = struct_of(DAILY_AGG_COLUMNS)
