"""Plausibility filters for the four feeds.

Each is a single ``filter`` that Spark pushes into the file scan where the
format allows.  ``between`` keeps both ends; a NULL in a tested column drops the
row.  NaN sorts above every number in Spark, so a NaN passes a strict lower
bound (pressure, area) but fails any upper bound.  Kept rows are unchanged and
repeated rows all stay, so every filter is idempotent.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.settings import DEFAULT_RULES, ValidationRules


def sensor_is_valid(rules: ValidationRules = DEFAULT_RULES.validation) -> Column:
    return (
        F.col("latitude").between(*rules.latitude_range)
        & F.col("longitude").between(*rules.longitude_range)
        & F.col("status").isin(*rules.known_statuses)
    )


def weather_column_rules(rules: ValidationRules = DEFAULT_RULES.validation) -> dict[str, Column]:
    """What each measure of a reading must keep to."""
    return {
        "temperature": F.col("temperature").between(*rules.temperature_range),
        "humidity": F.col("humidity").between(*rules.humidity_range),
        "pressure": F.col("pressure") > rules.pressure_floor,
    }


def traffic_column_rules(rules: ValidationRules = DEFAULT_RULES.validation) -> dict[str, Column]:
    """What each measure of a traffic event must keep to."""
    return {
        "vehicle_count": F.col("vehicle_count") >= rules.min_vehicle_count,
        "avg_speed": F.col("avg_speed").between(*rules.speed_range),
    }


def weather_is_valid(rules: ValidationRules = DEFAULT_RULES.validation) -> Column:
    return reduce(and_, weather_column_rules(rules).values())


def traffic_is_valid(rules: ValidationRules = DEFAULT_RULES.validation) -> Column:
    return reduce(and_, traffic_column_rules(rules).values())


def zone_is_valid(rules: ValidationRules = DEFAULT_RULES.validation) -> Column:
    return (F.col("population") >= rules.min_population) & (
        F.col("area_km2") > rules.area_floor
    )


def validate_sensors(df: DataFrame, rules: ValidationRules = DEFAULT_RULES.validation) -> DataFrame:
    """Sensors with latitude in [-90, 90], longitude in [-180, 180] and a known status."""
    return df.filter(sensor_is_valid(rules))


def validate_weather(df: DataFrame, rules: ValidationRules = DEFAULT_RULES.validation) -> DataFrame:
    """Readings with temperature in [-50, 60], humidity in [0, 100], pressure above 800."""
    return df.filter(weather_is_valid(rules))


def validate_traffic(df: DataFrame, rules: ValidationRules = DEFAULT_RULES.validation) -> DataFrame:
    """Events with a vehicle count of at least 0 and a speed in [0, 200]."""
    return df.filter(traffic_is_valid(rules))


def validate_zones(df: DataFrame, rules: ValidationRules = DEFAULT_RULES.validation) -> DataFrame:
    """Zones with a population of at least 0 and an area above 0."""
    return df.filter(zone_is_valid(rules))


def validation_summary(
    tables: dict[str, DataFrame], rules: ValidationRules = DEFAULT_RULES.validation
) -> DataFrame:
    """Rows before and after validation for each raw table, in one pass per table.

    ``tables`` maps sensors, weather_readings, traffic_events and city_zones to
    their raw DataFrames.  Each count is a single aggregate with a conditional
    sum, so every table is scanned once.
    """
    checks = {
        "sensors": sensor_is_valid(rules),
        "weather_readings": weather_is_valid(rules),
        "traffic_events": traffic_is_valid(rules),
        "city_zones": zone_is_valid(rules),
    }
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("input_rows"),
                F.count_if(F.coalesce(checks[name], F.lit(False))).cast("long").alias("kept_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "input_rows",
                "kept_rows",
                (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
