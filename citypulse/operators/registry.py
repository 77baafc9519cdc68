"""Repairs to the sensor registry: one row per sensor, with what cannot be settled by rule named."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.functions.stamps import parse_installation_date
from citypulse.operators.joins import broadcast_if_small
from citypulse.settings import DEFAULT_RULES, Rules


def _code(text: str) -> Column:
    """A code without the spaces around it, in upper case."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)


def repair_sensor_registry(sensors: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per ``sensor_id``, with the value that its rows agree on in every other column.

    Codes lose spaces around them and become upper case, and installation dates lose dashes.
    Values that break their column's rule, such as a zone that no registry row has, do not
    count, so they never hide a right one on another row.  A column without any value left, or
    with several different ones, is NULL and named in ``failed_columns`` (in table order,
    joined by commas; NULL if all is well).  Repairing the result again changes nothing.
    """
    valid = rules.validation
    day = F.regexp_replace("installation_date", r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1$2$3")
    known = broadcast_if_small(
        zones.select(_code("zone_id").alias("zone_id")).where("zone_id IS NOT NULL").distinct().withColumn("known", F.lit(True)),
        rules.joins.broadcast_max_rows,
    )
    mended = sensors.select(
        "sensor_id", "sensor_type", _code("zone_id").alias("zone_id"), day.alias("installation_date"),
        # Adding zero makes -0.0 the same value as 0.0.
        *((F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")), _code("status").alias("status"),
    ).join(known, "zone_id", "left")
    usable = {
        "zone_id": F.col("known"),
        "installation_date": parse_installation_date("installation_date").isNotNull(),
        "latitude": F.col("latitude").between(*valid.latitude_range),
        "longitude": F.col("longitude").between(*valid.longitude_range),
        "status": F.col("status").isin(*valid.known_statuses),
    }
    columns = [c for c in schemas.SENSORS.fieldNames() if c != "sensor_id"]
    values = {c: F.when(usable[c], F.col(c)) if c in usable else F.col(c) for c in columns}
    # The least and the greatest value tell whether there is exactly one, and combine before the shuffle.
    found = mended.groupBy("sensor_id").agg(
        *(F.min(v).alias(c) for c, v in values.items()), *(F.max(v).alias(f"_{c}") for c, v in values.items())
    )
    settled = {c: F.when(F.col(c) == F.col(f"_{c}"), F.col(c)) for c in columns}
    failed = F.concat_ws(",", *(F.when(v.isNull(), F.lit(c)) for c, v in settled.items()))
    return found.select(
        "sensor_id", *(v.alias(c) for c, v in settled.items()), F.nullif(failed, F.lit("")).alias("failed_columns")
    )
