"""Weather sensors beside their neighbours, to find those that steadily measure too high or too low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.joins import tasks_for
from citypulse.operators.weather_traffic import in_zones
from citypulse.settings import DEFAULT_RULES, Rules

MEASURES = ("temperature", "humidity")


def with_median_of_others(df: DataFrame, value: str, group: list[str]) -> DataFrame:
    """``df`` with ``others_<value>``, the median of ``value`` over the other rows of the group;
    NULL in a group of one row.

    Leaving out one row moves the middle by one place at most, so the three values around it
    serve every row, and no list of a group's values is built.
    """
    everyone = Window.partitionBy(*group)
    others = F.count(F.lit(1)).over(everyone) - 1
    ranked = df.withColumns({"_others": others, "_place": F.row_number().over(everyone.orderBy(value))})
    behind = F.col("_place") - F.floor((F.col("_others") + 1) / 2)
    around = {f"_{k}": F.max(F.when(behind == k, F.col(value))).over(everyone) for k in range(3)}
    lower = F.when(behind > 0, F.col("_0")).otherwise(F.col("_1"))
    upper = F.when(behind > 1, F.col("_1")).otherwise(F.col("_2"))
    median = F.when(F.col("_others") % 2 == 1, lower).when(F.col("_others") > 0, (lower + upper) / 2)
    return ranked.withColumns(around).withColumn(f"others_{value}", median).drop("_others", "_place", *around)


def weather_sensor_calibration(
    sensors_valid: DataFrame, weather_valid: DataFrame, min_others: int = 2, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per sensor and zone: its mean temperature and humidity, and what the others measured.

    Sensors are compared hour by hour, by their means of the hour, with the median of the
    zone's other sensors.  Hours in which fewer than ``min_others`` others report are left
    out.  A reading delivered repeatedly counts once.  Readings are reduced to one row per
    sensor and hour before their zones are looked up.  Hardly any reading repeats, so readings are
    dealt to tasks of even size before repeats are sought, and not sorted where they are read.
    """
    timed = weather_valid.where(F.col("event_ts").isNotNull())
    tasks = tasks_for(timed, timed.count())
    hours = (
        timed.select("reading_id", "sensor_id", F.substring("timestamp", 1, 10).alias("hour"), *MEASURES)
        .repartition(tasks, "reading_id")
        .dropDuplicates(["reading_id"])
        .groupBy("sensor_id", "hour")
        .agg(*(F.avg(m).alias(m) for m in MEASURES))
    )
    group = ["zone_id", "hour"]
    reporting = F.count(F.lit(1)).over(Window.partitionBy(*group))
    compared = in_zones(hours, sensors_valid, rules).repartition(tasks, *group).withColumn("reporting", reporting)
    compared = compared.where(F.col("reporting") > min_others)
    for measure in MEASURES:
        compared = with_median_of_others(compared, measure, group)
    return compared.groupBy("sensor_id", "zone_id").agg(
        F.count(F.lit(1)).alias("hours"),
        *(F.avg(c).alias(name) for m in MEASURES for c, name in ((m, f"own_{m}"), (f"others_{m}", f"others_{m}"))),
    )
