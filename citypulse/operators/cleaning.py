"""Splitting the fact feeds into clean facts and rejected ones, with the reasons.

A feed delivers some facts more than once, under the same id.  Each fact is judged once: every
column that has a rule is checked, and a fact that breaks any is set aside with the names of all
columns at fault, so that the supplier can be told what to mend.  A fact with an unreadable stamp
is clean; it only has no date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse import schemas
from citypulse.operators.joins import broadcast_if_small
from citypulse.operators.quality import traffic_column_rules, weather_column_rules
from citypulse.settings import DEFAULT_RULES, Rules


def _checked(feed: DataFrame, columns: list[str], broken: dict, sensors_valid: DataFrame, rules: Rules) -> DataFrame:
    """Each fact once, with ``date``, ``copies`` and ``failed_columns``.

    The first of ``columns`` is the id.  Copies are counted before rows travel; should rows of
    one id differ after all, the smallest stays.
    """
    record_id, *others = columns
    facts = feed.groupBy(record_id).agg(
        F.min(F.struct(*others, "date")).alias("fact"), F.count(F.lit(1)).alias("copies")
    ).select(record_id, "fact.*", "copies")
    known = broadcast_if_small(
        sensors_valid.select("sensor_id").distinct().withColumn("known", F.lit(True)),
        rules.joins.broadcast_max_rows,
    )
    holds = {"sensor_id": F.col("known")} | broken
    failed = [F.when(F.coalesce(holds[c], F.lit(False)), None).otherwise(c) for c in columns if c in holds]
    return facts.join(known, "sensor_id", "left").select(
        *columns, "date", "copies", F.nullif(F.concat_ws(",", *failed), F.lit("")).alias("failed_columns")
    )


def checked_readings(weather: DataFrame, sensors_valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each weather reading once, with the number of its ``copies`` and its ``failed_columns``
    (names in table order, joined by commas; NULL for a clean reading)."""
    rules_of = weather_column_rules(rules.validation)
    return _checked(weather, schemas.WEATHER.fieldNames(), rules_of, sensors_valid, rules)


def checked_events(traffic: DataFrame, sensors_valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each traffic event once, with the number of its ``copies`` and its ``failed_columns``."""
    rules_of = traffic_column_rules(rules.validation)
    return _checked(traffic, schemas.TRAFFIC.fieldNames(), rules_of, sensors_valid, rules)
