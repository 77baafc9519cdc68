"""What each sensor last reported, and when it fell silent, kept current as facts arrive.

Both jobs are running aggregates in Spark's own streaming state, reduced before rows travel, so a
sensor that sends a third of all facts is as little work as any other.  There is no watermark:
facts that are late by any delay still count, and correct what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.operators.joins import broadcast_if_small
from citypulse.settings import DEFAULT_RULES, Rules
from citypulse.streaming.jobs import read_upserts, upsert_batches, valid_fact_stream

SILENCE_HOURS = 24

_READING = ["temperature", "humidity", "pressure", "wind_speed", "rainfall"]
_EVENT = ["vehicle_count", "avg_speed", "traffic_density", "incident_type"]


def _timed_facts(weather: DataFrame, traffic: DataFrame, sensors_valid: DataFrame, rules: Rules) -> DataFrame:
    """Valid facts of valid sensors that have a parsed stamp."""
    known = broadcast_if_small(sensors_valid.select("sensor_id").distinct(), rules.joins.broadcast_max_rows)
    facts = valid_fact_stream(weather, traffic, rules).where(F.col("event_ts").isNotNull())
    return facts.join(known, "sensor_id", "left_semi")


def _keep_current(running: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(output))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- silences ------------------------------------------------------------------


def stream_reporting_times(
    weather: DataFrame,
    traffic: DataFrame,
    sensors_valid: DataFrame,
    output: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the first and last fact of each sensor in every stretch of ``SILENCE_HOURS`` hours.

    Within a stretch no silence is longer than the stretch, so this is all that
    :func:`sensor_outages` needs, at most one row per sensor and day.
    """
    stretch = F.floor(F.unix_seconds("event_ts") / (SILENCE_HOURS * 3600))
    running = (
        _timed_facts(weather, traffic, sensors_valid, rules)
        .groupBy("sensor_id", stretch.alias("stretch"))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    return _keep_current(running, output, checkpoint, available_now)


def sensor_outages(spark: SparkSession, output: str) -> DataFrame:
    """The silences of more than ``SILENCE_HOURS`` hours, as far as facts have arrived by now.

    Reads what :func:`stream_reporting_times` has written to ``output``, also while it runs.  A
    silence that still lasts has a NULL ``silent_until``; it is measured against the latest
    fact of any sensor.  Late facts shorten, split or remove silences that were reported earlier.
    """
    schema = spark.createDataFrame(
        [], "sensor_id STRING, stretch BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP"
    ).schema
    times = read_upserts(spark, output, schema, ["sensor_id", "stretch"])
    now = F.lit(times.agg(F.max("last_ts")).first()[0]).cast("timestamp")
    following = F.lead("first_ts").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    silence = F.expr(f"INTERVAL {SILENCE_HOURS} HOURS")
    return (
        times.select("sensor_id", F.col("last_ts").alias("silent_from"), following.alias("silent_until"))
        .where(F.coalesce("silent_until", now) > F.col("silent_from") + silence)
    )


# --- last known values -----------------------------------------------------------


def stream_sensor_state(
    weather: DataFrame,
    traffic: DataFrame,
    sensors_valid: DataFrame,
    output: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest reading and the latest event of each sensor.

    Latest is the greatest ``event_ts``, and of facts of one moment the smallest id.
    """

    def latest(source: str, values: list[str]):
        newest_first = (-F.unix_micros("event_ts")).alias("order")
        fact = F.struct(newest_first, "record_id", "event_ts", *values)
        return F.min(F.when(F.col("source") == source, fact))

    running = (
        _timed_facts(weather, traffic, sensors_valid, rules)
        .groupBy("sensor_id")
        .agg(latest("weather", _READING).alias("w"), latest("traffic", _EVENT).alias("t"))
        .select(
            "sensor_id",
            F.col("w.record_id").alias("reading_id"), "w.event_ts", *(f"w.{c}" for c in _READING),
            F.col("t.record_id").alias("event_id"), F.col("t.event_ts").alias("traffic_event_ts"), *(f"t.{c}" for c in _EVENT),
        )
    )
    return _keep_current(running, output, checkpoint, available_now)


def sensor_state(spark: SparkSession, output: str) -> DataFrame:
    """The last known values of every sensor, as far as facts have arrived by now."""
    schema = spark.createDataFrame(
        [],
        "sensor_id STRING, reading_id STRING, event_ts TIMESTAMP, temperature DOUBLE, humidity DOUBLE, pressure DOUBLE, "
        "wind_speed DOUBLE, rainfall DOUBLE, event_id STRING, traffic_event_ts TIMESTAMP, vehicle_count INT, "
        "avg_speed DOUBLE, traffic_density STRING, incident_type STRING",
    ).schema
    return read_upserts(spark, output, schema, ["sensor_id"])
