"""Merging alerts that follow closely into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_episodes(alerts: DataFrame, max_gap_minutes: int = 60, tasks: int | None = None) -> DataFrame:
    """One row per episode of a sensor and alert type: ``start_ts``, ``end_ts`` and ``facts``.

    ``alerts`` are per-fact alerts (``generate_alerts`` over ``enrich_events``).  An alert that
    comes more than ``max_gap_minutes`` after the one before it starts a new episode.  ``facts``
    counts distinct readings and events, so repeated facts, zones and registrations of a
    sensor add nothing.  Alerts without a parsed stamp have no place in time and are left out.

    Alerts within one stretch of the clock as long as the gap always belong together.  So they
    are first reduced to one row per stretch, and only these rows are put in order: a sensor
    that sends a third of all facts is as little work as any other.  Each stretch is reduced by one of
    ``tasks`` tasks; let their number grow with the alerts, and the memory of each does not.
    """
    gap = max_gap_minutes * 60
    stretch = F.floor(F.unix_micros("event_ts") / F.lit(gap * 1_000_000))
    keys = ["sensor_id", "alert_type", "stretch"]
    facts = alerts.where(F.col("event_ts").isNotNull()).select(
        "sensor_id", "alert_type", stretch.alias("stretch"), "event_ts", "reading_id", "event_id"
    )
    dealt = facts.repartition(tasks, *keys) if tasks else facts
    stretches = dealt.distinct().groupBy(*keys).agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("facts"),
    )
    in_order = Window.partitionBy("sensor_id", "alert_type").orderBy("stretch")
    pause = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(in_order))
    return (
        stretches.withColumn("starts", F.coalesce((pause > gap * 1_000_000).cast("int"), F.lit(1)))
        .withColumn("episode", F.sum("starts").over(in_order))
        .groupBy("sensor_id", "alert_type", "episode")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("facts").alias("facts"))
        .drop("episode")
    )
