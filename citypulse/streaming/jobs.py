"""Structured Streaming jobs over the weather and traffic feeds.

Readings and events arrive as files (Parquet) in a feed folder and are read in
arrival order with their fixed schemas; the sensor and zone registries are
static tables joined to every micro-batch.  Every job keeps a checkpoint, so a
stopped or failed run restarts where it left off without losing or repeating
rows:

* append-only outputs go to a file sink, whose commit log makes each batch
  visible exactly once;
* running aggregates are written per micro-batch with ``foreachBatch`` to a
  folder named by the batch id, overwritten if that batch is replayed; the
  current value of a key is the row from its latest batch.

The per-row jobs (validation, enrichment, alerts) are stateless: no watermark is
needed and late rows of any delay are judged like the rest.  A sensor that
sends nothing cannot raise anything here; the batch job covers silent sensors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citypulse import schemas
from citypulse.operators import alerts as alert_ops
from citypulse.operators import enrich
from citypulse.operators.joins import broadcast_if_small
from citypulse.operators.quality import traffic_is_valid, weather_is_valid
from citypulse.settings import DEFAULT_RULES, Rules
from citypulse.sources.readers import with_event_time

VALID_FACT_COLUMNS = [
    "source", "record_id", "sensor_id", "timestamp", "event_ts", "date", "temperature",
    "humidity", "pressure", "wind_speed", "rainfall", "vehicle_count", "avg_speed",
    "traffic_density", "incident_type",
]
VALID_FACT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("record_id", T.StringType()),
        *[
            T.StructField(c, schemas.FIELD_TYPES[c])
            for c in VALID_FACT_COLUMNS
            if c not in ("source", "record_id")
        ],
    ]
)
STREAM_ENRICHED_COLUMNS = [
    c for c in schemas.EVENT_ENRICHED_COLUMNS if c != "active_sensor_count_by_zone"
]
STREAM_ALERT_COLUMNS = [*STREAM_ENRICHED_COLUMNS, "alert_type"]


def feed_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a feed folder as is, a single file as a
    glob that matches exactly that file.  Spark's own file listing tells which it is, so
    the feed may lie in any store that Spark reads."""
    files = spark.read.schema("_ INT").parquet(path).inputFiles()
    if len(files) == 1 and os.path.basename(files[0]) == os.path.basename(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A fact feed as a stream of Parquet files, oldest first, with the fixed schema.

    A backlog is taken in batches of so many files or bytes at most, or else all at once.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return with_event_time(reader.parquet(feed_path(spark, path)))


def valid_fact_stream(
    weather: DataFrame, traffic: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Valid readings and events in one stream, each with source and record_id."""
    w = weather.where(weather_is_valid(rules.validation)).select(
        F.lit("weather").alias("source"), F.col("reading_id").alias("record_id"), "*"
    )
    t = traffic.where(traffic_is_valid(rules.validation)).select(
        F.lit("traffic").alias("source"), F.col("event_id").alias("record_id"), "*"
    )
    return w.unionByName(t, allowMissingColumns=True)


def enriched_fact_stream(
    facts: DataFrame, sensors_valid: DataFrame, zones_valid: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each valid fact joined to the static zoned sensor rows, with the reading features.

    A stream-static inner join: the registry side is broadcast when a bounded
    count proves it small, so the stream is never shuffled.  A larger registry is dealt to the
    tasks as hash tables, which facts pass unsorted: a busy sensor takes no more memory than any other.
    """
    registry = enrich.join_sensor_zones(sensors_valid, zones_valid, rules).hint("shuffle_hash")
    sensor_zones = broadcast_if_small(registry, rules.joins.broadcast_max_rows)
    joined = facts.join(sensor_zones, "sensor_id", "inner")
    return enrich.with_metrics(joined, rules)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _append_files(
    df: DataFrame,
    output: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_valid_facts(
    weather: DataFrame,
    traffic: DataFrame,
    output: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate both feeds and append clean readings and events, partitioned by date."""
    facts = valid_fact_stream(weather, traffic, rules).select(*VALID_FACT_COLUMNS)
    return _append_files(facts, output, checkpoint, ["date"], available_now)


def stream_enrich_events(
    weather: DataFrame,
    traffic: DataFrame,
    sensors_valid: DataFrame,
    zones_valid: DataFrame,
    output: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich arriving facts with sensor, zone and time-of-day features; append them."""
    enriched = enriched_fact_stream(
        valid_fact_stream(weather, traffic, rules), sensors_valid, zones_valid, rules
    ).select(*STREAM_ENRICHED_COLUMNS)
    return _append_files(enriched, output, checkpoint, None, available_now)


def stream_alerts(
    weather: DataFrame,
    traffic: DataFrame,
    sensors_valid: DataFrame,
    zones_valid: DataFrame,
    output: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise alerts on arriving facts and append them; each fact is judged on its own."""
    enriched = enriched_fact_stream(
        valid_fact_stream(weather, traffic, rules), sensors_valid, zones_valid, rules
    )
    alerts = alert_ops.generate_alerts(enriched, rules.alerts).select(*STREAM_ALERT_COLUMNS)
    return _append_files(alerts, output, checkpoint, None, available_now)


# --- running aggregates ----------------------------------------------------


def upsert_batches(output: str, enrich_batch=None):
    """``foreachBatch`` writer: each batch's updated rows to ``output/batch_id=<n>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = enrich_batch(batch) if enrich_batch else batch
        rows.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    return write


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch (NULL key values compare equal).

    A ``max`` over a struct led by the batch id: combined map-side, so a key
    updated in every batch costs one row per task before the shuffle.
    """
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = updates.groupBy(*keys).agg(
        F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("latest")
    )
    return best.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values])


def read_upserts(spark: SparkSession, output: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current rows of a folder written by a running-aggregate job."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    updates = spark.read.schema(with_batch).parquet(output)
    return latest_per_key(updates, keys).select(*schema.fieldNames())


def stream_zone_daily_aggregates(
    weather: DataFrame,
    traffic: DataFrame,
    sensors_valid: DataFrame,
    zones_valid: DataFrame,
    output: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-fact daily zone indicators current as facts arrive.

    A stateful streaming aggregate on (zone_id, zone_name, date) with no
    watermark, so late rows of any delay still count; state holds one running
    sum and count per zone-day.  Each trigger writes the updated zone-days with
    the zone's distinct ACTIVE sensor count (static) attached.
    """
    enriched = enriched_fact_stream(
        valid_fact_stream(weather, traffic, rules), sensors_valid, zones_valid, rules
    )
    running = enriched.groupBy("zone_id", "zone_name", "date").agg(
        F.avg("temperature").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("avg_speed").alias("avg_speed"),
        F.sum(F.coalesce(F.col("vehicle_count"), F.lit(0))).cast("long").alias("vehicles_total"),
    )
    counts = broadcast_if_small(
        enrich.active_sensors_distinct(sensors_valid, rules), rules.joins.broadcast_max_rows
    ).withColumnRenamed("zone_id", "_zone")

    def attach_counts(batch: DataFrame) -> DataFrame:
        return (
            batch.join(counts, batch["zone_id"].eqNullSafe(counts["_zone"]), "left")
            .withColumnRenamed("active_sensor_count_by_zone", "active_sensors_in_zone")
            .select(*schemas.DAILY_AGG_COLUMNS)
        )

    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(output, attach_counts))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


ZONE_ALERT_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alerts", T.LongType()),
    ]
)


def stream_zone_alert_windows(
    weather: DataFrame,
    traffic: DataFrame,
    sensors_valid: DataFrame,
    zones_valid: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "15 minutes",
    allowed_lateness: str = "2 hours",
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Alerts per zone and type in tumbling event-time windows.

    The watermark trails the latest stamp seen by ``allowed_lateness``: rows
    older than that are dropped and their windows' state is released, so state
    stays bounded however long the stream runs.  Rows without a parsed stamp
    have no event time and are not counted.
    """
    enriched = enriched_fact_stream(
        valid_fact_stream(weather, traffic, rules), sensors_valid, zones_valid, rules
    )
    alerts = alert_ops.generate_alerts(enriched, rules.alerts).where(F.col("event_ts").isNotNull())
    windowed = (
        alerts.withWatermark("event_ts", allowed_lateness)
        .groupBy(F.window("event_ts", window).alias("w"), "zone_id", "alert_type")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select(
            "zone_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "alert_type",
            "alerts",
        )
    )
    writer = (
        windowed.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
