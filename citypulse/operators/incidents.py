"""Incidents that several sensors report, merged so that each counts once.

Two reports belong together if they are near in time and place, directly or through others.
Time is cut into stretches as long as the greatest pause, and space into cells as wide as the
greatest distance: reports of one cell and stretch belong together without any comparison.  Only
places of neighbouring cells that report in the same or the next stretch are compared, so the
work grows with the reports and not with the pairs of places in a densely equipped city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.components import connected_components
from citypulse.operators.replacements import EARTH_RADIUS_KM, distance_km
from citypulse.plans.scratch import shared_dir
from citypulse.settings import DEFAULT_RULES, Rules

PLACE = ["latitude", "longitude"]
CELL = ["x", "y", "z"]
#: Edge of the cubes in which neighbours are sought, in greatest distances.
SEARCH_WIDTH = 4


def _point() -> dict[str, Column]:
    """A place as a point in space on a sphere of radius 1, so that neighbours are near at the poles
    and the 180th meridian too."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _runs(placed: DataFrame, pause_us: int) -> DataFrame:
    """``run`` for each type, cell and stretch: the smallest report of those that follow without a pause.

    A cell has one row for each stretch, however many reports it holds.
    """
    cell = ["incident_type", *CELL]
    in_order = Window.partitionBy(*cell).orderBy("stretch")
    pause = F.col("start_us") - F.lag("end_us").over(in_order)
    return (
        placed.groupBy(*cell, "stretch")
        .agg(F.min("first_id").alias("first_id"), F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"))
        .withColumn("starts", F.coalesce((pause > pause_us).cast("int"), F.lit(1)))
        .withColumn("nth", F.sum("starts").over(in_order))
        .select(*cell, "stretch", F.min("first_id").over(Window.partitionBy(*cell, "nth")).alias("run"))
    )


def neighbouring_runs(spots: DataFrame, max_km: float, chord: float, pause_us: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different runs with reports at most ``max_km`` and ``pause_us`` apart.

    ``spots`` have one row for each type, place and stretch.  Each is set beside those of the same
    and the next stretch, in every cube that its neighbours can lie in.
    """
    width = SEARCH_WIDTH * chord
    there = spots.select(
        "incident_type", "stretch", *(F.floor(v / width).alias(c) for c, v in _point().items()),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("start_us").alias("start_b"),
        F.col("stretch").alias("stretch_b"), F.col("run").alias("b"),
    )
    here = spots.select(
        "incident_type", *PLACE, "end_us", F.col("run").alias("a"), F.col("stretch").alias("stretch_a"),
        *(F.array_distinct(F.array(F.floor((v - chord) / width), F.floor((v + chord) / width))).alias(c) for c, v in _point().items()),
    )
    for c in CELL:
        here = here.withColumn(c, F.explode(c))
    here = here.withColumn("stretch", F.explode(F.array(F.col("stretch_a"), F.col("stretch_a") + 1)))
    # Within one stretch, each pair is found from both sides.
    once = F.when(F.col("stretch_a") == F.col("stretch_b"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b"))
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return (
        here.join(there, ["incident_type", *CELL, "stretch"])
        .where(once & (F.col("start_b") <= F.col("end_us") + pause_us) & (apart <= max_km))
        .select("a", "b").distinct()
    )


def merge_incident_reports(
    sensors_valid: DataFrame,
    traffic_valid: DataFrame,
    max_minutes: int = 15,
    max_km: float = 0.3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per incident: its smallest event id, type, first and last report, and the numbers of
    reports and sensors.

    Reports of one type are linked if they are at most ``max_minutes`` and ``max_km`` apart, and
    chains of links are one incident, however long.  A sensor registered at several places
    reports from each of them.  Reports without a parsed stamp or a valid sensor are left out.
    """
    shared_dir(sensors_valid.sparkSession)
    pause = max_minutes * 60_000_000
    places = sensors_valid.select("sensor_id", *((F.col(c) + F.lit(0.0)).alias(c) for c in PLACE)).distinct()
    at = F.unix_micros("event_ts")
    reports = (
        traffic_valid.where(F.col("event_ts").isNotNull() & F.col("incident_type").isin(*rules.alerts.incident_types))
        .select("event_id", "sensor_id", "incident_type", at.alias("at"))
        .dropDuplicates(["event_id"])
        .join(places.select("sensor_id").distinct(), "sensor_id", "left_semi")
    )
    # Within a stretch as long as the pause, a sensor's reports always belong together.
    spells = reports.groupBy("sensor_id", "incident_type", F.floor(F.col("at") / pause).alias("stretch")).agg(
        F.min("event_id").alias("first_id"), F.min("at").alias("start_us"), F.max("at").alias("end_us"),
        F.count(F.lit(1)).alias("reports"),
    ).checkpoint()

    chord = 2 * math.sin(max_km / EARTH_RADIUS_KM / 2)
    # No two points of a cube are further apart than its diagonal.
    cell = {c: F.floor(v / (chord * (1 - 1e-6) / math.sqrt(3))) for c, v in _point().items()}
    placed = spells.join(places.withColumns(cell), "sensor_id")
    placed = placed.join(_runs(placed, pause), ["incident_type", *CELL, "stretch"]).select(
        "incident_type", *PLACE, "stretch", "first_id", "start_us", "end_us", "run"
    ).checkpoint()
    spots = placed.groupBy("incident_type", *PLACE, "stretch", "run").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")
    )
    same_run = placed.where("first_id != run").select(F.col("first_id").alias("a"), F.col("run").alias("b"))
    next_to = neighbouring_runs(spots, max_km, chord * (1 + 1e-6), pause)
    components = connected_components(same_run.union(next_to)).withColumnRenamed("node", "first_id")
    return (
        spells.join(components, "first_id", "left")
        .groupBy(F.coalesce("component", "first_id").alias("incident_id"), "incident_type")
        .agg(
            F.timestamp_micros(F.min("start_us")).alias("start_ts"),
            F.timestamp_micros(F.max("end_us")).alias("end_ts"),
            F.sum("reports").alias("reports"),
            F.countDistinct("sensor_id").alias("sensors"),
        )
    )
