"""The nearest working sensor for every one that is down, anywhere on the globe.

Places are points on the unit sphere, so the poles and the 180th meridian are places like any
other.  Space is cut into cubes, and the cubes that hold down sensors are matched with those that
hold working ones: at first whole space with itself, then in each round every cube's
sides are cut in four, and a pair stays only while it may hold a nearest neighbour: its least distance may
not exceed the greatest distance to some other cube.  A handful of cubes stay for each one, so
sensors are compared with a few others, however many there are and wherever they stand.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.plans.scratch import shared_dir
from citypulse.settings import DEFAULT_RULES, Rules

EARTH_RADIUS_KM = 6371.0
#: Comparisons for each place that are few enough to make.
FEW = 50
#: Cubes are not cut smaller than 2 / 2**20 of the radius, about 12 metres.
SMALLEST = 20
#: Levels from one round to the next; a cube's sides are halved at each.
STEP = 2
#: Distances that differ by less, in km, count as equal.
EQUAL_KM = 1e-6


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _with_cube(places: DataFrame) -> DataFrame:
    """The cube of the smallest size that each place lies in, as whole numbers x, y and z."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    most = (1 << SMALLEST) - 1
    cubes = {c: F.least(F.lit(most), F.floor((v + 1) * (1 << SMALLEST - 1))).cast("int") for c, v in point.items()}
    return places.withColumns(cubes)


def _cube(level: int) -> Column:
    """The cube at a level, 0 being whole space, that holds the smallest one."""
    return F.struct(*(F.shiftright(c, SMALLEST - level).alias(c) for c in "xyz"))


def _matched_cubes(down: DataFrame, working: DataFrame, places: int) -> tuple[DataFrame, int]:
    """Pairs of cubes that may hold nearest neighbours, and their level."""
    pairs, level = down.select("sensor_type").distinct(), 0
    pairs = pairs.withColumns({"a": F.struct(*(F.lit(0).alias(c) for c in "xyz"))}).withColumn("b", F.col("a"))
    while True:
        ours = down.groupBy("sensor_type", _cube(level).alias("a")).agg(F.count(F.lit(1)).alias("n_a"))
        theirs = working.groupBy("sensor_type", _cube(level).alias("b")).agg(F.count(F.lit(1)).alias("n_b"))
        found = pairs.join(ours, ["sensor_type", "a"]).join(theirs, ["sensor_type", "b"])
        # Distances between cubes, in sides of a cube; a hair is left for rounding.
        apart = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")).cast("double") for c in "xyz"]
        least = sum(F.pow(F.greatest(d - 1, F.lit(0.0)), 2) for d in apart)
        greatest = sum(F.pow(d + 1, 2) for d in apart)
        found = found.withColumns({"least": least, "greatest": greatest})
        reach = found.groupBy("sensor_type", "a").agg((F.min("greatest") * (1 + 1e-9)).alias("reach"))
        found = found.join(reach, ["sensor_type", "a"]).where("least <= reach")
        found = found.select("sensor_type", "a", "b", "n_a", "n_b").checkpoint()
        comparisons = found.agg(F.sum(F.col("n_a") * F.col("n_b"))).first()[0] or 0
        if comparisons <= FEW * places or level == SMALLEST:
            return found.select("sensor_type", "a", "b"), level
        level += STEP
        pairs = found.select("sensor_type", "a", "b")
        for side, cubes in (("a", down), ("b", working)):
            children = cubes.select(
                "sensor_type", _cube(level - STEP).alias(side), _cube(level).alias("child")
            ).distinct()
            pairs = pairs.join(children, ["sensor_type", side]).drop(side).withColumnRenamed("child", side)


def replacement_sensors(sensors_valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per place of each sensor that is down: the nearest working sensor of its type.

    A sensor is down if none of its rows is ACTIVE and works if all are.  Of working sensors
    that are equally near, the smallest id is taken.  ``replacement_id`` and ``distance_km``
    are NULL if no sensor of that type works.
    """
    shared_dir(sensors_valid.sparkSession)
    active = F.col("status") == rules.validation.active_status
    places = ["sensor_type", "latitude", "longitude"]
    states = sensors_valid.groupBy("sensor_id").agg(F.min(active).alias("all_active"), F.max(active).alias("any_active"))
    rows = sensors_valid.select("sensor_id", *places).distinct().join(states, "sensor_id")
    down = rows.where(~F.col("any_active")).select("sensor_id", *places)
    # Sensors at one place are one place, with the smallest id.
    working = rows.where("all_active").groupBy(*places).agg(F.min("sensor_id").alias("replacement_id"))
    down_places = _with_cube(down.select(*places).distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    working_places = _with_cube(working).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = down_places.count() + working_places.count()
        pairs, level = _matched_cubes(down_places, working_places, total)
        ours = down_places.select(*places, _cube(level).alias("a"))
        theirs = working_places.select(
            "sensor_type", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "replacement_id", _cube(level).alias("b")
        )
        distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        compared = pairs.join(ours, ["sensor_type", "a"]).join(theirs, ["sensor_type", "b"]).select(
            *places, "replacement_id", distance.alias("distance_km")
        )
        nearest = compared.groupBy(*places).agg(
            F.min(F.struct(F.round(F.col("distance_km") / EQUAL_KM).alias("near"), "replacement_id", "distance_km")).alias("best")
        ).checkpoint()
    finally:
        down_places.unpersist()
        working_places.unpersist()
    return down.join(nearest, places, "left").select(
        "sensor_id", *places, "best.replacement_id", "best.distance_km"
    )
