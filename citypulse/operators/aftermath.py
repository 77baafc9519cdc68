"""How traffic moves around reported incidents, quarter hour by quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.joins import broadcast_if_small
from citypulse.operators.weather_traffic import in_zones
from citypulse.settings import DEFAULT_RULES, Rules

QUARTER_US = 15 * 60_000_000


def incident_aftermath(
    sensors_valid: DataFrame,
    traffic_valid: DataFrame,
    quarters_before: int = 4,
    quarters_after: int = 8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Per zone, incident type and quarter hour from the incident on: the mean speed of all other
    events in the zone, and what is usual at their hours of day.

    No incident meets single events.  The clock is cut into quarter hours, and a quarter hour
    counted from an incident takes the end of one and the beginning of the next.  So
    each incident asks a few quarters of the clock for the sums up to its own place in them.
    Work grows with the events and incidents, not with their pairs, and is spread over zones and
    quarters.  An event delivered repeatedly counts once.
    """
    at = F.unix_micros("event_ts")
    facts = (
        traffic_valid.where(F.col("event_ts").isNotNull())
        .select(
            "event_id", "sensor_id", "incident_type", "avg_speed",
            F.floor(at / QUARTER_US).alias("quarter"), F.pmod(at, F.lit(QUARTER_US)).alias("place"),
        )
        .dropDuplicates(["event_id"])
    )
    # Events of one zone, type and moment are one row from here on.
    moments = in_zones(facts, sensors_valid, rules).groupBy(
        "zone_id", "quarter", "place",
        F.when(F.col("incident_type").isin(*rules.alerts.incident_types), F.col("incident_type")).alias("incident_type"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("avg_speed").alias("speed"))

    hour = F.pmod(F.floor(F.col("quarter") / 4), F.lit(24))
    usual = moments.groupBy("zone_id", hour.alias("hour")).agg((F.sum("speed") / F.sum("n")).alias("usual"))
    asked = F.explode(F.sequence(F.lit(-quarters_before), F.lit(quarters_after)))
    questions = (
        moments.where("incident_type IS NOT NULL")
        .select("zone_id", "quarter", "place", "incident_type", F.col("n").alias("incidents"), F.col("speed").alias("own_speed"), asked.alias("later"))
        .withColumn("quarter", F.col("quarter") + F.col("later"))
    )
    rows = moments.drop("incident_type").unionByName(questions, allowMissingColumns=True)
    quarter = Window.partitionBy("zone_id", "quarter")
    # Events at the incident's own place in the quarter come behind it.
    earlier = quarter.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    sums = {f"{c}_{part}": F.coalesce(F.sum(c).over(w), F.lit(0)) for c in ("n", "speed") for part, w in (("all", quarter), ("earlier", earlier))}
    answers = rows.withColumns(sums).where("incidents IS NOT NULL").withColumn("hour", hour)

    itself = F.when(F.col("later") == 0, 1).otherwise(0)
    behind = F.struct(
        F.col("later").alias("from"),
        (F.col("incidents") * (F.col("n_all") - F.col("n_earlier") - itself)).alias("pairs"),
        (F.col("incidents") * (F.col("speed_all") - F.col("speed_earlier")) - itself * F.col("own_speed")).alias("speed"),
    )
    before = F.struct(
        (F.col("later") - 1).alias("from"),
        (F.col("incidents") * F.col("n_earlier")).alias("pairs"),
        (F.col("incidents") * F.col("speed_earlier")).alias("speed"),
    )
    return (
        answers.select("zone_id", "incident_type", "hour", F.explode(F.array(behind, before)).alias("part"))
        .select("zone_id", "incident_type", "hour", "part.*")
        .where(F.col("from").between(-quarters_before, quarters_after - 1) & (F.col("pairs") > 0))
        .join(broadcast_if_small(usual, rules.joins.broadcast_max_rows), ["zone_id", "hour"])
        .groupBy("zone_id", "incident_type", (F.col("from") * 15).cast("int").alias("minutes_from"))
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum("speed") / F.sum("pairs")).alias("avg_speed"),
            (F.sum(F.col("pairs") * F.col("usual")) / F.sum("pairs")).alias("usual_speed"),
        )
    )
