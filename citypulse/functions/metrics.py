"""Time-of-day, rush-hour, extreme-weather and weekday features.

All four are native column expressions; together they form
:func:`sensor_metrics`, which reads a stamp leniently (only the first ten
characters) the way the city's enrichment always has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.stamps import lenient_stamp_parts
from citypulse.settings import DEFAULT_RULES, FeatureRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_slot(hour: Column | str, rules: FeatureRules = DEFAULT_RULES.features) -> Column:
    """Part of day for an hour: Night, Morning, Afternoon, else Evening (NULL hour: NULL)."""
    h = _col(hour)
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(h.between(*rules.night_hours), "Night")
        .when(h.between(*rules.morning_hours), "Morning")
        .when(h.between(*rules.afternoon_hours), "Afternoon")
        .otherwise(rules.evening_name)
    )


def is_peak_hour(hour: Column | str, rules: FeatureRules = DEFAULT_RULES.features) -> Column:
    """1 when the hour lies in a rush-hour range (inclusive), else 0; NULL hour gives 0."""
    h = _col(hour)
    cond = None
    for lo, hi in rules.peak_hours:
        part = h.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def _finite(c: Column) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def weather_alert(
    temperature: Column | str,
    wind_speed: Column | str,
    rules: FeatureRules = DEFAULT_RULES.features,
) -> Column:
    """1 for temperature below 0 or above 35, or wind above 50 (all strict), else 0.

    A NULL or NaN input never fires, but the other input still can.
    """
    t = _finite(_col(temperature))
    w = _finite(_col(wind_speed))
    fires = (t < rules.cold_limit) | (t > rules.heat_limit) | (w > rules.wind_limit)
    return F.when(F.coalesce(fires, F.lit(False)), 1).otherwise(0)


# Upper-case English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("SUNDAY", "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY")


def weekday_name(day: Column | str) -> Column:
    """Upper-case English weekday name (MONDAY ... SUNDAY) of a date; NULL for NULL.

    A lookup by ``dayofweek`` rather than a locale-aware formatter per row.
    """
    dow = F.dayofweek(_col(day).cast("date"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(dow.isNotNull(), F.element_at(names, dow))


def _features(
    usable: Column, hour: Column, first_of_month: Column, day: Column,
    temperature: Column | str, wind_speed: Column | str, rules: FeatureRules,
) -> dict[str, Column]:
    date = F.least(F.date_add(first_of_month, day - 1), F.last_day(first_of_month))
    return {
        "time_slot": F.when(usable, time_slot(hour, rules)).otherwise(rules.unknown),
        "is_peak_hour": F.when(usable, is_peak_hour(hour, rules)).otherwise(0),
        "weather_alert": F.when(
            usable, weather_alert(temperature, wind_speed, rules)
        ).otherwise(0),
        "day_of_week": F.when(usable, weekday_name(date)).otherwise(rules.unknown),
    }


def _stamp_parts(stamp: Column | str) -> dict[str, Column]:
    parts = lenient_stamp_parts(stamp)
    usable = parts["usable"]
    # A usable stamp has year 1-9999 and month 1-12, so the first of its month
    # always exists; parts are blanked for other stamps so nothing can fail.
    first_of_month = F.make_date(
        F.when(usable, parts["year"]), F.when(usable, parts["month"]), F.lit(1)
    )
    return {"usable": usable, "hour": parts["hour"], "first_of_month": first_of_month, "day": parts["day"]}


def sensor_metrics(
    stamp: Column | str,
    temperature: Column | str,
    wind_speed: Column | str,
    rules: FeatureRules = DEFAULT_RULES.features,
) -> dict[str, Column]:
    """The four features of a reading, under the lenient stamp rule.

    A usable stamp (first ten characters ASCII digits, year >= 1, month 1-12,
    day 1-31) gives ``time_slot`` and ``is_peak_hour`` from its unchecked hour
    (24-99 is Evening, not peak), ``weather_alert`` from the measures, and
    ``day_of_week`` from its date, where a day past the month's end takes the
    month's last day.  An unusable stamp gives Unknown, 0, 0, Unknown.

    Returns the four columns by name, ready for ``withColumns``.
    """
    return _features(**_stamp_parts(stamp), temperature=temperature, wind_speed=wind_speed, rules=rules)


def with_sensor_metrics(
    df: DataFrame, stamp: str, temperature: str, wind_speed: str, rules: FeatureRules = DEFAULT_RULES.features
) -> DataFrame:
    """``df`` with the columns of :func:`sensor_metrics`.

    Every feature uses the parts of the stamp several times.  They are columns of their own first, so
    each stamp is read once.
    """
    parts = {f"__{name}": c for name, c in _stamp_parts(stamp).items()}
    read = {name.removeprefix("__"): F.col(name) for name in parts}
    features = _features(**read, temperature=temperature, wind_speed=wind_speed, rules=rules)
    return df.withColumns(parts).withColumns(features).drop(*parts)
