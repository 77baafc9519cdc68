"""Column builders that read the feeds' wall-clock stamp text.

Stamps arrive as ``yyyyMMddHHmmss`` text with no time zone.  Every function here
is a native Spark expression (no Python per row), safe under ANSI mode: text is
checked against a pattern before any cast, and the ``try_`` constructors turn an
impossible date or time into NULL instead of an error.

The calendar day and hour are taken from the text itself, never from a rendered
timestamp, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, leaves no room for a line break at the end.  Second 60 is refused here, as
# Spark would carry it over into the next minute.
STAMP_PATTERN = r"^(?!0000)[0-9]{12}[0-5][0-9]\z"
DATE_TEXT_PATTERN = r"^[0-9]{8}\z"
LENIENT_PREFIX_PATTERN = r"^[0-9]{10}"
# Year from 0001, month 01-12, day 01-31 and any two digits.
USABLE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_event_timestamp(stamp: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text to a timestamp, the wall-clock time read as UTC.

    NULL unless the text is exactly 14 ASCII digits naming a real date and time
    (years from 0001, hour 00-23, minute and second 00-59).  No trimming: a leading space, a
    trailing ``Z``, punctuation, 10 or 13 digits, hour 24 and 30 February all
    give NULL.
    """
    s = _col(stamp)
    exact = F.when(s.rlike(STAMP_PATTERN), s)
    return F.try_make_timestamp(
        _digits(exact, 1, 4),
        _digits(exact, 5, 2),
        _digits(exact, 7, 2),
        _digits(exact, 9, 2),
        _digits(exact, 11, 2),
        _digits(exact, 13, 2),
        F.lit("UTC"),
    )


def event_date(stamp: Column | str, event_ts: Column | str) -> Column:
    """Calendar day of a parsed stamp as ``yyyy-MM-dd`` text; NULL when unparsed.

    The day is the first eight digits of the stamp, which is the UTC day of
    ``event_ts`` as built by :func:`parse_event_timestamp`.
    """
    s = _col(stamp)
    return F.when(
        _col(event_ts).isNotNull(),
        F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)),
    )


def date_text_of(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a timestamp built by :func:`parse_event_timestamp`."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd")


def parse_installation_date(text: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless exactly 8 ASCII digits of a real day."""
    t = _col(text)
    return F.try_to_date(F.when(t.rlike(DATE_TEXT_PATTERN), t), "yyyyMMdd")


def stamp_hour(stamp: Column | str) -> Column:
    """Hour from characters 9-10 when the first ten characters are ASCII digits.

    The hour is not range-checked, so 24-99 occur; otherwise NULL.
    """
    s = _col(stamp)
    return _digits(F.when(s.rlike(LENIENT_PREFIX_PATTERN), s), 9, 2)


def lenient_stamp_parts(stamp: Column | str) -> dict[str, Column]:
    """Year, month, day and hour of a stamp under the lenient feature rule.

    A stamp is usable when its first ten characters are ASCII digits, the year
    is at least 1, the month 1-12 and the day 1-31; later characters are
    ignored.  Returns ``usable`` and the parts, which mean something only where it holds:
    the pattern is the dear part of reading a stamp, so it is matched once and not for each part.
    """
    s = _col(stamp)

    def digits(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    return {
        "usable": F.coalesce(s.rlike(USABLE_PREFIX_PATTERN), F.lit(False)),
        "year": digits(1, 4),
        "month": digits(5, 2),
        "day": digits(7, 2),
        "hour": digits(9, 2),
    }
