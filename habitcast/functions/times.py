"""Activity time text and UTC time arithmetic.

Activity times are stored as text in the form ``EEE MMM dd HH:mm:ss Z yyyy``, for example
``Mon Mar 02 09:15:02 +0530 2026``. Anything else is treated as unknown (null), never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: any three characters (weekday, unchecked), English month abbreviation,
# two-digit day, 24-hour HH:mm:ss, numeric offset +HHMM/-HHMM, four-digit year; nothing else.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
ACTIVITY_TIME_REGEX = (
    r"(?s)\A.{3} (?:" + MONTHS + r") [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)
ACTIVITY_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"
UTC_MILLIS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SECONDS_PER_DAY = 86_400


def parse_activity_time(text: Column | str) -> Column:
    """Parse activity time text to a UTC instant; null for any text not in the layout.

    The weekday is cut off (it is redundant and often wrong in exports); the rest is parsed
    strictly, so impossible dates such as Feb 30 give null as well.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(ACTIVITY_TIME_REGEX),
        F.try_to_timestamp(F.substring(text, 5, 64), F.lit(ACTIVITY_TIME_FORMAT)),
    ).cast("timestamp")


def utc_millis_text(ts: Column) -> Column:
    """Instant as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` (the session zone is UTC in every job)."""
    return F.date_format(ts, UTC_MILLIS_TEXT)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday of the UTC date: 1 = Monday ... 7 = Sunday (1970-01-01 was a Thursday)."""
    unix_date = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY)
    return (F.pmod(unix_date + 3, F.lit(7)) + 1).cast("int")


def utc_slot_of_day(ts: Column, step_seconds: int = 900) -> Column:
    """Index of the ``step_seconds`` slot of the UTC day holding the instant."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / step_seconds).cast("int")


def utc_time_of_day_text(ts: Column, step_seconds: int = 900) -> Column:
    """UTC time of day floored to the step, as ``HH:mm``."""
    minutes = utc_slot_of_day(ts, step_seconds) * (step_seconds // 60)
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))
