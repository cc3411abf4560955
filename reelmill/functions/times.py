"""Date and time expressions on UTC ``timestamp_ntz`` values, ignoring the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    trunc,
    weekday,
    when,
)

from reelmill.functions.text import regexp_extract_or_null

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_TYPE = "timestamp_ntz"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5][0-9]"
_TIME_OF_DAY = (
    rf"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?)?)?"
)
_OFFSET = rf"(?:Z|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)"


def utc_literal(time: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    if time.tzinfo:
        time = time.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(time.isoformat()).cast(_TIMESTAMP_TYPE)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date with optional time and offset as a UTC timestamp; return null if invalid.

    Times without an offset are assumed to be UTC. The format is validated first because a cast
    alone would also accept a bare year.
    """
    local_text = regexp_extract_or_null(
        text, rf"\A({_DATE}(?:\z|[T ]{_TIME_OF_DAY})){_OFFSET}?\z"
    )
    local_time = replace(local_text, lit(","), lit(".")).try_cast(_TIMESTAMP_TYPE)
    return local_time - make_dt_interval(mins=_offset_minutes(text))


def _offset_minutes(text: Column) -> Column:
    offset = regexp_extract(text, r"[T ][^+-]*+([+-][0-9:]{2,5})\z", 1)
    hhmm = rpad(replace(offset, lit(":")), 5, "0").try_cast("int")
    minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    return when(text.endswith("Z"), 0).otherwise(minutes)


def parse_plain_time(text: Column, *, fractions: bool = False) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss``, or a bare date as midnight; return null if invalid.

    Set ``fractions`` to allow fractional seconds.
    """
    seconds = rf"{_MINUTE_OR_SECOND}(?:\.[0-9]++)?" if fractions else _MINUTE_OR_SECOND
    return regexp_extract_or_null(
        text, rf"\A({_DATE}(?: {_HOUR}:{_MINUTE_OR_SECOND}:{seconds})?)\z"
    ).try_cast(_TIMESTAMP_TYPE)


def parse_duration(text: Column) -> Column:
    """Parse ``PT#H#M#S`` (each part optional) into seconds; return 0 if invalid or out of range."""
    pattern = r"\APT(?:[0-9]++H)?(?:[0-9]++M)?(?:[0-9]++S)?\z"
    hours, minutes, seconds = (
        concat(lit("0"), regexp_extract(text, f"([0-9]++){unit}", 1)).cast("double")
        for unit in "HMS"
    )
    total = when(text.rlike(pattern), hours * 3600 + minutes * 60 + seconds)
    return coalesce(total.try_cast("int"), lit(0))


def weekday_name(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(time.cast("date")))


def weekday_number(name: Column) -> Column:
    """Map Monday through Sunday to 1 through 7, and any other value to 8 so it sorts last."""
    position = array_position(lit(list(WEEKDAYS)), name)
    return when(position > 0, position).otherwise(len(WEEKDAYS) + 1).cast("int")


def week_start(time: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(time.cast("date"), "month")


def hour_start(time: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    return time.cast("date").cast(_TIMESTAMP_TYPE) + make_dt_interval(hours=hour(time))
