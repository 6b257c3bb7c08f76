"""Date and time functions for ``timestamp_ntz`` columns.

Event times have no time zone and are interpreted as UTC. Several Spark functions (``date_trunc``,
``date_format``, ``unix_micros``) implicitly cast to ``timestamp_ltz``, which shifts times around
DST transitions. These helpers avoid that cast, so results do not depend on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOURS_PER_WEEK = 168

# ISO 8601 format of event timestamps in messages.
ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for the start of a date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return _exact_seconds(start, end).cast("double")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return exact epoch seconds in the decimal type used by messages, or null on overflow."""
    return _exact_seconds(timestamp_ntz_literal(EPOCH), time).try_cast("decimal(16,6)")


def period_number(
    time: ColumnOrName, duration: timedelta, start: date = EPOCH
) -> Column:
    """Return the zero-based index of a timestamp's fixed-length period, counted from ``start``."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(start), time) / duration.total_seconds()
    )


def to_instant(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp_ltz`` that watermarks require."""
    return F.timestamp_seconds(_exact_seconds(timestamp_ntz_literal(EPOCH), time))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(instant) * interval_literal(
        MICROSECOND
    )


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(time), "month")


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + F.hour(time) * interval_literal(
        timedelta(hours=1)
    )


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day_of(time)) + 1


def hour_of_week(time: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(day_of(time)) * 24 + F.hour(time)


def on_or_before(time: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on or before ``day``. Supports predicate pushdown."""
    return as_column(time) < timestamp_ntz_literal(day + timedelta(days=1))


def in_date_range(time: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp falls between ``first_day`` and ``last_day``, inclusive."""
    return (as_column(time) >= timestamp_ntz_literal(first_day)) & on_or_before(
        time, last_day
    )


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Explode each row into one row per date in the inclusive range."""
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))


def iso_text(time: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, appending six-digit microseconds if nonzero."""
    text = F.overlay(as_column(time).cast("string"), F.lit("T"), 11)
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse a timestamp string matching ``ISO_TIME``; return null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age on ``as_of``, counting a birthday on that date; negative if born later."""
    before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - before_birthday.cast("int")
