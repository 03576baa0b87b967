"""Date and time arithmetic on exchange-local timestamps (TIMESTAMP_NTZ).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and give incorrect results
on daylight saving transition days. This module never applies them to a time of day, so its results are independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
FIVE_MINUTES_MS = 5 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Matches the 17 digits of yyyyMMddHHmmssSSS. Rejects year 0 and second 60, which Spark would otherwise accept.
_MOMENT_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9]{4}\z"
# (start, length) of each field: year, month, day, hour, minute, and seconds with milliseconds.
_MOMENT_FIELDS = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 5)]


def millis_to_interval(millis: Column | int) -> Column:
    """Convert a whole number of milliseconds to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL '0.001' SECOND") * millis


def start_of_day(ts: Column) -> Column:
    """Truncate ``ts`` to midnight."""
    return ts.cast("date").cast("timestamp_ntz")


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((end - start) * 1000).cast("long")


def epoch_millis(ts: Column) -> Column:
    """Return the milliseconds since 1970-01-01 00:00 in exchange-local time."""
    return millis_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), ts)


def hhmm(ts: Column) -> Column:
    """Return the time of day as an integer in HHmm form."""
    return F.hour(ts) * 100 + F.minute(ts)


def format_date_hour(ts: Column) -> Column:
    """Format a timestamp as its date and hour, such as 2019-12-24T09."""
    return F.concat(
        ts.cast("date").cast("string"),
        F.lit("T"),
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
    )


def interval_start(ts: Column, width_ms: Column | int) -> Column:
    """Floor ``ts`` to a multiple of ``width_ms``, measured from midnight of the same day."""
    day_start = start_of_day(ts)
    elapsed_ms = millis_between(day_start, ts)
    return day_start + millis_to_interval(elapsed_ms - elapsed_ms % width_ms)


def parse_moment(text: Column) -> Column:
    """Parse a yyyyMMddHHmmssSSS string, returning null if invalid. Spark's datetime parser cannot read this format."""
    *year_to_minute, milliseconds = (
        text.substr(start, length).try_cast("int") for start, length in _MOMENT_FIELDS
    )
    minute_start = F.try_make_timestamp_ntz(*year_to_minute, F.lit(0))
    return F.when(
        text.rlike(_MOMENT_PATTERN), minute_start + millis_to_interval(milliseconds)
    )


def format_moment(ts: Column) -> Column:
    """Format a timestamp as yyyyMMddHHmmssSSS."""
    date_digits = (F.year(ts) * 10_000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast(
        "long"
    )
    time_digits = hhmm(ts) * 100_000 + millis_between(start_of_day(ts), ts) % MINUTE_MS
    return F.lpad((date_digits * 10**9 + time_digits).cast("string"), 17, "0")
