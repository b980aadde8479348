"""Time expressions: strict parsing of log times, local wall time, minute arithmetic, day parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log times: 'yyyy-MM-dd HH:mm:ss', optional fraction, a space or 'T' between date and time.
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

# Names of the parts of the day, by local hour: (first hour, last hour, name).
TIME_OF_DAY = [
    (0, 2, "Late at night"),
    (3, 5, "Toward morning"),
    (6, 8, "Early morning"),
    (9, 10, "Mid-morning"),
    (11, 12, "Late morning"),
    (13, 14, "Early afternoon"),
    (15, 16, "Mid-afternoon"),
    (17, 18, "Late afternoon"),
    (19, 20, "Early evening"),
    (21, 23, "Late evening"),
]

# Session length bands in minutes: (lowest length, label); the last band has no upper bound.
SESSION_BANDS = [
    (0, "< 10 mins"),
    (10, "10 to 19 mins"),
    (20, "20 to 29 mins"),
    (30, "30 to 39 mins"),
    (40, "> 40 mins"),
]


def parse_log_time(text: Column) -> Column:
    """Zoneless timestamp of a strict log time text; NULL for any other text."""
    return F.when(
        text.rlike(LOG_TIME_PATTERN),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def local_wall_time(utc_ntz: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` (an IANA name) of a zoneless UTC time, zoneless."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_ntz)


def as_utc_ntz(instant: Column) -> Column:
    """Zoneless UTC wall time of a timestamp instant, whatever the session time zone."""
    # Counted from the epoch: the session zone's own wall time repeats an hour each autumn.
    seconds = F.unix_micros(instant.cast("timestamp")).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_ntz_as_instant(utc_ntz: Column) -> Column:
    """The instant of a zoneless UTC wall time, whatever the session time zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), utc_ntz).cast("timestamp")


def minute_number(ts_ntz: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts_ntz`` truncated to the minute."""
    days = F.datediff(F.to_date(ts_ntz), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts_ntz) * 60 + F.minute(ts_ntz)


def minutes_crossed(start_ntz: Column, end_ntz: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:01 is 1)."""
    return minute_number(end_ntz) - minute_number(start_ntz)


def time_of_day(hour: Column) -> Column:
    """Name of the part of the day for a local hour 0-23."""
    expr = None
    for first, last, name in TIME_OF_DAY:
        cond = hour.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def session_band(minutes: Column) -> Column:
    """Band label of a session length in minutes."""
    expr = None
    for (low, label), nxt in zip(SESSION_BANDS, SESSION_BANDS[1:] + [(None, None)]):
        cond = minutes >= low if nxt[0] is None else minutes < nxt[0]
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
