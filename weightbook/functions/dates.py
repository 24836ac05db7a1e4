"""Date and time arithmetic that does not depend on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``YYYY-MM-DD``. Return null for other formats and invalid dates."""
    return F.regexp_extract(text, rf"\A(?!0000){ISO_DATE_PATTERN}\z", 0).try_cast(
        "date"
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def at_hour(day: Column, hour: Column | int) -> Column:
    """Return the ``timestamp_ntz`` at the start of ``hour`` on ``day``."""
    return F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz"))


def timestamp_ntz_lit(timestamp: dt.datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_since_origin(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to the interval since ``datetime.min``, which can be negated and divided."""
    return timestamp - timestamp_ntz_lit(dt.datetime.min)


def time_bucket(timestamp: Column, bucket_size: dt.timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing a ``timestamp_ntz``."""
    return F.call_function("div", interval_since_origin(timestamp), F.lit(bucket_size))


def count_weekdays(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    whole_weeks = (F.datediff(week_start(end_date), week_start(start_date)) / 7).cast(
        "int"
    )
    return (
        5 * whole_weeks
        + F.least(F.weekday(end_date) + 1, F.lit(5))
        - F.least(F.weekday(start_date), F.lit(5))
    )


def in_date_range(
    day: Column, start_date: dt.date | None, end_date: dt.date | None
) -> Column:
    """Check whether ``day`` is in an inclusive date range. ``None`` leaves that end unbounded."""
    condition = F.lit(True)
    if start_date is not None:
        condition &= day >= start_date
    if end_date is not None:
        condition &= day <= end_date
    return condition
