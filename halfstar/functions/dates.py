"""Conversions between epoch seconds and calendar values. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY

# 1970-01-04, in days since the epoch.
_FIRST_SUNDAY = 3


def nearest_week(ts_col: str = "ts") -> Column:
    """Return the date of the nearest Sunday midnight. Wednesday noon rounds up."""
    weeks = F.floor(
        (F.col(ts_col) + (SECONDS_PER_WEEK // 2 - _FIRST_SUNDAY * SECONDS_PER_DAY))
        / SECONDS_PER_WEEK
    )
    return F.date_from_unix_date((weeks * 7 + _FIRST_SUNDAY).cast("int"))


def utc_year(ts_col: str = "ts") -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(
        F.date_from_unix_date(F.floor(F.col(ts_col) / SECONDS_PER_DAY).cast("int"))
    )


def midnight_seconds(date_col: str) -> Column:
    """Return the start of a date in epoch seconds, as a double."""
    return F.unix_date(date_col) * float(SECONDS_PER_DAY)


def epoch_seconds(ts_ntz_col: str) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to epoch seconds, rounding down."""
    seconds_of_day = (
        3600 * F.hour(ts_ntz_col) + 60 * F.minute(ts_ntz_col) + F.second(ts_ntz_col)
    )
    return (
        F.unix_date(F.col(ts_ntz_col).cast("date")).cast("bigint") * SECONDS_PER_DAY
        + seconds_of_day
    )
