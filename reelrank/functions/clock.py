"""UTC calendar fields from epoch seconds, computed arithmetically to ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
EPOCH_WEEKDAY = 3


def hour_of_day(seconds: str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.expr(f"int(pmod({seconds}, {DAY}) div {HOUR})")


def day_of_week(seconds: str) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.expr(f"int((pmod({seconds}, {WEEK}) div {DAY} + {EPOCH_WEEKDAY}) % 7)")


def epoch_seconds_to_date(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(f"date_from_unix_date(int(floor({seconds} / {DAY})))")
