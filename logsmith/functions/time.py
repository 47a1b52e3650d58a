"""Time expressions that are independent of the session time zone.

Timestamps are instants; days, hours and minutes are taken in UTC with
integer arithmetic on epoch seconds, so the result never depends on
``spark.sql.session.timeZone`` and stays inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def truncate_seconds(ts: Column, width: int) -> Column:
    """Round an instant down to a multiple of ``width`` seconds since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)


def utc_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")
