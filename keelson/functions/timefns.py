"""Time expressions that do not depend on the session time zone.

Trip times are wall-clock ``timestamp_ntz`` values; when they must be set
against ``IngestedAt`` (an instant) they are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_epoch_micros(c: Column) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC."""
    return F.unix_micros(
        F.make_timestamp(
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
            F.extract(F.lit("SECOND"), c), F.lit("UTC"),
        )
    )


def hour_ntz(c: Column) -> Column:
    """A wall-clock time truncated to the hour, still ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def month_start(c: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def utc_hour(c: Column) -> Column:
    """An instant truncated to its UTC hour, as a ``timestamp``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def trip_end(pickup: Column, dropoff: Column) -> Column:
    """When the trip ended: the drop-off, or the pick-up when the drop-off is
    missing or earlier than the pick-up."""
    return F.when(dropoff.isNull() | (dropoff < pickup), pickup).otherwise(dropoff)


def landing_lag_seconds(ingested: Column, pickup: Column, dropoff: Column) -> Column:
    """Seconds, with their fraction, from the end of the trip to when its row landed."""
    return (F.unix_micros(ingested) - ntz_epoch_micros(trip_end(pickup, dropoff))) / 1_000_000


def month_label(c: Column, instant: bool) -> Column:
    """``yyyy-MM`` of a time: the wall-clock month of a ``timestamp_ntz``, or
    the UTC month of an instant, so a partition key never depends on the
    session time zone."""
    if instant:
        return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")), "yyyy-MM")
    return F.date_format(c, "yyyy-MM")
