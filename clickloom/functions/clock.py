"""Helpers for UTC ``timestamp_ntz`` columns that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, hour, lit, make_dt_interval


def hour_start(moment: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(moment))


def as_instant(moment: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware type that watermarks require."""
    return concat(moment.cast("string"), lit("Z")).cast("timestamp")
