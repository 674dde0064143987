"""UTC date arithmetic that does not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: ColumnLike) -> Column:
    """Return the timestamp for midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def processing_time(clock: datetime | None = None) -> Column:
    """Return a constant timestamp for all rows: `clock` if given, else the query start time."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        raise ValueError("The clock needs a time zone")
    return F.lit(clock)
