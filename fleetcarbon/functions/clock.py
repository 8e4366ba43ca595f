"""Arithmetic on timezone-naive (wall-clock) timestamps.

Meters record timestamps without a time zone, so every day has 24 hours. `date_trunc` and `timestamp_diff`
convert them through the session time zone and give incorrect results around DST transitions.
These functions avoid that problem. They take the names of `timestamp_ntz` columns.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def start_of_day(day: date) -> Column:
    """Return midnight on a date as a timestamp literal that supports Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to Unix epoch seconds, floored to a whole second."""
    # unix_timestamp is cheaper, but it truncates towards zero, which rounds up before 1970.
    return F.expr(
        f"IF(`{timestamp_col}` >= {_EPOCH}, unix_timestamp(`{timestamp_col}`),"
        f" CAST(floor(CAST(`{timestamp_col}` - {_EPOCH} AS DECIMAL(20, 6))) AS BIGINT))"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a `timestamp_ntz`."""
    return F.expr(_EPOCH) + seconds * F.expr("INTERVAL '1' SECOND")


def seconds_between(start_col: str = "pickup", end_col: str = "dropoff") -> Column:
    """Return the signed duration in seconds, after flooring both timestamps to whole seconds."""
    return to_epoch_seconds(end_col) - to_epoch_seconds(start_col)


def is_one_of_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Check whether a date or timestamp column falls on any of the given dates.

    Builds a single SQL expression, since `isin` would make one Py4J call per date.
    """
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(set(dates)))
    return (
        F.expr(f"CAST(`{col_name}` AS DATE) IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )
