"""Calendar periods used to group trips in reports, and their display labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English abbreviations of the weekdays and months, in calendar order.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def hour_of(time: Column | str) -> Column:
    """Extract the hour of the day, 0 to 23."""
    return F.hour(time).cast("bigint")


def weekday_of(time: Column | str) -> Column:
    """Extract the day of the week, 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(time) - 1).cast("bigint")


def iso_week_of(time: Column | str) -> Column:
    """Extract the ISO week, 1 to 53. The last days of December can fall in week 1."""
    return F.weekofyear(time).cast("bigint")


def zero_based_week_of(time: Column | str) -> Column:
    """Extract the ISO week minus one, 0 to 52."""
    return iso_week_of(time) - 1


def month_of(time: Column | str) -> Column:
    """Extract the month of the year, 1 to 12."""
    return F.month(time).cast("bigint")


def year_of(time: Column | str) -> Column:
    """Extract the calendar year."""
    return F.year(time).cast("bigint")


def _lookup_period_name(names: Sequence[str], period: Column, first: int) -> Column:
    in_range = period.between(first, first + len(names) - 1)
    return F.when(in_range, F.lit(list(names))[period - first]).otherwise(
        period.cast("string")
    )


def label_hour(hour: Column) -> Column:
    """Format an hour as 1 to 24, where 1 is the hour starting at midnight."""
    return (F.pmod(hour, F.lit(24)) + 1).cast("string")


def label_weekday(weekday: Column) -> Column:
    """Format a weekday as `Sun` to `Sat`. Out-of-range values are cast to string."""
    return _lookup_period_name(WEEKDAY_NAMES, weekday, first=0)


def label_week(week: Column) -> Column:
    """Format the stored week number as a string."""
    return week.cast("string")


def label_month(month: Column) -> Column:
    """Format a month as `Jan` to `Dec`. Out-of-range values are cast to string."""
    return _lookup_period_name(MONTH_NAMES, month, first=1)


@dataclass(frozen=True)
class Grain:
    """A reporting time grain, with its period column in the enriched trips and its label formatter."""

    name: str
    column: str
    label: Callable[[Column], Column]


HOUR = Grain("hour", "hour_of_day", label_hour)
WEEKDAY = Grain("weekday", "day_of_week", label_weekday)
WEEK = Grain("week", "week_of_year", label_week)
MONTH = Grain("month", "month_of_year", label_month)
GRAINS = (HOUR, WEEKDAY, WEEK, MONTH)


def label_period(grain_name: Column, period: Column) -> Column:
    """Format a period using the grain named in the `grain_name` column."""
    return F.coalesce(
        *[F.when(grain_name == grain.name, grain.label(period)) for grain in GRAINS]
    )
