"""Date expressions. Business dates are local to the store, so none depend on a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_DAYS = 28


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month")


def trailing_start(end_date: Column | str, days: int = TRAILING_DAYS) -> Column:
    """Return the start of the trailing window of `days` days ending on `end_date`."""
    return F.date_sub(end_date, days - 1)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from `start` to `end`, inclusive.

    Produces no rows if the range is reversed or either bound is null.
    """
    return F.explode(F.when(F.datediff(end, start) >= 0, F.sequence(start, end)))


def explode_trailing_days(end_date: Column | str, days: int = TRAILING_DAYS) -> Column:
    """Generate one row per date in the trailing window ending on `end_date`."""
    return explode_date_range(trailing_start(end_date, days), end_date)
