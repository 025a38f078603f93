"""The daily calendar, with weeks starting on Monday and an optional 4-4-5 fiscal year."""

import datetime
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range, month_start, week_start
from tillbook.functions.expressions import date_literal
from tillbook.functions.money import zero_if_null

_WEEKS_PER_PERIOD = (4, 4, 5) * 4
_PERIOD_OF_WEEK = [
    period
    for period, weeks in enumerate(_WEEKS_PER_PERIOD, start=1)
    for _ in range(weeks)
]
_QUARTER_OF_WEEK = [(period + 2) // 3 for period in _PERIOD_OF_WEEK]


class DateSpan(NamedTuple):
    """An inclusive date range; both bounds are None if it is empty."""

    first: datetime.date | None
    last: datetime.date | None

    def contains(self, date_column: str) -> Column:
        """Return a date range predicate that can be pushed down to the scan."""
        return F.col(date_column).between(
            date_literal(self.first), date_literal(self.last)
        )

    def contains_facts(self) -> Column:
        """Return a `business_date` predicate that also prunes a fact table's monthly partitions."""
        month_span = DateSpan(*(day and day.replace(day=1) for day in self))
        return self.contains("business_date") & month_span.contains("month_start")


def date_span(df: DataFrame, date_column: str) -> DateSpan:
    """Collect the earliest and latest dates, which can be used as literals to prune later scans."""
    return DateSpan(*df.agg(F.min(date_column), F.max(date_column)).first())


def build_calendar(spark: SparkSession, span: DateSpan) -> DataFrame:
    """Build one row per `calendar_date` in the span, with the columns from `attach_calendar`."""
    days = explode_date_range(date_literal(span.first), date_literal(span.last)).alias(
        "calendar_date"
    )
    return attach_calendar(
        spark.range(1, numPartitions=1).select(days), "calendar_date"
    )


def attach_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Add `week_start_date`, `weekday` (0 for Monday) and `month_start`.

    These are derived from the date, so no join is needed and rows with null dates are preserved.
    """
    return df.withColumns(
        {
            "week_start_date": week_start(date_column),
            "weekday": F.weekday(date_column),
            "month_start": month_start(date_column),
        }
    )


def attach_fiscal_calendar(
    df: DataFrame, date_column: str, years: DataFrame
) -> DataFrame:
    """Add the 4-4-5 `fiscal_year`, `fiscal_quarter`, `fiscal_period` and `fiscal_week`.

    `years` has one `year_start` and `fiscal_year` per year and is small enough to inline in SQL. A
    date belongs to the latest year starting on or before it; weeks past 52 fall in period 12.
    """
    years = _collect_years_descending(years)
    return df.selectExpr(
        "*",
        f"{_fiscal_year_case_sql(date_column, years, lambda _, fiscal_year: fiscal_year)} AS fiscal_year",
        f"cast({_days_into_year_sql(date_column, years)} div 7 + 1 AS int) AS fiscal_week",
    ).selectExpr(
        *df.columns,
        "fiscal_year",
        f"{_fiscal_week_lookup_sql(_QUARTER_OF_WEEK)} AS fiscal_quarter",
        f"{_fiscal_week_lookup_sql(_PERIOD_OF_WEEK)} AS fiscal_period",
        "fiscal_week",
    )


def fiscal_period_start(date_column: str, years: DataFrame) -> Column:
    """Return the first day of the date's fiscal period, as defined by `attach_fiscal_calendar`."""
    days_into_year = _days_into_year_sql(date_column, _collect_years_descending(years))
    offsets_by_week = [7 * _PERIOD_OF_WEEK.index(period) for period in _PERIOD_OF_WEEK]
    period_offset = _fiscal_week_lookup_sql(
        offsets_by_week, f"int({days_into_year} div 7 + 1)"
    )
    return F.expr(f"date_sub({date_column}, {days_into_year} - {period_offset})")


def _collect_years_descending(years: DataFrame) -> list[Row]:
    return sorted(years.select("year_start", "fiscal_year").collect(), reverse=True)


def _fiscal_year_case_sql(
    date_column: str, years: list[Row], value_fn: Callable
) -> str:
    cases = " ".join(
        f"WHEN {date_column} >= DATE '{start}' THEN {value_fn(start, fiscal_year)}"
        for start, fiscal_year in years
    )
    return f"CASE {cases} END" if cases else "cast(NULL AS int)"


def _days_into_year_sql(date_column: str, years: list[Row]) -> str:
    return _fiscal_year_case_sql(
        date_column, years, lambda start, _: f"datediff({date_column}, DATE '{start}')"
    )


def _fiscal_week_lookup_sql(values: list[int], week_sql: str = "fiscal_week") -> str:
    return f"get(array{tuple(values)}, if({week_sql} > 52, 52, {week_sql}) - 1)"


def find_calendar_gaps(dates: DataFrame) -> DataFrame:
    """Return missing or duplicate dates within the `calendar_date` range, with their `row_count`."""
    counts = dates.groupBy("calendar_date").agg(F.count("*").alias("row_count"))
    span = dates.selectExpr("min(calendar_date) AS first", "max(calendar_date) AS last")
    return (
        span.select(explode_date_range("first", "last").alias("calendar_date"))
        .join(counts, "calendar_date", "left")
        .withColumn("row_count", zero_if_null("row_count"))
        .filter("row_count != 1")
    )
