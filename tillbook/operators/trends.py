"""Window functions over each location's daily or weekly time series.

The input is already aggregated to one row per location and period, so window partitions are
bounded by the number of calendar days, regardless of transaction volume.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import TRAILING_DAYS, explode_date_range, week_start
from tillbook.functions.expressions import date_literal
from tillbook.functions.money import ratio


def rolling_trend(
    daily: DataFrame, by: Sequence[str], end_date: datetime.date | None
) -> DataFrame:
    """Compute the rolling four-week average and `weeks` for each `calendar_date` where defined.

    `daily` has non-null `net_sales` per group and `business_date`. Missing dates are zero-filled
    while a sale day remains in the trailing period, so each period total is the difference of two
    running totals 28 rows apart. A week counts while any of its sale days is in the period.
    """
    sales_window = Window.partitionBy(*by).orderBy("business_date")
    week = week_start("business_date")
    next_sale_date = F.lead("business_date").over(sales_window)
    sale_days = daily.withColumns(
        {
            "opens_week": ~week.eqNullSafe(
                week_start(F.lag("business_date").over(sales_window))
            ),
            "closes_week": ~week.eqNullSafe(week_start(next_sale_date)),
            "until": F.least(
                F.date_sub(next_sale_date, 1),
                F.date_add("business_date", TRAILING_DAYS - 1),
                date_literal(end_date),
            ),
        }
    )
    dense = sale_days.withColumn(
        "calendar_date", explode_date_range("business_date", "until")
    )

    calendar_window = Window.partitionBy(*by).orderBy("calendar_date")

    def running_sum(value: str) -> Column:
        sale_day_value = F.expr(f"if(calendar_date = business_date, {value}, 0)")
        return F.sum(sale_day_value).over(
            calendar_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def lag_period(name: str) -> Column:
        return F.lag(name, TRAILING_DAYS, 0).over(calendar_window)

    running_totals = dense.select(
        *by,
        "calendar_date",
        running_sum("net_sales").alias("sales"),
        running_sum("int(opens_week)").alias("opened"),
        running_sum("int(closes_week)").alias("closed"),
    )
    period_totals = running_totals.select(
        *by,
        "calendar_date",
        (F.col("opened") - lag_period("closed")).cast("int").alias("weeks"),
        (F.col("sales") - lag_period("sales")).alias("period_sales"),
    )
    average = ratio("period_sales", "weeks").alias("rolling_4_week_avg")
    return period_totals.select(*by, "calendar_date", "weeks", average)


def lag_weeks(value: str, weeks: int, by: Sequence[str] = ("location_key",)) -> Column:
    """Return the value exactly `weeks` weeks before `week_start_date`, or null if it is missing."""
    window = Window.partitionBy(*by).orderBy(F.unix_date("week_start_date"))
    return F.max(value).over(window.rangeBetween(-7 * weeks, -7 * weeks))


def lag_month(value: Column | str, by: Sequence[str] = ("location_key",)) -> Column:
    """Return the value for the month before `month_start`, or null if it is missing."""
    window = Window.partitionBy(*by).orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    return F.max(value).over(window.rangeBetween(-1, -1))


def consecutive_week_group() -> Column:
    """Return a gaps-and-islands group id for each run of consecutive weeks within a location."""
    row_number = F.row_number().over(
        Window.partitionBy("location_key").orderBy("week_start_date")
    )
    return F.unix_date("week_start_date") - 7 * row_number


def find_sales_gaps(daily: DataFrame) -> DataFrame:
    """Find the gaps between sale days, counting each gap's days with costs in `cost_days`.

    `daily` has one row per `location_key` and `business_date` with any sale or cost, with the
    number of sales in `transactions`.
    """
    window = Window.partitionBy("location_key").orderBy("business_date")
    sale_days = daily.withColumn("position", F.row_number().over(window)).filter(
        "transactions > 0"
    )
    previous_sale_date = F.lag("business_date").over(window)
    return sale_days.select(
        "location_key",
        F.date_add(previous_sale_date, 1).alias("gap_start"),
        F.date_sub("business_date", 1).alias("gap_end"),
        (F.datediff("business_date", previous_sale_date) - 1).alias("gap_days"),
        (F.col("position") - F.lag("position").over(window) - 1).alias("cost_days"),
    ).filter("gap_days > 0")
