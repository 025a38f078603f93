"""Current-week sales, weekly averages and rolling trends, from the feeds or the published model."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import totals
from tillbook.measures.evaluation import Slicers, evaluate
from tillbook.operators.trends import rolling_trend
from tillbook.published import open_for_measures


def current_week_sales(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Compute net sales per location for the calendar's latest week, even if it is incomplete."""
    measures = ["current_week_start", "current_week_transactions", "current_week_sales"]
    model = open_for_measures(spark, data_dir, published)
    return evaluate(
        model, measures, ["location_key", "brand"], keep_empty=True
    ).withColumnsRenamed(
        {"current_week_transactions": "transactions", "current_week_sales": "net_sales"}
    )


def average_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly net sales per location, counting only weeks with sales."""
    measures = ["trading_weeks", "dated_sales", "avg_weekly_sales"]
    return (
        evaluate(
            open_for_measures(spark, data_dir), measures, ["location_key", "brand"]
        )
        .withColumnsRenamed({"trading_weeks": "weeks", "dated_sales": "net_sales"})
        .filter("weeks > 0")
    )


def rolling_4_week_avg(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Compute average weekly net sales per location over the calendar's last 28 days."""
    measures = ["anchor_date", "trailing_sales", "trailing_weeks", "rolling_4_week_avg"]
    model = open_for_measures(spark, data_dir, published)
    return evaluate(
        model, measures, ["location_key"], keep_empty=True
    ).withColumnsRenamed({"trailing_sales": "net_sales", "trailing_weeks": "weeks"})


def rolling_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling four-week average for each location and day."""
    model = open_for_measures(spark, data_dir)
    daily_df = model.totals(
        model.dated_sales, ["location_key", "business_date"], *totals("net_sales")
    )
    return rolling_trend(daily_df, ["location_key"], model.span.last)


def rolling_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales and their rolling four-week average per brand and region.

    Weeks without sales are included, so the series has no gaps.
    """
    return evaluate(
        open_for_measures(spark, data_dir),
        ["anchor_date", "net_sales", "rolling_4_week_avg"],
        ["brand", "region", "week_start_date"],
        Slicers(dates="calendar_date IS NOT NULL"),
        keep_empty=True,
    )
