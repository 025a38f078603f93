"""Impact of late-arriving and duplicate records on reported metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    prime_cost,
    ratio,
    tallies,
    tally,
    sum_or_zero,
    totals,
)
from tillbook.model import LOCATION_WEEK_KEY, StarModel
from tillbook.operators.calendar import attach_calendar
from tillbook.operators.conform import split_costs
from tillbook.operators.joins import union_all
from tillbook.operators.versions import get_latest_versions
from tillbook.plans.reports.pnl import build_weekly_report


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late rows restated each location-week after it was reported the following Monday."""
    model = StarModel.open(spark, data_dir)
    postings = model.dated_postings.withColumns(
        {
            "is_late": F.datediff("export_date", "week_start_date") > 7,
            "final_cost": prime_cost(),
        }
    ).selectExpr(
        "*",
        "int(is_late) AS late_rows",
        "export_date AS last_export_date",
        "if(is_late, NULL, net_sales) AS first_net_sales",
        "net_sales AS final_net_sales",
        "if(is_late, NULL, final_cost) AS first_cost",
    )
    weekly = model.totals(
        postings,
        LOCATION_WEEK_KEY,
        *tallies("late_rows"),
        F.max("last_export_date").alias("last_export_date"),
        *totals("first_net_sales", "final_net_sales", "first_cost", "final_cost"),
    )
    return weekly.filter("late_rows > 0")


def repeated_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent and corrected transactions inflate each feed's monthly sales.

    The surplus is the total of all rows with an id minus the latest version of each id, which
    avoids ranking the rows within each id.
    """
    sales = StarModel.open(spark, data_dir).sales
    latest = get_latest_versions(
        sales.filter("source_id IS NOT NULL"),
        ["source_id", "feed"],
        ["export_date", "net_sales", "business_date"],
    )
    contributions = [
        sales.selectExpr(
            "feed",
            "business_date",
            "transactions",
            "net_sales",
            "int(source_id IS NOT NULL) AS surplus_rows",
            "if(source_id IS NULL, NULL, net_sales) AS surplus_net",
        ),
        latest.selectExpr(
            "feed", "business_date", "-1 surplus_rows", "-net_sales surplus_net"
        ),
    ]
    return (
        union_all(contributions)
        .groupBy("feed", month_start("business_date").alias("month_start"))
        .agg(
            tally("transactions").alias("row_count"),
            sum_or_zero("net_sales").alias("net_sales"),
            *tallies("surplus_rows"),
            sum_or_zero("surplus_net").alias("surplus_net"),
        )
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's cumulative share of rows by lag in days, to show when a week can close."""
    lag_counts = (
        StarModel.open(spark, data_dir)
        .feed_rows.filter("business_date IS NOT NULL")
        .groupBy("feed", F.datediff("export_date", "business_date").alias("lag_days"))
        .agg(F.count("*").alias("row_count"))
    )
    row_total = F.sum("row_count")
    window = Window.partitionBy("feed")
    arrived_share = ratio(
        row_total.over(window.orderBy("lag_days")), row_total.over(window)
    )
    return lag_counts.withColumn("arrived_share", arrived_share)


def deduplicated_weekly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly P&L report using only the latest version of each source id."""
    model = StarModel.open(spark, data_dir)
    sales = _deduplicate_by_source_id(model.sales, "net_sales", "business_date", "code")
    entries = _deduplicate_by_source_id(
        model.ledger, "amount", "business_date", "account_code", "code"
    )
    postings = union_all([sales, split_costs(entries)])
    return build_weekly_report(model, attach_calendar(postings, "business_date"))


def _deduplicate_by_source_id(df: DataFrame, *tiebreakers: str) -> DataFrame:
    order_by = ["export_date", *tiebreakers]
    latest = get_latest_versions(
        df.filter("source_id IS NOT NULL"), ["source_id", "feed"], order_by
    )
    return latest.unionByName(df.filter("source_id IS NULL").select(*latest.columns))
