"""Completeness checks for days and weeks with missing or inconsistent feed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.accounts import REVENUE_ACCOUNTS, in_account_ranges
from tillbook.functions.money import to_money, tallies, sum_or_zero, totals
from tillbook.model import LOCATION_DAY_KEY, StarModel
from tillbook.operators.calendar import find_calendar_gaps
from tillbook.operators.joins import union_all
from tillbook.operators.trends import find_sales_gaps
from tillbook.schemas import REPORT_DATES
from tillbook.sources.tables import read_table


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate dates in the manually maintained date table."""
    return find_calendar_gaps(read_table(spark, data_dir, REPORT_DATES))


def incomplete_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location-days where prime cost is unreliable because sales, COGS or labor is missing."""
    model = StarModel.open(spark, data_dir)
    labels = {"net_sales": "sales", "cogs": "cogs", "labor": "labor"}
    daily = model.totals(model.dated_postings, LOCATION_DAY_KEY, *totals(*labels))
    missing = F.concat_ws(
        ",", *(F.when(F.isnull(name), label) for name, label in labels.items())
    )
    return daily.withColumn("missing", missing).filter("missing != ''")


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's date ranges without sales. Costs during a gap suggest a feed outage."""
    model = StarModel.open(spark, data_dir)
    daily = model.totals(
        model.dated_postings, LOCATION_DAY_KEY, *tallies("transactions")
    )
    return find_sales_gaps(daily)


def pos_vs_ledger_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location-weeks where ledger revenue differs from point-of-sale net sales."""
    model = StarModel.open(spark, data_dir)
    revenue = model.ledger.filter(in_account_ranges(REVENUE_ACCOUNTS))
    weekly = (
        union_all([model.sales, revenue])
        .filter("code IS NOT NULL AND business_date IS NOT NULL")
        .groupBy(F.col("code").alias("location_code"), "week_start_date")
        .agg(
            sum_or_zero("net_sales").alias("pos_net_sales"),
            sum_or_zero("amount").alias("ledger_revenue"),
        )
    )
    difference = to_money("pos_net_sales - ledger_revenue")
    return weekly.withColumn("difference", difference).filter("difference != 0")
