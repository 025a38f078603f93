"""Sales and prime cost trends, and location rankings."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    exact_ratio_sort_keys,
    zero_if_null,
    prime_cost,
    ratio,
    totals,
)
from tillbook.model import AMOUNT_COLUMNS, LOCATION_WEEK_KEY, StarModel
from tillbook.operators.joins import lookup_join
from tillbook.operators.trends import lag_month, consecutive_week_group, lag_weeks
from tillbook.plans.reports.pnl import build_weekly_report
from tillbook.scratch import checkpoint

_BRAND_WEEK_KEY = ["brand", "week_start_date"]


def weekly_sales_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's weekly sales, week-over-week change and share of brand sales."""
    weekly = checkpoint(_aggregate_weekly_sales(StarModel.open(spark, data_dir)))
    # Use an aggregate instead of a window to avoid skew when one brand has most of the locations.
    brand_totals = weekly.groupBy(*_BRAND_WEEK_KEY).agg(
        F.sum("net_sales").alias("brand_sales")
    )
    return (
        lookup_join(weekly, brand_totals, _BRAND_WEEK_KEY, null_safe=True)
        .withColumn("prior_week_sales", lag_weeks("net_sales", 1))
        .withColumn(
            "change_pct", ratio("net_sales - prior_week_sales", "prior_week_sales")
        )
        .withColumn("brand_share", ratio("net_sales", "brand_sales"))
        .drop("brand_sales")
    )


def same_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly brand growth versus 52 weeks earlier, for locations with sales in both weeks."""
    return (
        _aggregate_weekly_sales(StarModel.open(spark, data_dir))
        .withColumn("prior_year_sales", lag_weeks("net_sales", 52))
        .filter("prior_year_sales IS NOT NULL")
        .groupBy(*_BRAND_WEEK_KEY)
        .agg(F.count("*").alias("locations"), *totals("net_sales", "prior_year_sales"))
        .withColumn(
            "growth_pct", ratio("net_sales - prior_year_sales", "prior_year_sales")
        )
    )


def prime_cost_ranking(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the locations with the highest prime cost ratio for each brand and week."""
    model = StarModel.open(spark, data_dir)
    weekly = build_weekly_report(model, model.postings).withColumn("cost", prime_cost())
    sort_keys = [key.desc() for key in exact_ratio_sort_keys("cost", "net_sales")]
    rank_window = Window.partitionBy(*_BRAND_WEEK_KEY).orderBy(
        *sort_keys, "location_key"
    )
    # Spark also applies the rank limit before the shuffle, so even a large brand shuffles few rows.
    return (
        weekly.filter(
            "week_start_date IS NOT NULL AND net_sales > 0 AND cost IS NOT NULL"
        )
        .withColumn("cost_rank", F.row_number().over(rank_window))
        .filter(F.col("cost_rank") <= top)
        .select(
            *_BRAND_WEEK_KEY, "cost_rank", "location_key", "net_sales", "prime_cost_pct"
        )
    )


def prime_cost_streaks(
    spark: SparkSession,
    data_dir: str,
    ceiling: Decimal = Decimal("0.64"),
    min_weeks: int = 3,
) -> DataFrame:
    """Find runs of consecutive weeks in which a location's prime cost ratio exceeded `ceiling`."""
    model = StarModel.open(spark, data_dir)
    high_cost_weeks = (
        model.totals(model.postings, LOCATION_WEEK_KEY, *totals(*AMOUNT_COLUMNS))
        .withColumn("prime_cost", prime_cost())
        .filter("week_start_date IS NOT NULL AND net_sales > 0")
        .filter(F.col("prime_cost") > F.col("net_sales") * ceiling)
    )
    streaks = (
        high_cost_weeks.withColumn("run", consecutive_week_group())
        .groupBy("location_key", "run")
        .agg(
            F.min("week_start_date").alias("first_week"),
            F.max("week_start_date").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            *totals("net_sales", "prime_cost"),
        )
    )
    qualifying_streaks = streaks.filter(F.col("weeks") >= min_weeks).drop("run")
    return qualifying_streaks.withColumn(
        "prime_cost_pct", ratio("prime_cost", "net_sales")
    )


def prime_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's month-over-month prime cost ratio change into rate and mix effects.

    `rate_effect` comes from cost ratio changes at stores with sales in both months. `mix_effect` is
    the residual: sales shifting between high- and low-cost stores, openings and closures.
    """
    model = StarModel.open(spark, data_dir)
    grain = ["brand", "location_key", "month_start"]
    prior_ratio = lag_month(F.when(F.col("net_sales") > 0, ratio("cost", "net_sales")))
    overspend = F.when(
        F.col("net_sales") > 0, F.col("cost") - F.col("net_sales") * prior_ratio
    )
    brand_ratios = (
        model.totals(model.dated_postings, grain, *totals(*AMOUNT_COLUMNS))
        .withColumn("cost", zero_if_null(prime_cost()))
        .withColumn("overspend", zero_if_null(overspend))
        .groupBy("brand", "month_start")
        .agg(
            ratio("sum(cost)", "sum(net_sales)").alias("prime_cost_pct"),
            ratio("sum(overspend)", "sum(net_sales)").alias("rate_effect"),
        )
    )
    return (
        brand_ratios.withColumn("prior_pct", lag_month("prime_cost_pct", ["brand"]))
        .withColumn("mix_effect", F.expr("prime_cost_pct - prior_pct - rate_effect"))
        .filter("mix_effect IS NOT NULL")
        .select(
            "brand",
            "month_start",
            "prior_pct",
            "rate_effect",
            "mix_effect",
            "prime_cost_pct",
        )
    )


def _aggregate_weekly_sales(model: StarModel) -> DataFrame:
    return model.totals(
        model.dated_sales, [*LOCATION_WEEK_KEY, "brand"], *totals("net_sales")
    )
