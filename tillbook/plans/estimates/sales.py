"""Location-level models: sales imputation, labor regression, forecasting and segmentation."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import array_literal, date_literal
from tillbook.functions.money import zero_if_null, ratio, tallies, tally, totals
from tillbook.model import LOCATION_DAY_KEY, LOCATION_WEEK_KEY, StarModel
from tillbook.operators.calendar import date_span
from tillbook.operators.clustering import k_means
from tillbook.operators.factor_fit import estimate_unobserved
from tillbook.operators.forecasting import forecast_weeks
from tillbook.operators.ordering import with_row_number
from tillbook.scratch import checkpoint
from tillbook.sources.warehouse import Warehouse

_TEST_WEEKS = 4
_WEEKDAY_SHARES = [f"share_{weekday}" for weekday in range(7)]


def estimate_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sales for days with costs but no transactions, using location and date factors."""
    model = StarModel.open(spark, data_dir)
    daily = model.totals(
        model.dated_postings,
        LOCATION_DAY_KEY,
        *tallies("transactions"),
        *totals("net_sales"),
    )
    eligible_days = daily.filter("net_sales > 0 OR transactions = 0").drop(
        "transactions"
    )
    return estimate_unobserved(checkpoint(eligible_days))


def labor_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's fixed weekly labor and labor per sales dollar by least squares."""
    model = StarModel.open(spark, data_dir)
    weekly = model.totals(
        model.postings, LOCATION_WEEK_KEY, *totals("net_sales", "labor")
    ).dropna()
    regressions = weekly.groupBy("location_key").agg(
        F.count("*").cast("int").alias("weeks"),
        F.regr_intercept("labor", "net_sales").alias("fixed_labor"),
        F.regr_slope("labor", "net_sales").alias("labor_per_dollar"),
        F.when(F.min("labor") < F.max("labor"), F.regr_r2("labor", "net_sales")).alias(
            "r_squared"
        ),
        (F.min("net_sales") < F.max("net_sales")).alias("sales_vary"),
    )
    return regressions.filter("weeks >= 3 AND sales_vary").drop("sales_vary")


def forecast_weekly_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest the forecast on the last four complete weeks against a four-week average baseline.

    Only locations with positive sales in each of the four weeks before the test are included. The
    total absolute error of each method is written to `forecast_errors`.
    """
    model = StarModel.open(spark, data_dir)
    sales = model.sales.withColumn("last_sale", F.col("business_date"))
    aggs = [*totals("net_sales"), F.max("last_sale").alias("last_sale")]
    weekly = checkpoint(model.totals(sales, LOCATION_WEEK_KEY, *aggs))
    first_week = _first_test_week(date_span(weekly, "last_sale").last)
    test_start = date_literal(first_week)

    baselines = (
        weekly.filter(
            F.datediff(test_start, "week_start_date").between(1, 7 * _TEST_WEEKS)
        )
        .filter("net_sales > 0")
        .groupBy("location_key")
        .agg(
            ratio(F.sum("net_sales"), F.count("*")).alias("baseline"),
            F.count("*").alias("weeks"),
        )
        .filter(F.col("weeks") == _TEST_WEEKS)
    )
    backtest = (
        baselines.join(forecast_weeks(weekly, first_week, _TEST_WEEKS), "location_key")
        .join(weekly, LOCATION_WEEK_KEY, "left")
        .select(
            *LOCATION_WEEK_KEY,
            zero_if_null("net_sales").alias("actual_sales"),
            "baseline",
            "forecast",
        )
    )
    warehouse = Warehouse(spark, target)
    backtest = warehouse["weekly_forecasts"].replace(backtest)
    warehouse["forecast_errors"].replace(
        backtest.selectExpr(
            "count(*) AS location_weeks",
            "sum(abs(forecast - actual_sales)) AS forecast_error",
            "sum(abs(baseline - actual_sales)) AS baseline_error",
        )
    )
    return backtest


def _first_test_week(last_sale: datetime.date | None) -> datetime.date | None:
    if last_sale is None:
        return None
    last_sunday = last_sale - datetime.timedelta(last_sale.isoweekday() % 7)
    return last_sunday - datetime.timedelta(7 * _TEST_WEEKS - 1)


def location_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster locations into peer groups by their day-of-week transaction distribution.

    K-means is initialized with weekend-share quantiles. Segments are numbered by their lowest key.
    """
    profiles = with_row_number(
        _build_weekday_profiles(StarModel.open(spark, data_dir)),
        ["weekend_share", "location_key"],
    )
    num_rows, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct(*_WEEKDAY_SHARES)
    ).first()
    cluster = k_means(
        profiles, _WEEKDAY_SHARES, _assign_ntile(num_rows, min(segments, num_distinct))
    )

    clustered = profiles.withColumn("cluster", cluster)
    min_key_by_cluster = dict(
        clustered.groupBy("cluster").min("location_key").collect()
    )
    sorted_clusters = array_literal(
        sorted(min_key_by_cluster, key=min_key_by_cluster.get), "int"
    )
    segment = (
        F.array_position(sorted_clusters, F.col("cluster")).cast("int").alias("segment")
    )
    return clustered.select("location_key", "transactions", "weekend_share", segment)


def _build_weekday_profiles(model: StarModel) -> DataFrame:
    sales = model.sales.filter("business_date IS NOT NULL")
    weekday_counts = model.totals(
        sales, ["location_key", "weekday"], *tallies("transactions")
    )

    def share_if(condition: str) -> Column:
        return ratio(tally(f"if({condition}, transactions, 0)"), tally("transactions"))

    return weekday_counts.groupBy("location_key").agg(
        *tallies("transactions"),
        share_if("weekday >= 5").alias("weekend_share"),
        *(
            share_if(f"weekday = {day}").alias(name)
            for day, name in enumerate(_WEEKDAY_SHARES)
        ),
    )


def _assign_ntile(num_rows: int, num_buckets: int) -> Column:
    """Assign each `row_no` to a zero-based bucket of near-equal size, larger buckets first."""
    if not num_buckets:
        return F.lit(0)
    size, remainder = divmod(num_rows, num_buckets)
    return F.expr(
        f"greatest((row_no - 1) div {size + 1}, (row_no - 1 - {remainder}) div {size})"
    )
