"""Profit-and-loss reports: net sales, COGS, labor and prime cost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.errors import IntegrityError
from tillbook.functions.money import to_money, prime_cost_ratio, total, totals
from tillbook.measures.evaluation import Slicers, evaluate
from tillbook.model import AMOUNT_COLUMNS, LOCATION_WEEK_KEY, StarModel
from tillbook.operators.calendar import attach_fiscal_calendar
from tillbook.operators.conform import SOURCE_CODE_KEY, count_matches
from tillbook.operators.joins import union_all
from tillbook.operators.ordering import with_row_number
from tillbook.published import open_for_measures
from tillbook.schemas import FISCAL_YEARS
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import csv_table
from tillbook.sources.warehouse import Warehouse

SCORECARD_MEASURES = (
    *AMOUNT_COLUMNS,
    "prime_cost_pct",
    "current_week_sales",
    "rolling_4_week_avg",
)
FISCAL_REPORT_KEY = ["location_key", "fiscal_year", "fiscal_period"]

_WEEKLY_REPORT_KEY = ["brand", "location_key", "location_name", "week_start_date"]


def with_prime_cost(totals_df: DataFrame) -> DataFrame:
    """Add `prime_cost_pct` to aggregated sales and costs."""
    return totals_df.withColumn("prime_cost_pct", prime_cost_ratio())


def build_weekly_report(model: StarModel, postings: DataFrame) -> DataFrame:
    """Build the P&L for each location and week with postings. Undated rows get a null week."""
    return with_prime_cost(
        model.totals(postings, _WEEKLY_REPORT_KEY, *totals(*AMOUNT_COLUMNS))
    )


def weekly_pnl(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    reread_feeds: bool = False,
) -> DataFrame:
    """Write net sales, COGS, labor and prime cost by brand, location and week.

    The report is only published if it reconciles with the totals of both fact tables, computed as
    each store code's amounts times its number of matching locations. The report and the check
    share one scan of the feeds, unless `reread_feeds` requests a fully independent check.
    """
    model = StarModel.open(spark, data_dir)
    aggs = totals(*AMOUNT_COLUMNS)
    code_totals = checkpoint(
        model.postings.groupBy(*SOURCE_CODE_KEY, "week_start_date").agg(*aggs)
    )
    report = (
        code_totals.join(model.codes, SOURCE_CODE_KEY)
        .groupBy(*_WEEKLY_REPORT_KEY)
        .agg(*aggs)
    )
    facts = (
        model.postings.groupBy(*SOURCE_CODE_KEY).agg(*aggs)
        if reread_feeds
        else code_totals
    )
    fact_totals = facts.join(count_matches(model.codes), SOURCE_CODE_KEY).agg(
        *(total(f"{name} * matches").alias(name) for name in AMOUNT_COLUMNS)
    )

    def validate_totals(written_df: DataFrame) -> None:
        expected, actual = run_concurrently(
            spark, fact_totals.first, written_df.agg(*aggs).first
        )
        if actual != expected:
            raise IntegrityError(
                f"the report totals {actual} differ from the facts' {expected}"
            )

    return Warehouse(spark, target)["weekly_pnl"].replace(
        with_prime_cost(report), audit=validate_totals
    )


def ordered_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write net sales and COGS by brand, location and week as globally sorted CSV files.

    Reading the files in name order returns the rows in `row_no` order.
    """
    model = StarModel.open(spark, data_dir)
    sort_columns = ["brand", *LOCATION_WEEK_KEY]
    report = build_weekly_report(model, model.postings).select(
        *sort_columns, "net_sales", "cogs"
    )
    numbered_df = with_row_number(report, sort_columns)
    csv_table(Warehouse(spark, target), "ordered_report").replace(numbered_df)
    return numbered_df


def prime_cost_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute COGS plus labor as a share of point-of-sale net sales, per brand and month."""
    model = StarModel.open(spark, data_dir)
    monthly_df = model.totals(
        model.postings, ["brand", "month_start"], *totals(*AMOUNT_COLUMNS)
    )
    return with_prime_cost(monthly_df)


def pnl_drilldown(
    spark: SparkSession,
    data_dir: str,
    levels: tuple[str, ...] = ("brand", "location_key"),
) -> DataFrame:
    """Roll up the P&L to each level and a grand total, computing the prime cost ratio per level."""
    model = StarModel.open(spark, data_dir)
    aggs = totals(*AMOUNT_COLUMNS)
    level_labels = F.lit(
        [*(name.removesuffix("_key") for name in reversed(levels)), "total"]
    )
    level = level_labels[F.bit_count(F.grouping_id())].alias("level")
    rollup_df = (
        model.totals(model.postings, levels, *aggs).rollup(*levels).agg(level, *aggs)
    )
    # A rollup of an empty DataFrame has no grand total row, but the report always includes one.
    with_total_df = union_all([rollup_df, spark.sql("SELECT 'total' AS level")])
    return with_prime_cost(with_total_df.groupBy("level", *levels).agg(*aggs))


def build_fiscal_report(model: StarModel) -> DataFrame:
    """Build the P&L for each location and fiscal period with sales or costs."""
    postings = attach_fiscal_calendar(
        model.postings, "business_date", model.source(FISCAL_YEARS)
    )
    fiscal_df = postings.filter("fiscal_year IS NOT NULL")
    return with_prime_cost(
        model.totals(fiscal_df, FISCAL_REPORT_KEY, *totals(*AMOUNT_COLUMNS))
    )


def fiscal_period_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the period-close P&L per location and 4-4-5 period, with year-to-date sales."""
    ytd_window = Window.partitionBy("location_key", "fiscal_year").orderBy(
        "fiscal_period"
    )
    ytd_sales = to_money(F.sum("net_sales").over(ytd_window))
    return build_fiscal_report(StarModel.open(spark, data_dir)).withColumn(
        "ytd_net_sales", ytd_sales
    )


def evaluate_measures(
    spark: SparkSession,
    data_dir: str,
    measures: tuple[str, ...] = SCORECARD_MEASURES,
    by: tuple[str, ...] = ("brand", "region"),
    locations: str | None = None,
    dates: str | None = None,
    fiscal: bool = False,
    published: bool = False,
) -> DataFrame:
    """Build a scorecard with one column per measure, grouped by brand and region by default.

    `locations` and `dates` are optional SQL predicates on the two dimensions. `fiscal` adds the
    fiscal year, quarter, period and week to the calendar. The published model in `data_dir` is
    read instead of the feeds if the directory has no feeds, or if `published` is set.
    """
    model = open_for_measures(spark, data_dir, published)
    calendar = None
    if fiscal:
        fiscal_years = model.source(FISCAL_YEARS)
        calendar = attach_fiscal_calendar(model.calendar, "calendar_date", fiscal_years)
    slicers = Slicers(locations, dates)
    return evaluate(model, measures, by, slicers, keep_empty=True, calendar=calendar)
