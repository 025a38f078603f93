"""Individual measures and their underlying fact rows and dates.

`locations` and `dates` are slicers: SQL predicates on the location dimension and on the calendar.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_trailing_days
from tillbook.functions.money import totals
from tillbook.measures import evaluation
from tillbook.measures.evaluation import Slicers, evaluate
from tillbook.model import AMOUNT_COLUMNS, LOCATION_DAY_KEY, StarModel
from tillbook.operators import trends

_BRAND_WEEK_KEY = ("brand", "week_start_date")
_FACT_COLUMNS = ("feed", "source_id", *LOCATION_DAY_KEY, *AMOUNT_COLUMNS)


def net_sales(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = _BRAND_WEEK_KEY
) -> DataFrame:
    """Compute point-of-sale net sales, grouped by brand and week by default."""
    return evaluate(StarModel.open(spark, data_dir), ["net_sales"], by)


def cogs(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = _BRAND_WEEK_KEY
) -> DataFrame:
    """Compute cost of goods sold net of credits, grouped by brand and week by default."""
    return evaluate(StarModel.open(spark, data_dir), ["cogs"], by)


def labor(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = _BRAND_WEEK_KEY
) -> DataFrame:
    """Compute labor cost net of credits, grouped by brand and week by default."""
    return evaluate(StarModel.open(spark, data_dir), ["labor"], by)


def slice_facts(
    spark: SparkSession,
    data_dir: str,
    locations: str = "brand = 'Brand B'",
    dates: str = "weekday >= 5",
) -> DataFrame:
    """Drill through to the fact rows that match both slicers (Brand B weekends by default)."""
    model = StarModel.open(spark, data_dir)
    slicers = Slicers(locations, dates)
    return evaluation.slice_facts(model, model.postings, slicers).select(*_FACT_COLUMNS)


def override_date_filter(
    spark: SparkSession,
    data_dir: str,
    locations: str = "brand = 'Brand B'",
    dates: str = "weekday >= 5",
) -> DataFrame:
    """Drill through to the entire current week: the latest week that overlaps the date slicer."""
    model = StarModel.open(spark, data_dir)
    slicers = evaluation.current_week_slicers(model, Slicers(locations, dates))
    return evaluation.slice_facts(model, model.postings, slicers).select(*_FACT_COLUMNS)


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dates in the rolling average window as of the end of each week."""
    calendar = StarModel.open(spark, data_dir).calendar
    anchors = calendar.groupBy("week_start_date").agg(
        F.max("calendar_date").alias("anchor_date")
    )
    days = anchors.select(
        "anchor_date", explode_trailing_days("anchor_date").alias("calendar_date")
    )
    return days.join(calendar, "calendar_date").select(*days.columns, "week_start_date")


def rolling_trend(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("brand",)
) -> DataFrame:
    """Compute the rolling four-week average for each day, by brand or other location columns."""
    model = StarModel.open(spark, data_dir)
    daily_df = model.totals(
        model.dated_sales, [*by, "business_date"], *totals("net_sales")
    )
    return trends.rolling_trend(daily_df, by, model.span.last)
