"""Evaluate measures for all saved report views in a single run."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.measures import saved_filters
from tillbook.model import StarModel
from tillbook.schemas import REPORT_FILTERS


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales, COGS, labor and prime cost, applying each saved filter to both facts."""
    model = StarModel.open(spark, data_dir)
    return saved_filters.measures_per_filter(model, model.source(REPORT_FILTERS))


def slice_current_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current-week sales per saved filter, using its date range only to select the week."""
    model = StarModel.open(spark, data_dir)
    return saved_filters.current_week_per_filter(model, model.source(REPORT_FILTERS))


def slice_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling four-week average per saved filter.

    The window can start before the filter's date range.
    """
    model = StarModel.open(spark, data_dir)
    return saved_filters.rolling_average_per_filter(model, model.source(REPORT_FILTERS))
