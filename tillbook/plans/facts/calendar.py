"""The date dimension and its fiscal variant."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import StarModel
from tillbook.operators.calendar import attach_fiscal_calendar, find_calendar_gaps
from tillbook.operators.quality import require_empty
from tillbook.schemas import FISCAL_YEARS
from tillbook.sources.warehouse import Warehouse


def store_calendar(model: StarModel, warehouse: Warehouse) -> DataFrame:
    """Overwrite `dim_date` after validating that it has exactly one row per day."""

    def audit(staged: DataFrame) -> None:
        require_empty(
            find_calendar_gaps(staged), "dim_date has missing or repeated days"
        )

    days = model.calendar.select("calendar_date", "week_start_date", "weekday")
    return warehouse["dim_date"].replace(days, audit=audit)


def date_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension for the feeds' business date range, with weeks starting on Monday.

    The dimension must not extend past the data because its last date determines the current week.
    """
    return store_calendar(StarModel.open(spark, data_dir), Warehouse(spark, target))


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-4-5 fiscal year, quarter, period and week for each calendar date."""
    model = StarModel.open(spark, data_dir)
    days = model.calendar.select("calendar_date")
    return attach_fiscal_calendar(days, "calendar_date", model.source(FISCAL_YEARS))
