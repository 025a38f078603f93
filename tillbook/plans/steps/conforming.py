"""Individual steps that transform raw rows into conformed facts, preserving source IDs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import QU, TOAST
from tillbook.functions import accounts
from tillbook.model import AMOUNT_COLUMNS, LOCATION_DAY_KEY, StarModel
from tillbook.operators import dimension
from tillbook.operators.calendar import attach_fiscal_calendar
from tillbook.plans.checks.reconciliation import validate_conformed_sales
from tillbook.schemas import (
    FISCAL_YEARS,
    LEDGER_CROSSWALK,
    LEDGER_ENTRIES,
    LEDGER_KEY,
    LOCATIONS,
    QU_KEY,
)
from tillbook.sources.tables import read_table

_FEED_COLUMNS = ("feed", "source_id", "code", "business_date")


def add_source_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension with an empty Qu store code column, ready for backfill."""
    return dimension.add_source_key(read_table(spark, data_dir, LOCATIONS), QU_KEY)


def backfill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the location dimension with both crosswalks applied, without writing it."""
    model = StarModel.open(spark, data_dir)
    return dimension.backfill_dimension(
        model.locations, model.source(LEDGER_CROSSWALK), LEDGER_KEY
    )


def normalize_net_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Toast feed to the common schema. Its sales are already net of discounts."""
    return (
        StarModel.open(spark, data_dir)
        .with_feeds([TOAST])
        .sales.select(*_FEED_COLUMNS, "net_sales")
    )


def normalize_gross_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Qu feed to the common schema, subtracting promotions from gross sales."""
    return (
        StarModel.open(spark, data_dir)
        .with_feeds([QU])
        .sales.select(*_FEED_COLUMNS, "net_sales")
    )


def flip_cost_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `cost_amount` to each ledger entry: positive for charges and negative for credits."""
    entries = read_table(spark, data_dir, LEDGER_ENTRIES)
    return entries.withColumn("cost_amount", accounts.flip_cost_sign())


def resolve_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that match a location, with both the raw store code and the location key."""
    model = StarModel.open(spark, data_dir)
    matched_df = model.place(model.sales, feeds=model.sales_feeds)
    return matched_df.select(*_FEED_COLUMNS, "net_sales", "location_key")


def resolve_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ledger entries for all accounts to locations on either system's store code."""
    model = StarModel.open(spark, data_dir)
    matched_df = model.place(model.ledger, feeds=[model.ledger_feed])
    return matched_df.select(*_FEED_COLUMNS, "account_code", "amount", "location_key")


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the three feeds with the start date (Monday) of their reporting week."""
    return StarModel.open(spark, data_dir).feed_rows.select(
        *_FEED_COLUMNS, "week_start_date", "amount"
    )


def attach_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both fact tables with week, month and fiscal period columns."""
    model = StarModel.open(spark, data_dir)
    facts = model.place(model.postings).select(
        *LOCATION_DAY_KEY, *AMOUNT_COLUMNS, "week_start_date", "weekday", "month_start"
    )
    return attach_fiscal_calendar(facts, "business_date", model.source(FISCAL_YEARS))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of both sales feeds and the sales fact table."""
    control_totals = validate_conformed_sales(spark, data_dir)
    return control_totals.select("toast_rows", "qu_rows", "conformed_rows")


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each sales feed that have no matching location."""
    return validate_conformed_sales(spark, data_dir).select(
        "toast_orphans", "qu_orphans"
    )


def reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the net sales totals of both sales feeds with the sales fact table."""
    control_totals = validate_conformed_sales(spark, data_dir)
    return control_totals.select("toast_net", "qu_net", "conformed_net", "difference")
