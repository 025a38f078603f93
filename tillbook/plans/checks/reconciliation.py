"""Source-to-fact reconciliation of matched, duplicated and dropped rows and amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import QU, TOAST
from tillbook.functions.accounts import COGS_ACCOUNTS, LABOR_ACCOUNTS, in_account_ranges
from tillbook.functions.money import (
    to_money,
    ratio,
    tallies,
    tally,
    sum_or_zero,
    totals,
)
from tillbook.model import StarModel
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.dimension import add_source_key
from tillbook.operators.joins import union_all
from tillbook.schemas import LOCATIONS, QU_KEY
from tillbook.scratch import checkpoint


def sales_controls(model: StarModel, fact: DataFrame | None = None) -> DataFrame:
    """Return one row of control totals comparing the sales feeds with the conformed sales.

    Source totals are computed independently of the dimension. Duplicated rows can offset dropped
    ones, so `passed` requires no orphans and matching net sales as well as equal row counts.
    If the stored sales `fact` is given, the conformed totals are computed from it.
    """
    code_totals = checkpoint(
        model.sales.groupBy(*SOURCE_CODE_KEY).agg(
            *tallies("transactions"), *totals("net_sales")
        )
    )
    codes = model.codes.select(*SOURCE_CODE_KEY)
    stages = {
        "source": code_totals,
        "orphan": code_totals.join(codes, SOURCE_CODE_KEY, "left_anti"),
        "conformed": code_totals.join(codes, SOURCE_CODE_KEY),
    }
    if fact is not None:
        stages["conformed"] = fact.agg(
            F.count("*").alias("transactions"), *totals("net_sales")
        )
    all_stages = union_all(
        df.withColumn("stage", F.lit(name)) for name, df in stages.items()
    )
    feeds = [feed.name for feed in model.sales_feeds]

    def stage_col(column: str, stage: str, feed: str | None = None) -> str:
        feed_filter = f"feed = '{feed}'" if feed else "true"
        return f"if(stage = '{stage}' AND {feed_filter}, {column}, NULL)"

    def sum_feeds(metric: str) -> str:
        return " + ".join(f"{feed}_{metric}" for feed in feeds)

    controls = all_stages.agg(
        *(
            tally(stage_col("transactions", "source", feed)).alias(f"{feed}_rows")
            for feed in feeds
        ),
        tally(stage_col("transactions", "conformed")).alias("conformed_rows"),
        *(
            tally(stage_col("transactions", "orphan", feed)).alias(f"{feed}_orphans")
            for feed in feeds
        ),
        *(
            sum_or_zero(stage_col("net_sales", "source", feed)).alias(f"{feed}_net")
            for feed in feeds
        ),
        sum_or_zero(stage_col("net_sales", "conformed")).alias("conformed_net"),
    ).withColumn("difference", to_money(f"{sum_feeds('net')} - conformed_net"))
    rows_match = f"{sum_feeds('orphans')} = 0 AND {sum_feeds('rows')} = conformed_rows"
    return controls.withColumn("passed", F.expr(f"{rows_match} AND difference = 0"))


def validate_conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that conforming preserves rows and net sales, returning the totals even on failure."""
    return sales_controls(StarModel.open(spark, data_dir))


def reconcile_sales(model: StarModel, group_cols: Sequence[str]) -> DataFrame:
    """Return row counts and net sales per group, where source - orphan + extra = conformed."""
    match_totals = model.totals_by_matches(
        model.sales, group_cols, *tallies("transactions"), *totals("net_sales")
    )
    multipliers = {
        "source": "1",
        "orphan": "int(matches = 0)",
        "extra": "greatest(matches - 1, 0)",
        "conformed": "matches",
    }
    return match_totals.groupBy(*group_cols).agg(
        *(
            tally(f"transactions * {n}").alias(f"{name}_rows")
            for name, n in multipliers.items()
        ),
        *(
            sum_or_zero(f"net_sales * {n}").alias(f"{name}_net")
            for name, n in multipliers.items()
        ),
    )


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed to the sales fact by day, so duplicates cannot mask dropped rows."""
    return reconcile_sales(StarModel.open(spark, data_dir), ["feed", "business_date"])


def revenue_understatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue recovered by the dimension repair and revenue still unmapped."""
    weekly = reconcile_sales(
        StarModel.open(spark, data_dir), ["feed", "week_start_date"]
    )
    revenue = weekly.groupBy("week_start_date").agg(
        sum_or_zero(f"if(feed = '{TOAST.name}', conformed_net, NULL)").alias(
            "net_before"
        ),
        sum_or_zero(f"if(feed = '{QU.name}', conformed_net, NULL)").alias("recovered"),
        sum_or_zero("conformed_net").alias("net_after"),
        sum_or_zero("orphan_net").alias("still_unmapped"),
    )
    return revenue.withColumn("understated_pct", ratio("recovered", "net_after"))


def attribute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qu revenue by brand before and after the repair. Unmapped sales have a null brand."""
    repaired = StarModel.open(spark, data_dir).with_feeds([QU])
    unrepaired = repaired.with_locations(
        add_source_key(repaired.source(LOCATIONS), QU_KEY)
    )
    aggs = [*tallies("transactions"), *totals("net_sales")]
    return union_all(
        model.totals(model.sales, ["brand"], *aggs, how="left").selectExpr(
            f"'{stage}' stage", "*"
        )
        for stage, model in (("before", unrepaired), ("after", repaired))
    )


def find_unmapped_codes(model: StarModel, df: DataFrame) -> DataFrame:
    """Summarize the codes, including null, that match no location in a subset of `feed_rows`."""
    code_totals = df.groupBy(*SOURCE_CODE_KEY).agg(
        F.count("*").alias("row_count"),
        *totals("amount"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )
    return code_totals.join(model.codes, SOURCE_CODE_KEY, "left_anti")


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's unmapped store codes with their row counts and amounts."""
    model = StarModel.open(spark, data_dir)
    return find_unmapped_codes(model, model.feed_rows)


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all ledger entries, including non-costs, to the cost fact by month and status."""
    model = StarModel.open(spark, data_dir)
    match_totals = model.totals_by_matches(
        model.ledger.withColumn(
            "is_cost", in_account_ranges(COGS_ACCOUNTS, LABOR_ACCOUNTS)
        ),
        ["month_start", "is_cost"],
        *tallies("entries"),
        *totals("amount"),
    )
    status = """
        CASE WHEN is_cost IS NULL THEN 'no_account'
             WHEN NOT is_cost THEN 'other_account'
             WHEN matches = 0 THEN 'unmatched'
             WHEN matches > 1 THEN 'shared'
             ELSE 'matched' END"""
    return match_totals.groupBy("month_start", F.expr(status).alias("status")).agg(
        *tallies("entries"),
        sum_or_zero("amount").alias("ledger_amount"),
        tally("if(is_cost, entries * matches, 0)").alias("fact_rows"),
        sum_or_zero("if(is_cost, -amount * matches, 0)").alias("fact_cost"),
    )
