"""Streaming jobs that update reports incrementally.

These reports accept arbitrarily late data, so a state store could never evict anything. The stored
report is the state instead: each micro-batch is aggregated and merged into the affected rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import trailing_start
from tillbook.functions.expressions import date_literal
from tillbook.functions.money import totals
from tillbook.measures.definitions import aggregate_measures, add_span_flags
from tillbook.model import (
    AMOUNT_COLUMNS,
    LOCATION_DAY_KEY,
    LOCATION_WEEK_KEY,
    StarModel,
)
from tillbook.operators.calendar import date_span
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.joins import union_all
from tillbook.plans.reports.pnl import with_prime_cost
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Pace, run_stream


def stream_weekly_pnl(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the weekly P&L from three streams, updating a week whenever rows for it arrive."""
    model = StarModel.open_streams(spark, data_dir, pace.files_per_batch)
    warehouse = Warehouse(spark, target, sole_writer=True)
    report_table = KeyedTable(
        warehouse["live_weekly_pnl"], LOCATION_WEEK_KEY, "week_start_date"
    )
    aggregates = totals(*AMOUNT_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        report_table.accumulate(
            model.totals(batch_df, LOCATION_WEEK_KEY, *aggregates), aggregates, batch
        )

    stream_df = model.postings.select(
        *SOURCE_CODE_KEY, "week_start_date", *AMOUNT_COLUMNS
    )
    run_stream("weekly_pnl", stream_df, process_batch, warehouse, pace)
    return with_prime_cost(report_table.read())


def stream_store_day_close(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Publish a location's daily prime cost once its sales, COGS and labor have all arrived.

    `store_day_arrivals` tracks every day. `closed_store_days` holds the complete days, which
    late-arriving rows can still update.
    """
    model = StarModel.open_streams(spark, data_dir, pace.files_per_batch)
    warehouse = Warehouse(spark, target, sole_writer=True)
    arrivals_table = KeyedTable(
        warehouse["store_day_arrivals"], LOCATION_DAY_KEY, "business_date"
    )
    closed_table = KeyedTable(
        warehouse["closed_store_days"], LOCATION_DAY_KEY, "business_date"
    )
    arrival_columns = {
        f"{column}_arrived": F.when(F.isnotnull(column), F.col("export_date"))
        for column in AMOUNT_COLUMNS
    }
    aggregates = [
        *totals(*AMOUNT_COLUMNS),
        *(F.min(name).alias(name) for name in arrival_columns),
    ]

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        daily_df = model.totals(
            batch_df.withColumns(arrival_columns), LOCATION_DAY_KEY, *aggregates
        )
        arrivals_table.accumulate(daily_df, aggregates, batch)
        complete_df = arrivals_table.table.read_batch(batch).dropna(
            subset=AMOUNT_COLUMNS
        )
        ready_date = F.greatest(*arrival_columns).alias("ready_date")
        closed_table.upsert(
            with_prime_cost(
                complete_df.select(*LOCATION_DAY_KEY, ready_date, *AMOUNT_COLUMNS)
            ),
            batch,
        )

    stream_df = model.dated_postings.select(
        *SOURCE_CODE_KEY, "business_date", "export_date", *AMOUNT_COLUMNS
    )
    run_stream("store_day_close", stream_df, process_batch, warehouse, pace)
    return closed_table.read()


def stream_week_measures(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a dashboard tile per location: current-week sales and the rolling four-week average.

    The anchor date is the latest date seen and never decreases, so only the trailing 28 days are
    retained. Unmatched sales are kept under a null location, since they also advance the anchor.
    """
    model = StarModel.open_streams(spark, data_dir, pace.files_per_batch)
    warehouse = Warehouse(spark, target, sole_writer=True)
    recent_table = warehouse["recent_daily_sales"]
    tiles_table = warehouse["week_tiles"]
    aggregates = totals("net_sales")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        stored_dfs = [recent_table.read()] if recent_table.exists() else []
        anchor_date = date_literal(
            date_span(union_all([batch_df, *stored_dfs]), "business_date").last
        )
        if batch not in recent_table.batches():
            in_window = F.col("business_date") >= trailing_start(anchor_date)
            batch_totals_df = model.totals(
                batch_df.filter(in_window), LOCATION_DAY_KEY, *aggregates, how="left"
            )
            daily_groups = (
                union_all([batch_totals_df, *stored_dfs])
                .filter(in_window)
                .groupBy(*LOCATION_DAY_KEY)
            )
            recent_table.replace(daily_groups.agg(*aggregates), batch=batch)
        sales_df = add_span_flags(
            recent_table.read().dropna().withColumn("anchor_date", anchor_date)
        )
        measures = ["current_week_sales", "rolling_4_week_avg"]
        tiles_table.replace(
            aggregate_measures(sales_df, measures, ["location_key", "anchor_date"])
        )

    stream_df = model.sales.select(*SOURCE_CODE_KEY, "business_date", "net_sales")
    run_stream("week_measures", stream_df, process_batch, warehouse, pace)
    return tiles_table.read()
