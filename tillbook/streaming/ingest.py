"""Streaming ingestion into the typed feed tables and the sales fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import FEED_TABLES, FEEDS
from tillbook.functions.money import total
from tillbook.model import StarModel
from tillbook.operators.ingest import with_table_name
from tillbook.operators.joins import union_all
from tillbook.plans.loading.loader import append_exports
from tillbook.schemas import EXPORT_LINES
from tillbook.session import run_concurrently
from tillbook.sources.exports import number_lines, stream_csv_text
from tillbook.sources.tables import has_parquet, stream_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Pace, run_stream


def stream_export_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest each feed file exactly once and return load totals per table and business date.

    Files must arrive atomically. Invalid lines are quarantined with a rejection reason.
    """
    warehouse = Warehouse(spark, target, sole_writer=True)
    is_unpacked = has_parquet(spark, data_dir, EXPORT_LINES)
    if is_unpacked:
        stream_df = stream_table(spark, data_dir, EXPORT_LINES, pace.files_per_batch)
    else:
        stream_df = stream_csv_text(spark, data_dir, FEED_TABLES, pace.files_per_batch)

    def process_batch(batch_df: DataFrame, _batch: str) -> None:
        lines_df = with_table_name(
            batch_df if is_unpacked else number_lines(batch_df), FEED_TABLES
        )
        append_exports(warehouse, lines_df, FEED_TABLES)

    run_stream("export_ingest", stream_df, process_batch, warehouse, pace)
    loaded_df = union_all(
        warehouse[feed.table.name]
        .read()
        .selectExpr(
            f"'{feed.table.name}' AS table_name",
            f"{feed.date_column} AS business_date",
            f"{feed.amount_column} AS amount",
            "file_name",
        )
        for feed in FEEDS
    )
    return loaded_df.groupBy("table_name", "business_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("loaded_rows"),
        total("amount").alias("amount_total"),
    )


def stream_conformed_sales(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Conform both sales feeds into a fact table, quarantining rows with no matching location."""
    model = StarModel.open_streams(spark, data_dir, pace.files_per_batch)
    warehouse = Warehouse(spark, target, sole_writer=True)
    fact_table = warehouse["live_sales"]
    quarantine_table = warehouse["unplaced_sales"]
    sale_columns = ("business_date AS transaction_date", "net_sales", "export_date")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        join_locations = partial(model.place, batch_df, feeds=model.sales_feeds)
        matched_df = join_locations().selectExpr(
            "feed", "source_id", "location_key", *sale_columns
        )
        run_concurrently(
            spark,
            partial(fact_table.append, matched_df, batch),
            partial(quarantine_table.append, join_locations(how="left_anti"), batch),
        )

    stream_df = model.sales.select(
        "feed", "source_id", "code", "business_date", "net_sales", "export_date"
    )
    run_stream("conformed_sales", stream_df, process_batch, warehouse, pace)
    return fact_table.read()
