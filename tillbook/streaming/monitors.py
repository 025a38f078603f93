"""Streaming jobs that monitor the raw feeds for unmapped store codes and resent transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import tallies, totals
from tillbook.model import StarModel
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.joins import null_safe_join, union_all
from tillbook.operators.versions import get_latest_versions
from tillbook.schemas import TOAST_TRANSACTIONS
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.tables import stream_table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Pace, run_stream

_STORE_DAY_KEY = ["location_id", "transaction_date"]
_SALE_PRECEDENCE = ["export_date", "net_sales", "transaction_date", "location_id"]


def stream_unmapped_codes(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Emit one alert per store code with no matching location, and maintain its running totals.

    The running totals live in Spark's state store, one row per code. Alerts are appended to
    `unmapped_code_alerts` with the totals as of the batch in which the code first appeared.
    """
    model = StarModel.open_streams(spark, data_dir, pace.files_per_batch)
    warehouse = Warehouse(spark, target, sole_writer=True)
    unmapped_table = KeyedTable(warehouse["live_unmapped_codes"], SOURCE_CODE_KEY)
    alerts_table = warehouse["unmapped_code_alerts"]

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        # The state store only commits if the batch is fully consumed, even on a replay.
        unmapped_df = checkpoint(batch_df).join(
            model.codes, SOURCE_CODE_KEY, "left_anti"
        )
        new_alerts_df = unmapped_df
        if alerts_table.exists():
            new_alerts_df = null_safe_join(
                unmapped_df, alerts_table.read(), SOURCE_CODE_KEY, "left_anti"
            )
        run_concurrently(
            spark,
            partial(alerts_table.append, new_alerts_df, batch),
            partial(unmapped_table.upsert, unmapped_df, batch),
        )

    code_totals_df = model.sales.groupBy(*SOURCE_CODE_KEY).agg(
        F.count("*").alias("row_count"),
        *totals("net_sales"),
        F.min("export_date").alias("first_export_date"),
        F.max("export_date").alias("last_export_date"),
    )
    run_stream(
        "unmapped_codes", code_totals_df, process_batch, warehouse, pace, "update"
    )
    return unmapped_table.read()


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily store totals, deduplicating resent sales and applying corrections.

    Each new version is stored together with the one it replaced. The totals add the new version and
    retract the old one, so they can be recovered after a failure between the two writes.
    """
    warehouse = Warehouse(spark, target, sole_writer=True)
    versions_table = KeyedTable(
        warehouse["current_transactions"], ["transaction_id"], bucketed=True
    )
    daily_table = KeyedTable(warehouse["live_store_days"], _STORE_DAY_KEY)
    aggregates = [*tallies("transactions", "amounts"), *totals("net_sales")]

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if batch not in versions_table.table.batches():
            versions_table.upsert(_find_new_versions(batch_df, versions_table), batch)
        changes_df = versions_table.table.read_batch(batch)
        delta_dfs = [
            _to_signed_deltas(batch_df.filter("transaction_id IS NULL"), 1),
            _to_signed_deltas(changes_df, 1),
            _to_signed_deltas(
                changes_df.filter("replaced IS NOT NULL").select("replaced.*"), -1
            ),
        ]
        daily_table.accumulate(
            union_all(delta_dfs).groupBy(*_STORE_DAY_KEY).agg(*aggregates),
            aggregates,
            batch,
        )

    feed_df = stream_table(spark, data_dir, TOAST_TRANSACTIONS, pace.files_per_batch)
    stream_df = feed_df.select("transaction_id", *_SALE_PRECEDENCE)
    run_stream("latest_transactions", stream_df, process_batch, warehouse, pace)
    active_days_df = daily_table.read().filter("transactions > 0")
    return active_days_df.selectExpr(
        *_STORE_DAY_KEY, "transactions", "if(amounts > 0, net_sales, NULL) AS net_sales"
    )


def _to_signed_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    """Convert sales to signed deltas.

    `amounts` counts non-null `net_sales` values, to detect when all of a day's have been retracted.
    """
    return sales_df.selectExpr(
        *_STORE_DAY_KEY,
        f"{sign} AS transactions",
        f"{sign} * int(net_sales IS NOT NULL) AS amounts",
        f"{sign} * net_sales AS net_sales",
    )


def _find_new_versions(batch_df: DataFrame, versions_table: KeyedTable) -> DataFrame:
    """Return the latest version of each transaction that is new or supersedes the stored one.

    The superseded version, if any, is in the `replaced` column.
    """
    version = F.struct(*_SALE_PRECEDENCE)
    incoming_df = get_latest_versions(
        batch_df.filter("transaction_id IS NOT NULL"),
        ["transaction_id"],
        _SALE_PRECEDENCE,
    )
    if versions_table.table.exists():
        incoming_df = checkpoint(incoming_df)
    stored_df = versions_table.rows_for(incoming_df).select(
        "transaction_id", version.alias("replaced")
    )
    joined_df = incoming_df.join(stored_df, "transaction_id", "left")
    return joined_df.filter(F.isnull("replaced") | (version > F.col("replaced")))
