"""Incremental loads that update stored tables as exports arrive.

Each run reads only unprocessed source files, so late-arriving rows are counted exactly once. New
rows are applied in export order, in batches with cutoffs `days_back` days before their latest
export date and a final cutoff on that date.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import FEED_TABLES
from tillbook.functions.money import tallies, totals
from tillbook.model import AMOUNT_COLUMNS, LOCATION_WEEK_KEY, StarModel
from tillbook.operators.versions import get_latest_versions
from tillbook.schemas import LEDGER_ENTRIES
from tillbook.session import run_concurrently
from tillbook.sources.deliveries import Deliveries
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse

# Prefer the latest export. The other columns break ties, so arrival order never affects the result.
_ENTRY_PRECEDENCE = (
    "export_date",
    "amount",
    "posting_date",
    "account_code",
    "location_code",
    "account_name",
)


def upsert_ledger_entries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    days_back: tuple[int, ...] = (7,),
) -> DataFrame:
    """Upsert the latest version of each ledger entry, applying corrections and deduplicating.

    Entries without an ID cannot be versioned and are quarantined in `ledger_entries_without_id`.
    """
    warehouse = Warehouse(spark, target, sole_writer=True)
    current = KeyedTable(
        warehouse["current_ledger_entries"], ["entry_id"], bucketed=True
    )
    quarantine = warehouse["ledger_entries_without_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = get_latest_versions(
            df, ["entry_id"], _ENTRY_PRECEDENCE, *tallies("deliveries")
        )
        return latest.select(*LEDGER_ENTRIES.columns, "export_date", "deliveries")

    for batch in Deliveries(current.table, data_dir, [LEDGER_ENTRIES]).pending(
        days_back
    ):
        entries = batch.read(LEDGER_ENTRIES)
        updates = entries.filter("entry_id IS NOT NULL").withColumn(
            "deliveries", F.lit(1)
        )
        run_concurrently(
            spark,
            partial(current.merge, deduplicate(updates), deduplicate, batch.name),
            partial(quarantine.append, entries.filter("entry_id IS NULL"), batch.name),
        )
    return current.read()


def incremental_weekly_pnl(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    days_back: tuple[int, ...] = (15, 7),
) -> DataFrame:
    """Update the stored weekly P&L for only the weeks affected by new exports.

    Late-arriving rows are always accepted. Dimension changes are not applied to weeks already
    stored; rebuild into a new target after such a change.
    """
    locations = StarModel.open(spark, data_dir).locations
    table = Warehouse(spark, target, sole_writer=True)["incremental_weekly_pnl"]
    report = KeyedTable(table, LOCATION_WEEK_KEY, "week_start_date")
    aggs = [
        *totals(*AMOUNT_COLUMNS),
        F.max("last_export_date").alias("last_export_date"),
    ]
    for batch in Deliveries(table, data_dir, FEED_TABLES).pending(days_back):
        model = StarModel(spark, batch.read, dimension=locations)
        postings = model.postings.withColumn("last_export_date", F.col("export_date"))
        report.accumulate(
            model.totals(postings, LOCATION_WEEK_KEY, *aggs), aggs, batch.name
        )
    return report.read()
