"""Jobs that ingest CSV exports from a directory of CSV subdirectories or an `export_lines` table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import FEED_TABLES, FEEDS
from tillbook.functions.money import MONEY_TYPE, tally
from tillbook.measures.evaluation import evaluate
from tillbook.model import StarModel
from tillbook.operators.ingest import (
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from tillbook.operators.joins import union_all
from tillbook.plans.checks.reconciliation import sales_controls
from tillbook.plans.facts.publish import write_facts
from tillbook.plans.facts.sales import summarize_sales
from tillbook.plans.loading.loader import append_exports, reload_exports
from tillbook.schemas import (
    LEDGER_ENTRIES,
    LOCATIONS,
    QU_CROSSWALK,
    SOURCE_TABLES,
    TableSchema,
)
from tillbook.session import run_concurrently
from tillbook.sources.exports import read_export_lines
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger exports into the declared schema, regardless of their column order."""
    lines = read_export_lines(spark, data_dir, [LEDGER_ENTRIES])
    return get_accepted_rows(validate_lines(lines, [LEDGER_ENTRIES]), LEDGER_ENTRIES)


def rejected_export_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate exports without loading them, and store each rejected line with its reason."""
    validated = validate_lines(
        read_export_lines(spark, data_dir, SOURCE_TABLES), SOURCE_TABLES
    )
    return Warehouse(spark, target)["rejected_export_lines"].replace(
        get_rejected_lines(validated)
    )


def load_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the five typed source tables from exports and return file and row counts per table.

    An unreadable file counts as one rejected row. The tables can be queried by name through
    `Warehouse.sql`. If `database` is set, they are also registered as views in that catalog database.
    """
    warehouse = Warehouse(spark, target)
    file_log = reload_exports(
        warehouse, read_export_lines(spark, data_dir, SOURCE_TABLES)
    )
    for table in SOURCE_TABLES if database else ():
        warehouse.create_view(table.name, database)
    table_names = F.explode(F.lit([table.name for table in SOURCE_TABLES])).alias(
        "table_name"
    )
    all_tables = spark.range(1, numPartitions=1).select(table_names)
    return (
        union_all([file_log, all_tables])
        .groupBy("table_name")
        .agg(
            F.count("file_name").alias("files"),
            tally("loaded_rows").alias("loaded_rows"),
            tally("bad_lines").alias("rejected_rows"),
        )
    )


def strict_file_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append only files with no invalid lines, and return the load status of every file."""
    lines = read_export_lines(spark, data_dir, SOURCE_TABLES)
    return append_exports(Warehouse(spark, target), lines, SOURCE_TABLES, strict=True)


def append_new_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Append new exports to the feed tables and report each brand's current week before and after.

    Feed tables missing from the target are first copied from `data_dir`.
    """
    before = StarModel.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    measures = ["transactions", "current_week_start", "current_week_sales"]

    def build_report(stage: str, model: StarModel) -> DataFrame:
        brand_metrics = evaluate(model, measures, ["brand"], keep_empty=True)
        return brand_metrics.selectExpr(f"'{stage}' AS stage", "*")

    copy_feeds = partial(_copy_missing_tables, warehouse, data_dir, FEED_TABLES)
    before_report, _ = run_concurrently(
        spark, partial(build_report, "before", before), copy_feeds
    )
    lines = read_export_lines(spark, exports_dir or data_dir, FEED_TABLES)
    append_exports(warehouse, lines, FEED_TABLES)
    after = StarModel.open(spark, warehouse.root).with_locations(before.locations)
    return before_report.unionByName(build_report("after", after))


def query_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Append exports to all five source tables, then aggregate each by store code using SQL.

    Tables missing from the target are first copied from `data_dir`, and `rows_before` counts those
    copied rows. A location whose key already exists is rejected.
    """
    warehouse = Warehouse(spark, target)
    _copy_missing_tables(warehouse, data_dir, SOURCE_TABLES)
    append_exports(
        warehouse,
        read_export_lines(spark, exports_dir or data_dir, SOURCE_TABLES),
        SOURCE_TABLES,
    )
    table_specs = [
        (LOCATIONS.name, "toast_loc_id", "NULL", "NULL"),
        (QU_CROSSWALK.name, "qu_store_code", "NULL", "NULL"),
        *((x.table.name, x.code_column, x.amount_column, x.date_column) for x in FEEDS),
    ]
    queries = (
        f"""SELECT '{table}' AS table_name, {code} AS code,
                   count_if(file_name IS NULL) AS rows_before, count(*) AS rows_after,
                   cast(sum({amount}) AS {MONEY_TYPE}) AS amount_total, date(max({date})) AS last_date
            FROM {table} GROUP BY {code}""" for table, code, amount, date in table_specs
    )
    return warehouse.sql(" UNION ALL ".join(queries))


def full_refresh_from_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline (load, repair, conform, validate) and return sales by brand.

    Every stage overwrites its tables, so an interrupted run is safe to restart. The checks in
    `sales_controls` reconcile the feeds against the stored sales fact table.
    """
    warehouse = Warehouse(spark, target)
    reload_exports(warehouse, read_export_lines(spark, data_dir, SOURCE_TABLES))
    loaded_model = StarModel.open(spark, warehouse.root)
    model = loaded_model.with_locations(
        warehouse[LOCATIONS.name].replace(loaded_model.locations)
    )
    sales, _ = write_facts(model, warehouse)
    warehouse["sales_controls"].replace(sales_controls(model, sales))
    return summarize_sales(sales, model.locations)


def _copy_missing_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[TableSchema]
) -> None:
    warehouse.replace_all(
        {
            table.name: read_table(warehouse.spark, data_dir, table).selectExpr(
                "*", "string(NULL) AS file_name"
            )
            for table in tables
            if not warehouse[table.name].exists()
        }
    )
