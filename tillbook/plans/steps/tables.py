"""Load typed warehouse tables from sources delivered as Parquet instead of CSV."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ingest
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.quality import require_empty
from tillbook.schemas import LEDGER_ENTRIES, SOURCE_TABLES, TableSchema
from tillbook.sources.deliveries import Batch, Deliveries
from tillbook.sources.stored_table import Table
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse

_TABLES_BY_NAME = {table.name: table for table in SOURCE_TABLES}


def recreate_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = LEDGER_ENTRIES.name,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a typed table from its source. If `strict`, over-length strings fail the load."""
    warehouse = Warehouse(spark, target)
    schema = _TABLES_BY_NAME[table]
    deliveries = _open_deliveries(warehouse, data_dir, schema, strict)
    return _apply_batches(warehouse, schema, deliveries.from_scratch())


def append_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = LEDGER_ENTRIES.name,
    strict: bool = False,
    days_back: tuple[int, ...] = (7,),
) -> DataFrame:
    """Append unprocessed source files to any of the five typed tables, matching columns by name.

    Feeds are appended in export date order, with batch cutoffs `days_back` days before the latest
    export and a final batch for the rest. Locations with a null or duplicate key are quarantined
    in `dim_locations_refused`.
    """
    warehouse = Warehouse(spark, target)
    schema = _TABLES_BY_NAME[table]
    deliveries = _open_deliveries(warehouse, data_dir, schema, strict)
    return _apply_batches(
        warehouse, schema, deliveries.pending(days_back if schema.stamped else ())
    )


def enforce_schema(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = LEDGER_ENTRIES.name,
) -> DataFrame:
    """Cast a source to its declared schema, regardless of its column order and types.

    Invalid rows are quarantined unchanged in `<table>_misfits`, with their first schema violation.
    """
    raw_df = read_table(spark, data_dir, _TABLES_BY_NAME[table], as_declared=False)
    violation = ingest.first_schema_violation(raw_df, _TABLES_BY_NAME[table])
    invalid_df = raw_df.withColumn("problem", violation).dropna(subset="problem")
    Warehouse(spark, target)[f"{table}_misfits"].replace(invalid_df)
    return ingest.enforce_schema(
        raw_df.filter(violation.isNull()), _TABLES_BY_NAME[table]
    )


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each string column's declared width, maximum length and over-length row count.

    Any over-length row fails a strict load, or a load into a database with column length limits.
    """

    def profile_widths(table: TableSchema) -> DataFrame:
        stats_sql = ", ".join(
            f"""struct('{field.name}' AS column_name, {field.width} AS width,
                       max(length({field.name})) AS longest,
                       count_if(length({field.name}) > {field.width}) AS overlong_rows)"""
            for field in table.fields
            if field.width
        )
        stats_df = read_table(spark, data_dir, table).selectExpr(
            f"array({stats_sql}) AS columns"
        )
        return stats_df.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")

    return union_all(map(profile_widths, SOURCE_TABLES))


def _open_deliveries(
    warehouse: Warehouse, data_dir: str, table: TableSchema, strict: bool
) -> Deliveries:
    """Open the table's delivery log, validating the source first if `strict`.

    Validation runs before any file is logged, so an invalid file can still be corrected.
    """
    if strict:
        df = read_table(warehouse.spark, data_dir, table)
        violations = df.select(
            ingest.first_schema_violation(df, table).alias("problem")
        ).dropna()
        require_empty(violations, f"{table.name} does not fit its schema")
    return Deliveries(warehouse[table.name], data_dir, [table])


def _apply_batches(
    warehouse: Warehouse, table: TableSchema, batches: Iterable[Batch]
) -> DataFrame:
    target_table = warehouse[table.name]
    for batch in batches:
        df = batch.read(table)
        if batch.is_full:
            target_table.replace(df, batch=batch.name)
            continue
        if table.primary_key:
            df, rejected_df = _split_by_new_key(df, target_table, table.primary_key)
            warehouse[f"{table.name}_refused"].append(rejected_df, batch.name)
        if target_table.exists():
            df = union_all([target_table.read().limit(0), df])
        target_table.append(df, batch.name)
    return target_table.read()


def _split_by_new_key(df: DataFrame, target: Table, key: str) -> list[DataFrame]:
    """Split rows into accepted (key is non-null, unique and not in the target) and rejected."""
    key_counts = (
        union_all([df, target.read()] if target.exists() else [df]).groupBy(key).count()
    )
    unique_keys = key_counts.filter("count = 1").select(key)
    return [
        lookup_join(df, unique_keys, [key], how) for how in ("left_semi", "left_anti")
    ]
