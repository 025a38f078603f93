"""Load CSV exports into the typed source tables, processing each file exactly once.

Exports are validated once and staged, partitioned by destination table. Valid rows, quarantined
lines and, last, the file log entries are then written under a single batch name. An interrupted
load is completed from staging before the next one starts.

Loaded rows keep their `file_name`. Feed rows also get an `export_date`, parsed from the file name
and defaulting to the date the file was first loaded.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import date_literal
from tillbook.operators.ingest import IS_DATA_LINE, validate_lines, get_rejected_lines
from tillbook.operators.joins import lookup_join, union_all
from tillbook.schemas import SOURCE_TABLES, TableSchema
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

_STAGING_TABLE = "staged_export_lines"
_QUARANTINE_TABLE = "quarantined_lines"
_FILE_LOG_TABLE = "export_files"

_FILE_KEY = ["file_name", "table_name"]
_FILE_STATUS_COLUMNS = (
    "data_lines",
    "bad_lines",
    "first_bad_line",
    "first_reason",
    "accepted",
)
_FILE_NAME_DATE_EXPR = (
    "try_cast(regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0) AS date)"
)
_CHANGED_FILE_REASON = (
    "not read: a file of this name was loaded before, with other content"
)


def reload_exports(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Rebuild all source tables, the quarantine and the file log from `lines`; return the log."""
    rows = _with_export_date(
        union_all([validate_lines(lines, SOURCE_TABLES), _files(lines)])
    )
    if (log := warehouse[_FILE_LOG_TABLE]).exists():
        first_dates = (
            log.read()
            .groupBy("file_name")
            .agg(F.min("export_date").alias("first_date"))
        )
        rows = lookup_join(rows, first_dates, ["file_name"], "left")
        rows = rows.withColumn("export_date", F.coalesce("first_date", "export_date"))
    _load(warehouse, rows.drop("first_date"), "reload")
    return log.read()


def append_exports(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Sequence[TableSchema],
    strict: bool = False,
) -> DataFrame:
    """Append unprocessed files and return the latest load status of every file.

    If `strict`, any invalid line rejects the whole file. A file redelivered with different content
    is revalidated if none of its rows were loaded, and is otherwise rejected with reason `file`.
    """
    _commit_staged_load(warehouse)
    files = _files(lines)
    if (log := warehouse[_FILE_LOG_TABLE]).exists():
        files, lines = _find_new_files(files, lines, log.read())
    existing_tables = {
        table.name: warehouse[table.name].read()
        for table in tables
        if table.primary_key and warehouse[table.name].exists()
    }
    rows = _with_export_date(
        union_all([validate_lines(lines, tables, existing_tables), files])
    )
    _load(warehouse, rows, "strict" if strict else "append")
    latest = (F.max_by(name, "load_no").alias(name) for name in _FILE_STATUS_COLUMNS)
    return (
        log.read()
        .groupBy(*_FILE_KEY)
        .agg(*latest, F.sum("loaded_rows").alias("loaded_rows"))
    )


def _files(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_FILE_KEY).agg(
        F.expr(f"count_if({IS_DATA_LINE}) AS data_lines"),
        F.expr("bit_xor(xxhash64(line_no, line_text)) AS fingerprint"),
    )


def _find_new_files(
    files: DataFrame, lines: DataFrame, log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return files whose (name, fingerprint) pair is not in the log, and the lines to validate."""
    load_status = log.groupBy("file_name").agg(
        (F.sum("loaded_rows") > 0).alias("was_loaded")
    )
    unseen = files.join(log, ["file_name", "fingerprint"], "left_anti")
    unseen = checkpoint(
        unseen.join(load_status, "file_name", "left").fillna(False, "was_loaded")
    )
    new_files = unseen.filter("NOT was_loaded").select("file_name")
    conflicts = unseen.filter("was_loaded").selectExpr(
        *_FILE_KEY, "0L AS line_no", f"'{_CHANGED_FILE_REASON}' AS line_text"
    )
    lines = lookup_join(lines, new_files, ["file_name"], "left_semi").unionByName(
        conflicts
    )
    return unseen.drop("was_loaded"), lines


def _with_export_date(df: DataFrame) -> DataFrame:
    today = date_literal(datetime.date.today())
    return df.withColumn("export_date", F.coalesce(F.expr(_FILE_NAME_DATE_EXPR), today))


def _load(warehouse: Warehouse, df: DataFrame, mode: str) -> None:
    destination = f"""
        CASE WHEN line_no IS NULL THEN '{_FILE_LOG_TABLE}'
             WHEN reason IS NOT NULL THEN '{_QUARANTINE_TABLE}'
             ELSE table_name END AS destination"""
    staging = warehouse[_STAGING_TABLE]
    batch = f"{mode}-{1 + max((load.number for load in staging.loads()), default=0)}"
    staging.replace(
        df.selectExpr("*", destination), partition_by="destination", batch=batch
    )
    _commit_staged_load(warehouse)


def _commit_staged_load(warehouse: Warehouse) -> None:
    """Commit any pending batch, inferring the mode from its name and the tables from its columns."""
    loads = warehouse[_STAGING_TABLE].loads()
    if not loads or (batch := loads[-1].batch) in warehouse[_FILE_LOG_TABLE].batches():
        return
    mode = batch.partition("-")[0]
    staged = warehouse[_STAGING_TABLE].read()
    tables = [
        table for table in SOURCE_TABLES if set(table.columns) <= set(staged.columns)
    ]

    def read_partition(table_name: str) -> DataFrame:
        return staged.filter(f"destination = '{table_name}'")

    def write_batch(table_name: str, df: DataFrame) -> DataFrame:
        if mode == "reload":
            return warehouse[table_name].replace(df, batch=batch)
        warehouse[table_name].append(df, batch)
        return warehouse[table_name].read_batch(batch)

    def load_table(table: TableSchema) -> DataFrame:
        rows = read_partition(table.name)
        if mode == "strict":
            failed_files = rejected.select("file_name").distinct()
            rows = lookup_join(rows, failed_files, ["file_name"], "left_anti")
        return write_batch(table.name, rows.select(*table.stored_columns, "file_name"))

    rejected = get_rejected_lines(read_partition(_QUARANTINE_TABLE))
    *written, _ = run_concurrently(
        warehouse.spark,
        *(partial(load_table, table) for table in tables),
        partial(write_batch, _QUARANTINE_TABLE, rejected),
    )
    statuses = _build_file_statuses(
        read_partition(_FILE_LOG_TABLE), rejected, written, mode == "strict"
    )
    write_batch(
        _FILE_LOG_TABLE, statuses.withColumn("load_no", F.lit(loads[-1].number))
    )


def _build_file_statuses(
    files: DataFrame, rejected: DataFrame, written: Sequence[DataFrame], strict: bool
) -> DataFrame:
    metadata_columns = ("table_name", "data_lines", "fingerprint", "export_date")
    status_inputs = [
        files.select("file_name", *metadata_columns),
        rejected.select("file_name", "line_no", "reason"),
        *(df.selectExpr("file_name", "true AS is_loaded") for df in written),
    ]
    aggs = (
        *(f"max({name}) AS {name}" for name in metadata_columns),
        "count(reason) AS bad_lines",
        "min(line_no) AS first_bad_line",
        "min_by(reason, line_no) AS first_reason",
        (
            "count(reason) = 0 AS accepted"
            if strict
            else "count_if(line_no = 0) = 0 AS accepted"
        ),
        "count(is_loaded) AS loaded_rows",
    )
    return union_all(status_inputs).groupBy("file_name").agg(*map(F.expr, aggs))
