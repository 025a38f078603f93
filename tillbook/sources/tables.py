"""Read source tables from a data folder.

A table resolves to `<folder>/<name>.parquet` (a file or a folder of files), or else to the
warehouse table `<folder>/<name>`. A missing table is looked up in the fallback folder set by
`spark.tillbook.keptTables`. Storing manually maintained reference tables there, such as the fiscal
years, lets every batch job also run on the output of a load.
"""

import logging
from collections.abc import Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.feeds import Feed
from tillbook.operators.calendar import DateSpan
from tillbook.operators.joins import union_all
from tillbook.schemas import LOCATIONS, QU_KEY, TableSchema
from tillbook.sources.files import escape_glob, glob
from tillbook.sources.warehouse import Warehouse

KEPT_TABLES_SETTING = "spark.tillbook.keptTables"

log = logging.getLogger(__name__)


def has_parquet(spark: SparkSession, data_dir: str, table: TableSchema) -> bool:
    """Return whether the table exists in the folder as plain Parquet."""
    return bool(glob(spark, data_dir, f"{table.name}.parquet"))


def has_table(spark: SparkSession, data_dir: str, table: TableSchema) -> bool:
    """Return whether the table exists in the folder as plain Parquet or as a warehouse table."""
    return (
        has_parquet(spark, data_dir, table)
        or Warehouse(spark, data_dir)[table.name].exists()
    )


def read_table(
    spark: SparkSession, data_dir: str, table: TableSchema, *, as_declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if `as_declared` is false."""
    schema = table.stored_ddl if as_declared else None
    reference_dir = spark.conf.get(KEPT_TABLES_SETTING, None)
    if reference_dir and not table.stamped and not has_table(spark, data_dir, table):
        data_dir = reference_dir
    if has_parquet(spark, data_dir, table):
        return spark.read.load(
            escape_glob(f"{data_dir}/{table.name}.parquet"), "parquet", schema
        )
    return Warehouse(spark, data_dir)[table.name].read(schema)


def span_from_footers(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DateSpan | None:
    """Return the feeds' business date range from Parquet statistics, or None if any are missing."""
    session = _aggregate_pushdown_session(spark)
    try:
        spans_df = union_all(
            read_table(session, data_dir, feed.table).selectExpr(
                f"min({feed.date_column}) AS first", f"max({feed.date_column}) AS last"
            )
            for feed in feeds
        )
        dates = [date for span in spans_df.collect() for date in span if date]
    except (Py4JJavaError, PySparkException):
        log.info(
            "%s has files without date statistics, so its feeds are scanned", data_dir
        )
        return None
    return DateSpan(min(dates, default=None), max(dates, default=None))


@lru_cache(maxsize=4)
def _aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a session with Parquet min/max pushdown, leaving the caller's config unchanged."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def read_repaired_locations(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the repaired location dimension with its added keys, or return None if there is none."""
    table = Warehouse(spark, folder)[LOCATIONS.name]
    if table.exists() and QU_KEY.name in (locations_df := table.read()).columns:
        return locations_df
    return None


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the table's existing and newly arriving Parquet files.

    Warehouse tables are not supported, since the file source would also read uncommitted loads.
    """
    if not has_parquet(spark, data_dir, table):
        raise FileNotFoundError(
            f"a stream needs {data_dir}/{table.name}.parquet, even if empty"
        )
    reader = stream_reader(spark, files_per_batch).schema(table.stored_ddl)
    # The file source requires a folder unless the path is a glob, which can also match one file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table.name}.parquet}}")


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a file stream reader, optionally limited to `files_per_batch` files per trigger."""
    # By default, Spark skips files whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
