"""Read and write Parquet directories bucketed and sorted by join key to avoid shuffles.

Spark only reads bucketing metadata from its catalog, so the directory is temporarily registered as
an external table. Dropping an external table does not delete its files.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_BUCKET_FILE = re.compile(r"_\d{5,}\.[^/]*$")
# Unless this is disabled, Spark treats brackets and braces in a table location as a glob pattern.
_GLOB_OPTION = "__globPaths__"


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    """Write bucketed data to a new path. Repartition by `keys` first for one file per bucket."""
    with _temporary_table(spark) as table_name:
        path_writer = writer.option("path", path).option(_GLOB_OPTION, "false")
        path_writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(table_name)


def with_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Re-read `df` from `path` with bucketing metadata for the given keys and bucket count."""
    if not all(map(_BUCKET_FILE.search, df.inputFiles())):
        # An empty dataset has a single schema-only file and no bucket files.
        return df
    spark, schema = df.sparkSession, df.schema
    columns = ", ".join(keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS ({_GLOB_OPTION} 'false') "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
