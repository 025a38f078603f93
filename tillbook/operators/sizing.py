"""DataFrame size estimates for join and partitioning decisions that Spark does not make well."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_ESTIMATE_MARGIN = 32
# Spark creates at most one scan task per this many bytes of input files.
_MIN_SPLIT_BYTES = 4 << 20
_HASH_TABLE_BYTES = 32 << 20
_TASK_FILE_BYTES = 32 << 20
# Rows being sorted can take 20x their on-disk size, and a window buffers a second copy.
_SORT_FILE_BYTES = 2 << 20
_MAX_SORT_FILE_BYTES = 8 << 20
# Spark estimates a DataFrame of unknown size at 8 EiB, which gives no usable task count.
_MAX_TASKS = 1 << 24


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast threshold.

    The size is measured unless Spark's estimate is far below the threshold. That estimate counts
    compressed bytes and is far too high after a join, and AQE only learns the actual size once
    the other side has been shuffled too.
    """
    limit = broadcast_limit(frame.sparkSession)
    return limit >= 0 and _fits_size_limit(frame, limit)


def fits_hash_join(frame: DataFrame) -> bool:
    """Return whether the DataFrame, if evenly partitioned, fits in per-task hash tables."""
    limit = _HASH_TABLE_BYTES * int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return _fits_size_limit(frame, limit)


def measure_bytes(frame: DataFrame) -> int:
    """Run a Spark job to measure the in-memory size of the DataFrame's rows."""
    row_bytes = " + ".join(["8L", *map(_field_size_expr, frame.schema)])
    return frame.selectExpr(f"sum({row_bytes})").first()[0] or 0


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition if the input files are too small to use all cores for expensive per-row work."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if _estimated_bytes(frame) >= cores * _MIN_SPLIT_BYTES:
        return frame
    return frame.repartition(cores, *keys)


def task_count(*tables: DataFrame) -> int | None:
    """Return a shuffle partition count based on file size; None if the session's is enough."""
    tasks = sum(map(_estimated_bytes, tables)) // _TASK_FILE_BYTES
    default_tasks = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks if default_tasks < tasks <= _MAX_TASKS else None


def sort_task_count(scan: DataFrame) -> int | None:
    """Return a task count that bounds the data sorted per task, or None for a small scan.

    By default, Spark coalesces partitions by their compressed size, which makes the sort spill.
    """
    spark = scan.sparkSession
    scan_bytes = _estimated_bytes(scan)
    # Above this threshold the shuffle itself sorts, so grow partitions to their size limit first.
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    tasks = max(
        min(scan_bytes // _SORT_FILE_BYTES, bypass_threshold),
        scan_bytes // _MAX_SORT_FILE_BYTES,
    )
    default_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        default_tasks <= bypass_threshold < tasks
        and 2 * scan.rdd.getNumPartitions() <= bypass_threshold
    ):
        # A sort-based shuffle would buffer more per scan task than both copies of a sort partition.
        tasks = bypass_threshold
    is_large = tasks > min(default_tasks, spark.sparkContext.defaultParallelism)
    return max(tasks, default_tasks) if is_large and tasks <= _MAX_TASKS else None


def _fits_size_limit(frame: DataFrame, limit: int) -> bool:
    return (
        _estimated_bytes(frame) * _ESTIMATE_MARGIN <= limit
        or measure_bytes(frame) <= limit
    )


def _estimated_bytes(frame: DataFrame) -> int:
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
        return f"16 + coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
    return "16"
