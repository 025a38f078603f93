"""Global row numbers and running totals without moving all rows to a single partition.

Rows are range-partitioned by the sort keys. Each partition is processed independently and offset
by the total of the preceding partitions; only one value per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import array_literal
from tillbook.scratch import checkpoint

SortKeys = Sequence[str | Column]


def sort_order(keys: SortKeys) -> list[Column]:
    """Convert column names to ascending, nulls-last order, leaving sort expressions unchanged."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in keys]


def with_row_number(
    df: DataFrame,
    keys: SortKeys,
    name: str = "row_no",
    *,
    drop: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Sort the rows and prepend a 1-based row number column, preserving partition order.

    `drop` lists columns needed only for sorting, and `tasks` sets the number of range partitions.
    """
    order = sort_order(keys)
    if tasks:
        df = (
            df.repartitionByRange(tasks, *order)
            .sortWithinPartitions(*order)
            .drop(*drop)
        )
    else:
        df = df.orderBy(*order).drop(*drop)
    partitioned = checkpoint(
        df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    # The id holds the partition id in its upper bits and the row's position in the lower 33.
    position = F.expr("_id - shiftleft(cast(_range AS bigint), 33) + 1")
    row_number = (
        position
        + array_literal(
            _compute_partition_offsets(partitioned, F.count("*")), "bigint"
        )[F.col("_range")]
    )
    return partitioned.select(row_number.alias(name), *df.columns)


def with_running_total(
    df: DataFrame,
    keys: SortKeys,
    amount: str,
    name: str = "running_total",
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Add the inclusive running total of a non-null integer or decimal column in key order.

    `tasks` sets the number of range partitions. Each task holds its entire partition.
    """
    order = sort_order(keys)
    partition_args = (tasks, *order) if tasks else order
    partitioned = checkpoint(
        df.repartitionByRange(*partition_args).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = _compute_partition_offsets(partitioned, F.sum(amount))
    ((_, sum_type),) = df.agg(F.sum(amount)).dtypes
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (
        F.sum(amount).over(window) + array_literal(offsets, sum_type)[F.col("_range")]
    )
    # Hash partitioning would assign several ranges to one task and leave others idle.
    repartitioned = partitioned.repartitionById(len(offsets), "_range")
    return repartitioned.select(*df.columns, running_total.alias(name))


def _compute_partition_offsets(partitioned: DataFrame, size: Column) -> list:
    """Return each partition's offset: the sum of `size` over all preceding partitions."""
    sizes = dict(partitioned.groupBy("_range").agg(size).collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    return list(accumulate(ordered_sizes, initial=0))
