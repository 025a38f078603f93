"""Joins that handle skewed keys.

The location dimension grows with the business, so nothing here assumes that a lookup is small.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizing import fits_broadcast, measure_bytes
from tillbook.scratch import checkpoint

HOT_KEY_SETTING = "spark.tillbook.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_HOT_BROADCAST_BYTES = 64 << 20
_MIN_SALT_BUCKETS = 64

JoinFn = Callable[..., DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    is_small: bool | None = None,
    fits_tasks: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup (inner, left, semi or anti).

    A lookup that passes the size check is broadcast and `rows` is not shuffled. Otherwise hot keys
    use a broadcast join against just their lookup rows, and the remaining keys use a shuffle join.
    Pass `is_small` to reuse a size check, and `fits_tasks` if the lookup passes `fits_hash_join`.
    Both inputs may be read more than once, so checkpoint any that is expensive to compute.
    """
    keys = list(keys)

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            null_safe_join(left, right, keys, how)
            if null_safe
            else left.join(right, keys, how)
        )

    if fits_broadcast(lookup) if is_small is None else is_small:
        return join(rows, F.broadcast(lookup))

    # Either hint prevents Spark from broadcasting a lookup whose size it underestimates. A hash
    # join avoids a sort, but each task must hold its partition of the lookup in memory.
    shuffled_lookup = lookup.hint("shuffle_hash" if fits_tasks else "merge")
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None or measure_bytes(hot_keys) > _HOT_BROADCAST_BYTES:
        return join(rows, shuffled_lookup)
    hot_keys = F.broadcast(hot_keys)
    hot_lookup = checkpoint(null_safe_join(lookup, hot_keys, keys, "left_semi"))
    if measure_bytes(hot_lookup) > _HOT_BROADCAST_BYTES:
        # Both sides are skewed, so let Spark's adaptive skew join split them.
        return join(rows, shuffled_lookup)
    hot_joined = join(
        null_safe_join(rows, hot_keys, keys, "left_semi"), F.broadcast(hot_lookup)
    )
    cold_joined = join(
        null_safe_join(rows, hot_keys, keys, "left_anti"), shuffled_lookup
    )
    return hot_joined.unionByName(cold_joined)


@contextmanager
def shuffled_once(
    rows: DataFrame, key: str, tasks: int | None = None
) -> Iterator[JoinFn]:
    """Repartition by a string key so that repeated null-safe left joins shuffle only the lookup.

    Yields a function that joins a lookup to the rows, or to one of its own earlier results. The
    rows are cached until the context exits. An added salt column, `lane`, spreads hot keys across
    partitions and is 0 for other keys. The salt depends on row position, so the input must have a
    deterministic order, as when read from files or a checkpoint.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = _find_hot_keys(rows, [key])
    hot_values = [] if hot_keys is None else [value for (value,) in hot_keys.collect()]
    is_hot = F.col(key).isin(hot_values) | (F.isnull(key) & F.lit(None in hot_values))
    salt_buckets = F.when(is_hot, max(tasks, _MIN_SALT_BUCKETS)).otherwise(1)
    salted_key = F.concat_ws(":", "lane", key)
    salted = rows.withColumn(
        "lane", (F.monotonically_increasing_id() % salt_buckets).cast("int")
    )
    # Clustering rows by key improves compression and CPU cache locality during the join.
    salted = (
        salted.repartition(tasks, salted_key)
        .sortWithinPartitions(F.hash(salted_key))
        .persist()
    )

    def join_lookup(lookup: DataFrame, left: DataFrame = salted) -> DataFrame:
        replicated = lookup.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        replicated = (
            replicated.withColumn("_slot", salted_key)
            .drop(key, "lane")
            .repartition(tasks, "_slot")
        )
        return left.join(
            replicated.hint("shuffle_hash"), salted_key == F.col("_slot"), "left"
        ).drop("_slot")

    try:
        # Spark only reuses the partitioning of a cache that has been materialized.
        salted.count()
        yield join_lookup
    finally:
        salted.unpersist()


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys that each exceed half an average shuffle partition, or None if none do.

    There are at most twice as many hot keys as partitions. They only affect the join strategy, so
    sampling about a hundred rows of each is precise enough. Checkpointing ensures that both join
    branches see the same keys.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    tasks = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, 100 / min_rows)
    counts = checkpoint(
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    )
    total_count, max_count = (
        counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    threshold = max(total_count / tasks / 2, min_rows * fraction)
    return (
        checkpoint(counts.filter(F.col("count") > threshold).select(*keys))
        if max_count > threshold
        else None
    )
