"""Generic data quality checks for keys and columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import IntegrityError
from tillbook.operators.joins import lookup_join, union_all
from tillbook.scratch import checkpoint


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError` with a few example rows if `violations` is not empty."""
    examples = violations.take(3)
    if examples:
        raise IntegrityError(f"{message}, such as {[row.asDict() for row in examples]}")


def find_key_violations(df: DataFrame, key: str, allow_null: bool = False) -> DataFrame:
    """Return duplicate or null key values with their `row_count` and `distinct_rows`.

    Nearly all keys are valid, so the first pass shuffles only key hashes. Full rows are compared
    only for candidate violations; a hash collision adds a little work but does not affect results.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    weight = F.expr(f"sum(if({key} IS NULL, 2, 1)) AS weight")
    candidates = checkpoint(
        hashed.groupBy("_hash").agg(weight).filter("weight > 1").select("_hash")
    )
    distinct_rows = (
        lookup_join(hashed, candidates, ["_hash"], "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    key_counts = distinct_rows.groupBy(key).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    if allow_null:
        return key_counts.filter(f"row_count > 1 AND {key} IS NOT NULL")
    return key_counts.filter(f"row_count > 1 OR {key} IS NULL")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its min and max as strings.

    Each column is scanned separately, so it is grouped and ordered in its native type. With
    Parquet column pruning, each column is still read only once.
    """
    return union_all(
        df.groupBy(F.col(name).alias("value"))
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            f"'{name}' AS column_name",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_count",
            "count(value) AS distinct_count",
            "string(min(value)) AS min_value",
            "string(max(value)) AS max_value",
        )
        for name in columns
    )
