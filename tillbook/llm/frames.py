"""Column expressions and DataFrame transforms shared by corpus operators. None use Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import checkpoint

_HASH_RANGE = 1 << 53


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    for char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def split_into_words(text: Column) -> Column:
    """Split text into words. Splitting on a single character is much faster than using a regex."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_into_words(text)).cast("long")


def row_key() -> Column:
    """Build a key that distinguishes documents even if their ids are null or duplicated.

    The key sorts by id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once per row.

    A named column does not guarantee this: the optimizer may inline it into a lambda, where it is
    re-evaluated for every array element.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs_df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add multiple columns derived from a single expensive expression."""
    temp_col = unique_column_name(docs_df, "value")
    return (
        docs_df.withColumn(temp_col, expr)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    docs_df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results_df` on `row_key == join_key` and add columns derived from the match."""
    temp_col = unique_column_name(docs_df, "result")
    struct_df = checkpoint(results_df.select(F.struct("*").alias(temp_col)))
    joined_df = docs_df.join(struct_df, join_key == F.col(temp_col)["row_key"], "left")
    return joined_df.withColumns(derive_columns(F.col(temp_col))).drop(temp_col)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a sort-merge join that lets Spark split skewed keys across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Checkpointing ensures this when the lookup ends in an aggregation on the join keys.
    """
    return df.join(checkpoint(lookup_df).hint("merge"), join_keys, how)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest key hashes, regardless of partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    # Pre-filter by hash so that each task does not emit its own top `max_rows` rows.
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
