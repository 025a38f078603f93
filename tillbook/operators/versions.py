"""Deduplicate redelivered records to the latest version of each id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts highest per key. Nulls sort lowest.

    Uses an aggregate instead of a window, so an id that is resent millions of times is reduced
    before the shuffle. Applying it to previous results plus new rows matches a full recompute.
    """
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("winner"), *aggregates
    )
    return latest.select(*keys, "winner.*", *latest.columns[len(keys) + 1 :])
