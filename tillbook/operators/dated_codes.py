"""Point-in-time lookup of each sale's location from its store code and date.

Effective-dated mappings can overlap, nest and repeat, and a skewed code can have very many, so they
are never joined directly to sales. Each code's mappings are first reduced to disjoint validity
intervals, at most one per calendar day, and each sale is matched to the interval containing it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.calendar import DateSpan
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.joins import lookup_join
from tillbook.operators.sizing import broadcast_limit, fits_hash_join, measure_bytes
from tillbook.scratch import checkpoint

# Broadcasting intervals up to this size is far cheaper than shuffling all sales for the join.
_BROADCAST_BYTES = 64 << 20


def resolve_location_by_date(
    sales: DataFrame, mappings: DataFrame, span: DateSpan
) -> DataFrame:
    """Add `location_key` to feed rows within the span, or null if no mapping is in effect.

    `mappings` has `feed, code, location_key, valid_from, valid_to`. Bounds are inclusive, and null
    means unbounded. The latest `valid_from` takes precedence, with ties broken by the smallest key.
    A sale with a null date only matches a mapping that is unbounded at both ends.
    """
    start_date = span.first or "1970-01-01"
    num_days = (span.last - span.first).days + 1 if span.first else 0

    def day_offset_sql(date_column: str) -> str:
        return f"datediff({date_column}, DATE '{start_date}')"

    # Days are offsets from the start of the span. Null sale dates map to the day after its end.
    is_unbounded = "valid_from IS NULL AND valid_to IS NULL"
    ranges = mappings.selectExpr(
        *SOURCE_CODE_KEY,
        f"greatest({day_offset_sql('valid_from')}, 0) AS first_day",
        f"if({is_unbounded}, {num_days}, least({day_offset_sql('valid_to')}, {num_days - 1})) AS last_day",
        "struct(valid_from, ~location_key AS lowest_first, location_key) AS claim",
    )
    ranges = ranges.dropna(subset=SOURCE_CODE_KEY).filter("first_day <= last_day")
    boundaries = checkpoint(_index_range_boundaries(ranges))
    intervals = checkpoint(
        _build_validity_intervals(
            boundaries, _resolve_segment_locations(boundaries, num_days)
        )
    )

    threshold = broadcast_limit(sales.sparkSession)
    is_small = threshold >= 0 and measure_bytes(intervals) <= max(
        threshold, _BROADCAST_BYTES
    )
    join_options = {
        "is_small": is_small,
        "fits_tasks": is_small or fits_hash_join(intervals),
    }
    sale_day = f"coalesce({day_offset_sql('business_date')}, {num_days})"
    return (
        lookup_join(sales, intervals, SOURCE_CODE_KEY, "left", **join_options)
        .filter(f"({sale_day} BETWEEN first_day AND last_day) IS NOT FALSE")
        .select(*sales.columns, "location_key")
    )


def _index_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Return each range's highest-priority mapping twice, with `day` as its start and exclusive end.

    A code's location can only change on these days, so each starts a segment, indexed by `stretch`.
    """
    window = Window.partitionBy(*SOURCE_CODE_KEY).orderBy("day")
    return (
        ranges.groupBy(*SOURCE_CODE_KEY, "first_day", "last_day")
        .agg(F.max("claim").alias("claim"))
        .selectExpr("*", "explode(array(first_day, last_day + 1)) AS day")
        .withColumn("stretch", F.dense_rank().over(window) - 1)
    )


def _resolve_segment_locations(boundaries: DataFrame, num_days: int) -> DataFrame:
    """Return the location of the highest-priority mapping for each code and segment.

    A range is covered by its two outermost aligned blocks of each power-of-two size. Aggregating per
    block first avoids exploding every long range into one row for each segment it covers.
    """
    block_sizes = ", ".join(
        str(1 << level) for level in range((num_days + 1).bit_length())
    )
    return (
        boundaries.groupBy(*SOURCE_CODE_KEY, "first_day", "last_day", "claim")
        .agg(F.min("stretch").alias("start"), F.max("stretch").alias("stop"))
        .selectExpr("*", f"explode(array({block_sizes})) AS size")
        .selectExpr("*", "(start + size - 1) DIV size low", "stop DIV size - 1 high")
        .filter("low <= high")
        .selectExpr("*", "explode(array(low, high)) AS block")
        .groupBy(*SOURCE_CODE_KEY, "size", "block")
        .agg(F.max("claim").alias("claim"))
        .selectExpr(
            "*", "explode(sequence(block * size, block * size + size - 1)) AS stretch"
        )
        .groupBy(*SOURCE_CODE_KEY, "stretch")
        .agg(F.max("claim")["location_key"].alias("location_key"))
    )


def _build_validity_intervals(
    boundaries: DataFrame, segment_locations: DataFrame
) -> DataFrame:
    """Merge each code's consecutive segments with the same location, or none, into intervals.

    The first and last intervals are open-ended, with a null bound, so every day is in exactly one.
    """
    window = Window.partitionBy(*SOURCE_CODE_KEY).orderBy("day")
    same_location = F.col("location_key").eqNullSafe(F.lag("location_key").over(window))
    leading_interval = (
        "struct(NULL AS first_day, day - 1 AS last_day, NULL AS location_key)"
    )
    interval = "struct(day AS first_day, last_day, location_key)"
    return (
        boundaries.select(*SOURCE_CODE_KEY, "stretch", "day")
        .distinct()
        .join(segment_locations, [*SOURCE_CODE_KEY, "stretch"], "left")
        .withColumn("same_holder", same_location)
        .filter("stretch = 0 OR NOT same_holder")
        .withColumn("last_day", F.lead("day").over(window) - 1)
        .selectExpr(
            *SOURCE_CODE_KEY,
            "stretch",
            f"inline(array({leading_interval}, {interval}))",
        )
        .filter("stretch = 0 OR first_day IS NOT NULL")
        .drop("stretch")
    )
