"""Batch evaluation of measures for a table of saved slicer settings.

Filters and locations can both be large, so they are never cross-joined. Each filter selects one
scope: a location, a brand and region, a brand, a region or all locations. Facts are aggregated by
scope and day, and each distinct combination of scope and dates looks up a fixed number of totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_trailing_days, trailing_start, week_start
from tillbook.functions.expressions import date_literal
from tillbook.functions.money import (
    to_money,
    zero_if_null,
    prime_cost_ratio,
    tallies,
    totals,
)
from tillbook.measures.definitions import aggregate_measures, add_span_flags
from tillbook.model import AMOUNT_COLUMNS, StarModel
from tillbook.operators.calendar import DateSpan
from tillbook.operators.joins import lookup_join, null_safe_join, union_all
from tillbook.operators.sizing import fits_broadcast
from tillbook.scratch import checkpoint

# A null scope column is a wildcard. Location-level scopes have a null brand and region.
_SCOPE_COLUMNS = ["location_key", "brand", "region"]
_METRIC_COLUMNS = ["transactions", *AMOUNT_COLUMNS]


def measures_per_filter(model: StarModel, filters: DataFrame) -> DataFrame:
    """Compute transactions, net sales, COGS, labor and prime cost ratio for each filter.

    A range total is the running total at its end minus the one before its start. Days are indexed
    from 1 and clamped to the calendar, so the number of boundaries per scope is limited by the
    calendar length, not the filter count. Undated facts use day 0, which only undated filters include.
    """
    first_date, last_date = map(date_literal, model.span)

    def to_day_index(date: Column) -> Column:
        return F.datediff(date, first_date) + 1

    def clamp_to_calendar(day_index: Column) -> Column:
        return F.least(
            F.greatest(day_index, F.lit(0)), zero_if_null(to_day_index(last_date))
        )

    has_dates = F.isnotnull("date_from") | F.isnotnull("date_to")
    boundaries = {
        "before": F.when(
            has_dates, clamp_to_calendar(to_day_index(F.col("date_from")) - 1)
        ).otherwise(-1),
        "through": clamp_to_calendar(to_day_index(F.coalesce("date_to", last_date))),
    }
    scoped_filters = checkpoint(
        _resolve_filter_scopes(model, filters.withColumns(boundaries), list(boundaries))
    )
    requested_days = scoped_filters.filter("is_consistent").select(
        *_SCOPE_COLUMNS, F.explode(F.array(*boundaries)).alias("day")
    )
    aggregates = [*tallies("transactions"), *totals(*AMOUNT_COLUMNS)]
    daily_totals = _scope_totals(model, model.postings, "business_date", aggregates)
    daily_totals = daily_totals.withColumn(
        "day", zero_if_null(to_day_index(F.col("business_date")))
    )
    running_totals = checkpoint(
        _running_totals(daily_totals, requested_days.distinct())
    )

    can_broadcast = fits_broadcast(running_totals)
    for boundary in boundaries:
        boundary_totals = running_totals.withColumnsRenamed(
            {"day": boundary, "so_far": f"up_to_{boundary}"}
        )
        join_keys = [*_SCOPE_COLUMNS, boundary]
        scoped_filters = lookup_join(
            scoped_filters,
            boundary_totals,
            join_keys,
            "left",
            null_safe=True,
            is_small=can_broadcast,
        )

    def compute_range_total(name: str) -> Column:
        has_value = (
            f"is_consistent AND up_to_through.{name}_days > up_to_before.{name}_days"
        )
        return F.expr(
            f"if({has_value}, up_to_through.{name} - up_to_before.{name}, NULL)"
        )

    amounts = (
        to_money(compute_range_total(name)).alias(name) for name in AMOUNT_COLUMNS
    )
    transactions = zero_if_null(compute_range_total("transactions")).alias(
        "transactions"
    )
    results = scoped_filters.select("filter_id", transactions, *amounts)
    return results.withColumn("prime_cost_pct", prime_cost_ratio())


def current_week_per_filter(model: StarModel, filters: DataFrame) -> DataFrame:
    """Compute net sales for the full week containing each filter's latest calendar date."""

    def compute_weekly_sales(requested_weeks: DataFrame) -> DataFrame:
        weekly_totals = _scope_totals(
            model, model.dated_sales, "week_start_date", totals("net_sales")
        )
        return null_safe_join(
            weekly_totals, requested_weeks, requested_weeks.columns, "left_semi"
        )

    filters = filters.withColumn(
        "week_start_date", week_start(_anchor_date(model.span))
    )
    return _evaluate_filters(
        model, filters, ["week_start_date"], compute_weekly_sales
    ).selectExpr("filter_id", "week_start_date AS current_week_start", "net_sales")


def rolling_average_per_filter(model: StarModel, filters: DataFrame) -> DataFrame:
    """Compute the rolling four-week average as of each filter's latest calendar date."""

    def compute_rolling_average(anchors: DataFrame) -> DataFrame:
        daily_totals = _scope_totals(
            model, model.dated_sales, "business_date", totals("net_sales")
        )
        trailing_days = anchors.withColumn(
            "business_date", explode_trailing_days("anchor_date")
        )
        sales = null_safe_join(
            daily_totals, trailing_days, [*_SCOPE_COLUMNS, "business_date"]
        )
        measures = ["trailing_weeks", "rolling_4_week_avg"]
        return aggregate_measures(add_span_flags(sales), measures, anchors.columns)

    period_start = F.greatest(
        trailing_start("anchor_date"), date_literal(model.span.first)
    )
    filters = filters.withColumn("anchor_date", _anchor_date(model.span))
    return _evaluate_filters(
        model, filters, ["anchor_date"], compute_rolling_average
    ).select(
        "filter_id",
        "anchor_date",
        zero_if_null(F.datediff("anchor_date", period_start) + 1).alias("period_days"),
        zero_if_null("trailing_weeks").alias("weeks"),
        "rolling_4_week_avg",
    )


def _anchor_date(span: DateSpan) -> Column:
    if span.last is None:
        return date_literal(None)
    latest_date = F.least("date_to", date_literal(span.last))
    return F.when(
        latest_date >= F.greatest("date_from", date_literal(span.first)), latest_date
    )


def _resolve_filter_scopes(
    model: StarModel, filters: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Return each filter's scope and dates, and whether its brand and region match its location."""
    location_lookup = model.locations.selectExpr(
        "location_key", "brand its_brand", "region its_region"
    )
    return lookup_join(filters, location_lookup, ["location_key"], "left").selectExpr(
        "filter_id",
        "location_key",
        "if(location_key IS NULL, brand, NULL) AS brand",
        "if(location_key IS NULL, region, NULL) AS region",
        *dates,
        """location_key IS NULL OR (coalesce(brand, its_brand) <=> its_brand
               AND coalesce(region, its_region) <=> its_region) AS is_consistent""",
    )


def _evaluate_filters(
    model: StarModel,
    filters: DataFrame,
    dates: Sequence[str],
    compute_measures: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `compute_measures` on the distinct scopes and dates, and join the results to filters."""
    scoped_filters = _resolve_filter_scopes(model, filters, dates)
    key_cols = [*_SCOPE_COLUMNS, *dates]
    results = compute_measures(
        scoped_filters.filter("is_consistent").select(*key_cols).distinct()
    )
    results = checkpoint(results.withColumn("is_consistent", F.lit(True)))
    return lookup_join(
        scoped_filters, results, [*key_cols, "is_consistent"], "left", null_safe=True
    )


def _scope_totals(
    model: StarModel, facts: DataFrame, period_col: str, aggregates: list[Column]
) -> DataFrame:
    location_totals = model.totals(facts, ["location_key", period_col], *aggregates)
    brand_region_totals = (
        location_totals.join(
            model.locations.select(*_SCOPE_COLUMNS), "location_key", "left"
        )
        .groupBy("brand", "region", period_col)
        .agg(*aggregates)
    )
    # Deduplicate the grouping sets so that a null brand or region is not double-counted.
    grouping_sets = """inline(array_distinct(array(
        struct(brand, region),
        struct(brand, string(NULL) AS region),
        struct(string(NULL) AS brand, region),
        struct(string(NULL) AS brand, string(NULL) AS region))))"""
    rollup_totals = (
        brand_region_totals.selectExpr("* EXCEPT (brand, region)", grouping_sets)
        .groupBy("brand", "region", period_col)
        .agg(*aggregates)
    )
    return union_all([location_totals, rollup_totals])


def _running_totals(daily: DataFrame, asked: DataFrame) -> DataFrame:
    """Return running totals as `so_far` for each scope and day in `asked`, dropping other scopes.

    Counts of non-null days distinguish a zero total from missing data.
    """
    # Avoid a semi join: Spark would push it into each union branch and scan the facts per branch.
    scoped_daily = null_safe_join(
        daily, asked.select(*_SCOPE_COLUMNS).distinct(), _SCOPE_COLUMNS
    )
    window = Window.partitionBy(*_SCOPE_COLUMNS).orderBy("day")
    running_totals = F.struct(
        *(
            zero_if_null(F.sum(name).over(window)).alias(name)
            for name in _METRIC_COLUMNS
        ),
        *(F.count(name).over(window).alias(f"{name}_days") for name in _METRIC_COLUMNS),
    )
    combined = union_all([scoped_daily, asked.withColumn("is_asked", F.lit(True))])
    return (
        combined.withColumn("so_far", running_totals)
        .filter("is_asked")
        .select(*asked.columns, "so_far")
    )
