"""Evaluate measures for all cells of a report in a single query plan.

A cell is one combination of grouping column values. Its visible days are its calendar dates that
match the date slicer, and the latest of them is its anchor date. The current week and the trailing
period are relative to the anchor date and can extend beyond the date slicer; the location slicer
always applies. The anchor date does not depend on sales, so a store closed this week has no value.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import TRAILING_DAYS, trailing_start, week_start
from tillbook.functions.expressions import array_literal, date_literal
from tillbook.functions.money import partial_sums
from tillbook.measures.definitions import (
    MEASURES,
    TRAILING_PERIOD,
    VISIBLE_DAYS,
    BaseMeasure,
    Catalog,
    aggregate_measures,
    resolve_base_measures,
    add_span_flags,
)
from tillbook.model import StarModel
from tillbook.operators.calendar import DateSpan, date_span
from tillbook.operators.joins import lookup_join, union_all


@dataclass(frozen=True)
class Slicers:
    """A report's filter predicates on the location and calendar dimensions."""

    locations: Column | str | None = None
    dates: Column | str | None = None


def evaluate(
    model: StarModel,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
    slicers: Slicers = Slicers(),
    *,
    keep_empty: bool = False,
    catalog: Catalog = MEASURES,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cell, with `group_cols` followed by the requested measures.

    `group_cols` may mix location and calendar columns; pass an extended `calendar` to group or
    filter by fiscal periods. Undated facts have null calendar columns and are excluded by any date
    slicer. Set `keep_empty` to include cells without facts.
    """
    base_measures = resolve_base_measures(measures, catalog)
    spans = {measure.span for measure in base_measures}
    fact_cols = sorted(
        {measure.column for measure in base_measures} - {"anchor_date"}
    ) or ["transactions"]
    aggregates = partial_sums(*fact_cols)

    model = _slice_locations(model, slicers)
    facts = _facts_for_columns(model, set(fact_cols))
    location_cols = [name for name in group_cols if name in model.locations.columns]
    period_cols = [name for name in group_cols if name not in location_cols]

    if period_cols or slicers.dates is not None:
        visible_days = _visible_days(
            model.calendar if calendar is None else calendar, slicers
        )
        cell_dates = expand_cell_dates(
            visible_days, period_cols, past_slicer=spans != {VISIBLE_DAYS}
        )
        if slicers.dates is None:
            cell_dates = union_all(
                [cell_dates, model.spark.sql(f"SELECT true AS {VISIBLE_DAYS}")]
            )
        totals = _totals_per_day(
            model, facts, location_cols, aggregates, cell_dates, keep_empty
        )
    else:
        totals = _totals_per_span(
            model, facts, location_cols, aggregates, base_measures, keep_empty
        )
    return aggregate_measures(totals, measures, group_cols, catalog)


def slice_facts(model: StarModel, facts: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter facts by the slicers and join them to locations, for transaction drill-through."""
    if slicers.dates is not None:
        visible_days = _visible_days(model.calendar, slicers).selectExpr(
            "calendar_date AS business_date"
        )
        facts_in_range = facts.filter(
            date_span(visible_days, "business_date").contains_facts()
        )
        facts = lookup_join(
            facts_in_range, visible_days, ["business_date"], "left_semi"
        )
    return _slice_locations(model, slicers).place(facts)


def current_week_slicers(model: StarModel, slicers: Slicers) -> Slicers:
    """Return the slicers with the date filter set to the full week of the latest selected date."""
    latest_week = date_span(
        _visible_days(model.calendar, slicers), "week_start_date"
    ).last
    return replace(slicers, dates=F.col("week_start_date") == date_literal(latest_week))


def expand_cell_dates(
    visible_days: DataFrame, period_cols: Sequence[str], past_slicer: bool = True
) -> DataFrame:
    """Return one row per cell and `business_date` it covers, with `anchor_date` and `is_visible`."""
    cells = visible_days.groupBy(*period_cols).agg(
        F.collect_set("calendar_date").alias("days"),
        F.max("calendar_date").alias("anchor_date"),
    )
    cell_dates = F.col("days")
    if past_slicer:
        week_end = F.date_add(week_start("anchor_date"), 6)
        cell_dates = F.array_union(
            cell_dates, F.sequence(trailing_start("anchor_date"), week_end)
        )
    return cells.select(
        *period_cols,
        "anchor_date",
        F.size("days").alias("visible_days"),
        F.posexplode(cell_dates),
    ).selectExpr(
        *period_cols,
        "anchor_date",
        "col AS business_date",
        f"pos < visible_days AS {VISIBLE_DAYS}",
    )


def _facts_for_columns(model: StarModel, columns: set[str]) -> DataFrame:
    """Return sales, costs or both, as `columns` requires, to avoid scanning unused feeds."""
    if columns <= set(model.sales.columns):
        return model.sales
    return model.costs if columns <= set(model.costs.columns) else model.postings


def _slice_locations(model: StarModel, slicers: Slicers) -> StarModel:
    if slicers.locations is None:
        return model
    return model.with_locations(model.locations.filter(slicers.locations))


def _visible_days(calendar: DataFrame, slicers: Slicers) -> DataFrame:
    return calendar if slicers.dates is None else calendar.filter(slicers.dates)


def _placeholder_rows(
    model: StarModel, location_cols: list[str], business_date: Column
) -> DataFrame:
    """Build rows without amounts so that every location group appears in the result."""
    return (
        model.locations.select(*location_cols)
        .distinct()
        .withColumn("business_date", business_date)
    )


def _lookback_span(anchor_date: datetime.date | None, spans: set[str]) -> DateSpan:
    """Return the trailing period if a measure needs it, otherwise the current week to date."""
    if anchor_date is None:
        return DateSpan(None, None)
    lookback_days = (
        TRAILING_DAYS - 1 if TRAILING_PERIOD in spans else anchor_date.weekday()
    )
    return DateSpan(anchor_date - datetime.timedelta(lookback_days), anchor_date)


def _totals_per_span(
    model: StarModel,
    facts: DataFrame,
    location_cols: list[str],
    aggregates: list[Column],
    base_measures: set[BaseMeasure],
    keep_empty: bool,
) -> DataFrame:
    """Pre-aggregate facts by date span when all cells are anchored on the last calendar date."""
    spans = {measure.span for measure in base_measures}
    anchor_date = date_literal(None if spans == {VISIBLE_DAYS} else model.span.last)
    constant_cols = {"anchor_date": anchor_date, VISIBLE_DAYS: F.lit(True)}
    if VISIBLE_DAYS not in spans:
        facts = facts.filter(_lookback_span(model.span.last, spans).contains_facts())
    needs_week = " OR ".join(
        sorted(measure.span for measure in base_measures if measure.by_week)
    )
    flagged_facts = add_span_flags(facts.withColumns(constant_cols)).withColumn(
        "fact_week", F.expr(f"if({needs_week or 'false'}, fact_week, NULL)")
    )
    grain = [*location_cols, "fact_week", *sorted(spans - {VISIBLE_DAYS})]
    totals = model.totals(flagged_facts, grain, *aggregates).withColumns(constant_cols)
    if not keep_empty:
        return totals
    placeholders = _placeholder_rows(model, location_cols, anchor_date)
    return union_all([totals, add_span_flags(placeholders.withColumns(constant_cols))])


def _totals_per_day(
    model: StarModel,
    facts: DataFrame,
    location_cols: list[str],
    aggregates: list[Column],
    cell_dates: DataFrame,
    keep_empty: bool,
) -> DataFrame:
    """Pre-aggregate facts by day and join each total to every cell that covers its date."""
    min_date, max_date, anchor_dates = cell_dates.selectExpr(
        "min(business_date)", "max(business_date)", "collect_set(anchor_date)"
    ).first()
    is_undated = F.isnull("business_date") & F.isnull("month_start")
    facts = facts.filter(DateSpan(min_date, max_date).contains_facts() | is_undated)
    daily_totals = model.totals(facts, [*location_cols, "business_date"], *aggregates)
    if keep_empty:
        exploded_anchors = F.explode(array_literal(anchor_dates, "date"))
        daily_totals = union_all(
            [daily_totals, _placeholder_rows(model, location_cols, exploded_anchors)]
        )
    return add_span_flags(
        lookup_join(daily_totals, cell_dates, ["business_date"], null_safe=True)
    )
