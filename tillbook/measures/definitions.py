"""Measure definitions. Base measures aggregate a fact column; derived measures combine others."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import trailing_start, week_start
from tillbook.functions.money import prime_cost_ratio, ratio, tally, total

# Flag column names for the date spans that a measure can cover.
VISIBLE_DAYS = "is_visible"
CURRENT_WEEK = "in_current_week"
TRAILING_PERIOD = "in_trailing_period"


@dataclass(frozen=True)
class BaseMeasure:
    """An aggregate of one additive fact column over one of the three date spans.

    `aggregate` receives partial sums. If `by_week` is set, they are also grouped by `fact_week`.
    """

    column: str
    aggregate: Callable[[Column], Column] = total
    span: str = VISIBLE_DAYS
    by_week: bool = False


@dataclass(frozen=True)
class DerivedMeasure:
    """A measure computed by applying `formula` to the measures named in `inputs`."""

    formula: Callable[..., Column]
    inputs: tuple[str, ...]


Catalog = Mapping[str, BaseMeasure | DerivedMeasure]


def _weeks_with_value(value: Column) -> Column:
    return F.count_distinct(F.when(value.isNotNull(), F.col("fact_week"))).cast("int")


def _dated_total(value: Column) -> Column:
    return total(F.when(F.isnotnull("fact_week"), value))


MEASURES: Catalog = {
    "transactions": BaseMeasure("transactions", tally),
    "net_sales": BaseMeasure("net_sales"),
    "cogs": BaseMeasure("cogs"),
    "labor": BaseMeasure("labor"),
    "prime_cost_pct": DerivedMeasure(prime_cost_ratio, ("cogs", "labor", "net_sales")),
    "dated_sales": BaseMeasure("net_sales", _dated_total, by_week=True),
    "trading_weeks": BaseMeasure("net_sales", _weeks_with_value, by_week=True),
    "avg_weekly_sales": DerivedMeasure(ratio, ("dated_sales", "trading_weeks")),
    "anchor_date": BaseMeasure("anchor_date", F.max, CURRENT_WEEK),
    "current_week_start": DerivedMeasure(week_start, ("anchor_date",)),
    "current_week_transactions": BaseMeasure("transactions", tally, CURRENT_WEEK),
    "current_week_sales": BaseMeasure("net_sales", total, CURRENT_WEEK),
    "trailing_sales": BaseMeasure("net_sales", total, TRAILING_PERIOD),
    "trailing_weeks": BaseMeasure(
        "net_sales", _weeks_with_value, TRAILING_PERIOD, by_week=True
    ),
    # The 28-day window overlaps five weeks unless the anchor date is a Sunday, so constant sales of
    # 100 a day average 700 on Sundays and 560 on other days.
    "rolling_4_week_avg": DerivedMeasure(ratio, ("trailing_sales", "trailing_weeks")),
}


def add_span_flags(df: DataFrame) -> DataFrame:
    """Add `fact_week` and flag the spans containing `business_date`, relative to `anchor_date`."""
    business_date = F.col("business_date")
    anchor_date = F.col("anchor_date")
    return df.withColumns(
        {
            "fact_week": week_start(business_date),
            CURRENT_WEEK: week_start(business_date) == week_start(anchor_date),
            TRAILING_PERIOD: business_date.between(
                trailing_start(anchor_date), anchor_date
            ),
        }
    )


def aggregate_measures(
    flagged_facts: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str],
    catalog: Catalog = MEASURES,
) -> DataFrame:
    """Compute measures from facts or partial totals flagged by `add_span_flags`."""

    def build_measure_expr(name: str) -> Column:
        measure = catalog[name]
        if isinstance(measure, DerivedMeasure):
            return measure.formula(*map(build_measure_expr, measure.inputs))
        return measure.aggregate(F.expr(f"if({measure.span}, {measure.column}, NULL)"))

    return flagged_facts.groupBy(*group_cols).agg(
        *(build_measure_expr(name).alias(name) for name in measures)
    )


def resolve_base_measures(names: Sequence[str], catalog: Catalog) -> set[BaseMeasure]:
    """Recursively resolve measure names to the base measures they depend on."""
    base_measures = set()
    for name in names:
        if name not in catalog:
            raise ValueError(
                f"unknown measure {name!r}; choose from {', '.join(catalog)}"
            )
        measure = catalog[name]
        is_base = isinstance(measure, BaseMeasure)
        base_measures |= (
            {measure} if is_base else resolve_base_measures(measure.inputs, catalog)
        )
    return base_measures
