"""Monetary expressions. Sums stay decimal; only ratios use doubles, and they are computed last."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_AMOUNT_TYPE = "decimal(13,2)"
MONEY_TYPE = "decimal(23,2)"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, the type used for all totals."""
    return _to_column(amount).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(_to_column(value), F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return to_money(F.sum(_to_column(amount)))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return zero_if_null(total(amount))


def tally(count: Column | str) -> Column:
    """Return the sum of the counts, or zero if there are none."""
    return zero_if_null(F.sum(_to_column(count)))


def _sum_sql(name: str) -> str:
    # Filter out nulls: Spark rewrites a wide decimal's aggregation buffer even for a null input,
    # and unioned facts are mostly null.
    return f"sum({name}) FILTER (WHERE {name} IS NOT NULL)"


def partial_sums(*columns: str) -> list[Column]:
    """Sum columns of any numeric type, preserving their names for re-aggregation."""
    return [F.expr(f"{_sum_sql(name)} AS {name}") for name in columns]


def totals(*columns: str) -> list[Column]:
    """Compute the `total` of each column, preserving its name for re-aggregation."""
    return [
        F.expr(f"cast({_sum_sql(name)} AS {MONEY_TYPE}) AS {name}") for name in columns
    ]


def tallies(*columns: str) -> list[Column]:
    """Sum each count column, defaulting to zero and preserving its name for re-aggregation."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def prime_cost(cogs: Column | str = "cogs", labor: Column | str = "labor") -> Column:
    """Return COGS plus labor. A single null counts as zero; if both are null, return null."""
    cogs, labor = _to_column(cogs), _to_column(labor)
    return F.coalesce(cogs + labor, cogs, labor)


def prime_cost_ratio(
    cogs: Column | str = "cogs",
    labor: Column | str = "labor",
    net_sales: Column | str = "net_sales",
) -> Column:
    """Return prime cost as a fraction of point-of-sale net sales. Apply only to aggregated sums."""
    return ratio(prime_cost(cogs, labor), net_sales)


def exact_ratio_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Build exact sort keys for the ratio of two money columns. The denominator must be positive.

    Distinct ratios can round to the same double. Distinct ratios of 23-digit amounts differ within
    46 decimal places, so the keys are successive long-division steps of 14, 14 and 20 places.
    """
    divisor = f"cast({denominator} * 100 AS decimal(23,0))"
    scale = f"{10**14}BD"
    dividend = f"(cast({numerator} * 100 AS decimal(24,0)) * {scale})"
    keys = []
    for _ in range(2):
        keys.append(f"cast({dividend} / {divisor} AS decimal(38,0))")
        dividend = f"(({dividend} - {keys[-1]} * {divisor}) * {scale})"
    return [F.expr(key) for key in (*keys, f"{dividend} / {divisor}")]
