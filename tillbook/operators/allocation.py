"""Pro rata allocation, with shares that sum exactly to the allocated amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_money
from tillbook.operators.joins import lookup_join, null_safe_join
from tillbook.operators.ordering import with_running_total
from tillbook.scratch import checkpoint


def allocate(
    df: DataFrame, pools: DataFrame, period_col: str, key_col: str, weight_col: str
) -> DataFrame:
    """Add each row's `share` of its period's `amount` in `pools`, using positive monetary weights.

    Cumulative rounding keeps each share within a cent of its exact value and preserves the total.
    A period's rows may span multiple partitions. Periods without a pool get shares of 0.
    """
    running_totals = checkpoint(
        with_running_total(df, [period_col, key_col], weight_col, "through")
    )
    period_totals = running_totals.groupBy(period_col).agg(
        F.expr(f"min(through - {weight_col}) AS before"),
        F.sum(weight_col).alias("whole"),
    )
    period_totals = checkpoint(
        null_safe_join(period_totals, pools, [period_col], "left")
    )

    def cumulative_cents_sql(running_weight: str) -> str:
        cumulative_weight = f"cast(({running_weight} - before) * 100 AS decimal(19,0))"
        total_weight = "cast(whole * 100 AS decimal(19,0))"
        return f"(cast(coalesce(amount, 0) * 100 AS decimal(18,0)) * {cumulative_weight}) DIV {total_weight}"

    share = to_money(
        f"({cumulative_cents_sql('through')} - {cumulative_cents_sql(f'through - {weight_col}')}) * 0.01"
    )
    joined = lookup_join(running_totals, period_totals, [period_col], null_safe=True)
    return joined.select(*df.columns, share.alias("share"))
