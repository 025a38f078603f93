"""Weekly sales forecasts: a location's baseline level times a seasonal sales index.

A week's index is the median, across locations, of sales relative to each location's median week.
The baseline is the median of a location's recent seasonally adjusted sales. Medians are robust to
data entry errors and bursts of resent data without capping outliers. The baseline window and the
weight of last year's seasonality are selected by backtesting on the same history.
"""

import datetime
import math
from collections.abc import Sequence
from itertools import product
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import array_literal, date_literal
from tillbook.functions.money import to_money
from tillbook.scratch import checkpoint

# Parameter grid for the backtest. The first value of each is the default if there are no results.
_BASELINE_WINDOW_WEEKS = (26, 13, 8, 4)
_SEASONAL_WEIGHTS = (0.0, 0.5, 1.0)
_WEEKS_PER_YEAR = 52


def forecast_weeks(
    weekly_sales: DataFrame, first_week: datetime.date | None, horizon: int
) -> DataFrame:
    """Return a `forecast` per location and `week_start_date` for `horizon` weeks from `first_week`.

    `weekly_sales` has `net_sales` per `location_key` and `week_start_date`. Training uses only earlier
    weeks with positive sales, which a location must have in each of the last `horizon` weeks.
    Medians and decimal sums keep the results deterministic.
    """
    start = date_literal(first_week)
    age = (F.datediff(start, "week_start_date") / 7).cast("int").alias("age")
    history = weekly_sales.select("location_key", age, "net_sales").filter(
        "age > 0 AND net_sales > 0"
    )
    median_sales = F.median("net_sales").over(Window.partitionBy("location_key"))
    history = checkpoint(history.withColumn("usual", median_sales))
    sales_index = _compute_weekly_sales_index(history)

    param_grid = list(product(_BASELINE_WINDOW_WEEKS, _SEASONAL_WEIGHTS))
    backtest = _build_candidate_forecasts(
        history,
        sales_index,
        range(horizon, _WEEKS_PER_YEAR // 2, horizon),
        param_grid,
        horizon,
    )
    errors = (
        backtest.join(history, ["location_key", "age"])
        .groupBy("weeks", "share")
        .agg(F.sum(to_money("abs(forecast - net_sales)")))
    )
    error_by_params = {
        (weeks, weight): error for weeks, weight, error in errors.collect()
    }
    best_params = min(param_grid, key=lambda params: error_by_params.get(params, 0))
    return _build_candidate_forecasts(
        history, sales_index, [0], [best_params], horizon
    ).select(
        "location_key",
        F.date_sub(start, 7 * F.col("age")).alias("week_start_date"),
        "forecast",
    )


def _compute_weekly_sales_index(history: DataFrame) -> dict[int, float]:
    """Return the sales index by age in weeks. Rounding limits the distinct values the median buffers."""
    median_log_ratio = F.median(F.expr("round(ln(net_sales / usual), 3)"))
    return {
        age: math.exp(log_ratio)
        for age, log_ratio in history.groupBy("age").agg(median_log_ratio).collect()
    }


def _build_candidate_forecasts(
    history: DataFrame,
    sales_index: dict[int, float],
    origins: Sequence[int],
    param_grid: Sequence[tuple[int, float]],
    horizon: int,
) -> DataFrame:
    """Forecast `horizon` weeks per origin and parameter set, using the weeks before that origin."""
    index_by_age = array_literal(
        (sales_index.get(age, 1) for age in range(_WEEKS_PER_YEAR + 1)), "double"
    )
    baselines = (
        history.withColumn("origin", F.explode(array_literal(origins, "int")))
        .withColumn(
            "weeks", F.explode(array_literal({weeks for weeks, _ in param_grid}, "int"))
        )
        .filter(f"age > origin AND age <= origin + greatest(weeks, {horizon})")
        .groupBy("location_key", "origin", "weeks")
        .agg(
            F.median(F.col("net_sales") / F.get(index_by_age, "age")).alias("level"),
            F.expr(f"count_if(age <= origin + {horizon}) = {horizon} AS is_trading"),
        )
        .filter("is_trading")
    )
    index_forecasts = ", ".join(
        f"({origin}, {weeks}, {weight}D, {age}, {_forecast_sales_index(sales_index, origin, age, weight, horizon)}D)"
        for origin, (weeks, weight) in product(origins, param_grid)
        for age in range(origin, origin - horizon, -1)
    )
    columns = "origin, weeks, share, age, outlook"
    index_forecasts = history.sparkSession.sql(
        f"VALUES {index_forecasts} AS outlooks ({columns})"
    )
    forecasts = baselines.join(F.broadcast(index_forecasts), ["origin", "weeks"])
    return forecasts.withColumn("forecast", F.col("level") * F.col("outlook"))


def _forecast_sales_index(
    sales_index: dict[int, float],
    origin: int,
    age: int,
    weight: float,
    window_weeks: int,
) -> float:
    """Scale the median index before the origin by last year's seasonal ratio, damped by `weight`."""

    def trailing_median(week: int) -> float | None:
        values = [
            sales_index[age]
            for age in range(week + 1, week + window_weeks + 1)
            if age in sales_index
        ]
        return median(values) if values else None

    last_year_base = trailing_median(origin + _WEEKS_PER_YEAR)
    last_year_target = sales_index.get(age + _WEEKS_PER_YEAR)
    return (trailing_median(origin) or 1.0) * (
        last_year_target / last_year_base
        if last_year_base and last_year_target
        else 1.0
    ) ** weight
