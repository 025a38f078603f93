"""Model sales as a location factor times a day factor, fitted to both sets of marginal totals.

Given the day factors, each location factor is computed from that location's row. The day factors
are fitted by Newton's method, with each step solved by conjugate gradients. Every pass is one
aggregation returning a value per calendar day, so location data is never collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import ConvergenceError
from tillbook.functions.expressions import array_literal
from tillbook.operators.joins import lookup_join
from tillbook.operators.linear_solve import (
    LinearMap,
    conjugate_gradients,
    build_tree_solver,
)
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


def estimate_unobserved(daily_sales: DataFrame) -> DataFrame:
    """Impute `estimated_sales` for rows with null `net_sales` from rows where it is positive.

    `daily_sales` has one row per `location_key` and `business_date`, and is read three times. The
    factors reproduce the observed total of every location and date. A row is only estimated if
    observations connect its location to its date, since the product is otherwise not identifiable.
    """
    day_totals = sorted(
        daily_sales.dropna().groupBy("business_date").agg(F.sum("net_sales")).collect()
    )
    dates = array_literal((day for day, _ in day_totals), "date")
    date_index = daily_sales.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(dates).alias("slot", "business_date")
    )
    indexed_sales = lookup_join(daily_sales, date_index, ["business_date"])
    locations = checkpoint(
        indexed_sales.groupBy("location_key")
        .agg(
            F.expr("double(sum(net_sales)) AS total"),
            F.expr(
                "collect_list(slot) FILTER (WHERE net_sales IS NOT NULL) AS observed"
            ),
            F.expr("collect_list(slot) FILTER (WHERE net_sales IS NULL) AS wanted"),
        )
        .filter("total IS NOT NULL")
        .withColumn("observed", F.sort_array("observed"))
    )
    targets = np.array([float(total) for _, total in day_totals])
    day_tree, components = run_concurrently(
        daily_sales.sparkSession,
        lambda: _build_day_tree(indexed_sales.dropna(), targets),
        lambda: _find_day_components(locations, len(targets)),
    )
    day_factors = array_literal(
        _fit_day_factors(locations, targets, components, *day_tree), "double"
    )
    components = array_literal(components, "int")

    day_index = F.col("slot")
    location_factors = locations.select(
        "location_key",
        "wanted",
        _location_factor(day_factors).alias("size"),
        components[F.col("observed")[0]].alias("island"),
    )
    return (
        location_factors.withColumn("slot", F.explode("wanted"))
        .filter(components[day_index] == F.col("island"))
        .select(
            "location_key",
            dates[day_index].alias("business_date"),
            (F.col("size") * day_factors[day_index]).alias("estimated_sales"),
        )
    )


def _sum_over_observed_days(day_values: Column) -> Column:
    return F.aggregate(
        "observed", F.lit(0.0), lambda acc, day_index: acc + day_values[day_index]
    )


def _location_factor(day_factors: Column) -> Column:
    return F.try_divide("total", _sum_over_observed_days(day_factors))


def _sum_per_day(
    locations: DataFrame, value: Column, *aggregates: Column
) -> np.ndarray:
    """Aggregate `value` per day over the locations observed on that day."""
    location_days = locations.select("observed", value.alias("value")).selectExpr(
        "value",
        "inline(arrays_zip(observed, array_prepend(observed, -1))) AS (slot, earlier)",
    )
    rows = (
        location_days.filter("slot IS NOT NULL")
        .groupBy("slot")
        .agg(*aggregates)
        .collect()
    )
    return np.array(sorted(rows), dtype=float).reshape(-1, 1 + len(aggregates)).T[1:]


def _build_day_tree(
    observed: DataFrame, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's parent (the nearest earlier day sharing a location) and initial factor.

    Initial factors follow sales growth at the shared locations, so are close even with little overlap.
    """
    window = Window.partitionBy("location_key").orderBy("slot")
    lag_columns = {"earlier": F.lag("slot"), "earlier_sales": F.lag("net_sales")}
    edges = (
        observed.withColumns(
            {name: value.over(window) for name, value in lag_columns.items()}
        )
        .dropna()
        .groupBy("slot", "earlier")
        .agg(F.expr("double(sum(net_sales)) / double(sum(earlier_sales)) AS growth"))
        .groupBy("slot")
        .agg(F.max(F.struct("earlier", "growth")))
    )
    parents = np.arange(len(targets))
    day_factors = targets.copy()
    for day_index, (parent, growth) in sorted(edges.collect()):
        parents[day_index], day_factors[day_index] = (
            parent,
            day_factors[parent] * growth,
        )
    return parents, day_factors


def _fit_day_factors(
    locations: DataFrame,
    targets: np.ndarray,
    components: np.ndarray,
    parents: np.ndarray,
    day_factors: np.ndarray,
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        fitted, preconditioner = _linearize(locations, day_factors, parents)
        # A component's residuals sum to zero except for rounding error, which no step can remove.
        drift = (
            np.bincount(components, fitted)[components]
            / np.bincount(components, targets)[components]
        )
        residual = targets * drift - fitted
        error = np.abs(residual / fitted).max(initial=0)
        if error < _TOLERANCE:
            return day_factors
        tolerance = fitted * max(error * min(error, 0.01), _TOLERANCE / 100)
        hessian = _hessian_operator(locations, day_factors, fitted)
        step = conjugate_gradients(hessian, preconditioner, residual, tolerance)
        day_factors = day_factors * np.exp(step * _safe_step_size(locations, step))
    raise ConvergenceError(f"the day totals are still off by {error:.1e}")


def _linearize(
    locations: DataFrame, day_factors: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, LinearMap]:
    """Return fitted day totals and a preconditioner that inverts the Hessian along the day tree.

    Without preconditioning, a chain of short-lived locations would need one iteration per edge.
    """
    location_factor = _location_factor(array_literal(day_factors, "double"))
    coupling = F.expr("value.size * value.size / value.total")
    follows_parent = F.col("earlier") == array_literal(parents, "int")[F.col("slot")]
    aggregates = (
        F.sum("value.size"),
        F.sum(coupling),
        F.sum(coupling * follows_parent.cast("int")),
    )
    factor_sums, self_coupling, parent_coupling = _sum_per_day(
        locations, F.struct(location_factor.alias("size"), "total"), *aggregates
    )
    fitted = day_factors * factor_sums
    edge_weights = day_factors * day_factors[parents] * parent_coupling
    return fitted, build_tree_solver(
        fitted - (edge_weights > 0) * day_factors**2 * self_coupling,
        parents,
        edge_weights,
    )


def _hessian_operator(
    locations: DataFrame, day_factors: np.ndarray, fitted: np.ndarray
) -> LinearMap:
    """Return the linear map from a change in log day factors to the change in fitted day totals."""
    exposure = _sum_over_observed_days(array_literal(day_factors, "double"))

    def apply_hessian(delta: np.ndarray) -> np.ndarray:
        exposure_delta = _sum_over_observed_days(
            array_literal(day_factors * delta, "double")
        )
        factor_decrease = F.col("total") * exposure_delta / F.pow(exposure, 2)
        return (
            fitted * delta
            - day_factors * _sum_per_day(locations, factor_decrease, F.sum("value"))[0]
        )

    return apply_hessian


def _safe_step_size(locations: DataFrame, step: np.ndarray) -> float:
    """Return a step size guaranteed to improve the fit, based on the step's range per location."""
    if np.ptp(step) <= 1:
        return 1.0
    day_steps = array_literal(step, "double")
    observed_steps = F.transform("observed", lambda day_index: day_steps[day_index])
    (max_range,) = locations.agg(
        F.max(F.array_max(observed_steps) - F.array_min(observed_steps))
    ).first()
    return 1.0 if max_range <= 1 else np.log1p(max_range) / max_range


def _find_day_components(locations: DataFrame, num_days: int) -> np.ndarray:
    """Label each day with the earliest day connected to it through shared locations."""
    labels = np.arange(num_days)
    while True:
        current_labels = array_literal(labels, "int")
        observed_labels = F.array_distinct(
            F.transform("observed", lambda day_index: current_labels[day_index])
        )
        merges = (
            locations.select(observed_labels.alias("touched"))
            .selectExpr("touched", "array_min(touched) AS lowest")
            .selectExpr("explode(touched) AS label", "lowest")
            .filter("lowest < label")
            .groupBy("label")
            .min("lowest")
            .collect()
        )
        if not merges:
            return labels
        for label, min_label in merges:
            labels[label] = min_label
        while (labels != labels[labels]).any():
            labels = labels[labels]
