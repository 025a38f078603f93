"""Dependent rounding of probabilities with the pivotal method, implemented as a tree reduction.

Each pivot step randomly transfers mass between two fractional units until one of them is 0 or 1.
This preserves each unit's expectation and the pair's weighted sum. The method is from
Deville and Tillé, "Unequal Probability Sampling without Replacement through a Splitting Method"
(1998). Each tree node pivots until one unit remains, and passes that residual to its parent.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.scratch import checkpoint


def round_dependently(units: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Round `expected` up or down to `rounded` for rows of `source, unit, weight, expected, leaves`.

    `unit` is a hash that is unique within its source and assigns the row to one of the source's
    `leaves`. Only each source's final residual is rounded to the nearest integer, so the source's
    weighted sum changes by at most half of one weight. The result does not depend on partitioning
    or task retries.
    """
    is_fractional = (F.col("probability") > 0) & (F.col("probability") < 1)
    leaf_cols = {"node": F.pmod("unit", "leaves"), "probability": F.col("expected") % 1}
    units = checkpoint(units.withColumns(leaf_cols))
    max_leaves = units.agg(F.max("leaves")).first()[0] or 1
    resolved_dfs, level = [], 0
    while fan_in ** (level - 1) < max_leaves:
        resolved_dfs.append(units.filter(~is_fractional))
        units = _reduce_nodes(units.filter(is_fractional), [seed, level])
        units = units.withColumn("node", F.expr(f"node DIV {fan_in}"))
        level += 1
    rounded = (
        (F.floor("expected") + F.round("probability")).cast("int").alias("rounded")
    )
    return union_all([*resolved_dfs, units]).select("source", "unit", rounded)


def pivotal_sample(
    probabilities: list[float], weights: list[int], draws: list[float]
) -> list[float]:
    """Pivot each unit against the current residual, leaving at most one fractional probability."""
    result, residual_idx = list(probabilities), 0
    for idx in range(1, len(result)):
        residual_mass = result[residual_idx] * weights[residual_idx]
        mass = residual_mass + result[idx] * weights[idx]
        min_mass = max(0, mass - weights[idx])
        max_mass = min(mass, weights[residual_idx])
        residual_gains_mass = (
            draws[idx] * (max_mass - min_mass) < residual_mass - min_mass
        )
        receiver_idx, donor_idx = (
            (residual_idx, idx) if residual_gains_mass else (idx, residual_idx)
        )
        if mass >= weights[receiver_idx]:
            result[receiver_idx], residual_idx, mass = (
                1.0,
                donor_idx,
                mass - weights[receiver_idx],
            )
        else:
            result[donor_idx], residual_idx = 0.0, receiver_idx
        result[residual_idx] = mass / weights[residual_idx]
    return result


def _reduce_nodes(units: DataFrame, seeds: list[int]) -> DataFrame:
    def reduce_node(node: pa.Table) -> pa.Table:
        # Sort by descending weight to pair units of similar weight. This preserves the mix of long
        # and short documents and tends to leave a low-weight residual.
        node = node.sort_by([("weight", "descending"), ("unit", "ascending")])
        draws = np.random.default_rng([*seeds, abs(node["unit"][0].as_py())]).random(
            len(node)
        )
        result = pivotal_sample(
            node["probability"].to_pylist(), node["weight"].to_pylist(), draws.tolist()
        )
        return node.set_column(
            node.column_names.index("probability"), "probability", [result]
        )

    schema = units.schema.toNullable()
    return checkpoint(units.groupBy("source", "node").applyInArrow(reduce_node, schema))
