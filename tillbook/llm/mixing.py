"""Corpus resampling so that each `source` contributes its target share of the words.

If a source's target is 2.3 times its size, each document gets two copies, plus a third with
probability 0.3. Dependent rounding keeps every source within half a document of its target, whereas
independent Bernoulli sampling has an error on the order of the square root of the source's size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import array_literal
from tillbook.llm.frames import (
    skew_join,
    unique_column_name,
    text_or_empty,
    join_results,
    word_count,
)
from tillbook.llm.pivotal import round_dependently
from tillbook.operators.joins import lookup_join, null_safe_join
from tillbook.operators.ordering import with_row_number
from tillbook.scratch import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling `share` times the corpus word count, up to `max_copies` per document.

    `fan_in` is the approximate number of documents per rounding tree node. `seed` seeds the sampling.
    """

    share: float = 1.0
    max_copies: int = 3
    fan_in: int = 2048
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source, weight` rows, assigning weights round-robin in code point order, nulls last."""
    sources = with_row_number(docs.select("source").distinct(), ["source"])
    weight_idx = ((F.col("row_no") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", array_literal(weights, "double")[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies`.

    `weights` has columns `source, weight`. Null is treated as a regular source, weights for the same
    source are summed, and sources without a positive weight get no copies. Null and empty texts have
    size 0 and no copies. Rows with the same id, text and source are rounded together as one longer
    document. Other columns are ignored, and the plan is deterministic.
    """
    rows, targets, copy_counts = _compute_copy_counts(docs, weights, config)
    rows = lookup_join(rows, targets, ["source"], null_safe=True)
    planned = skew_join(rows, copy_counts, "row_key", "left")
    copies = F.coalesce("copies", F.lit(0)).alias("copies")
    return planned.select("doc_id", "source", "size", "source_size", "target", copies)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, preserving its id and all other columns."""
    *_, copy_counts = _compute_copy_counts(docs, weights, config)
    copy_col = unique_column_name(docs, "copy")
    joined = join_results(
        docs,
        _unit_key(config),
        copy_counts,
        lambda result: {copy_col: result["copies"]},
    )
    return joined.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col(copy_col)))
    ).drop(copy_col)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add a `target` word count to `source, source_size` rows.

    Words are allocated in proportion to weight. Each source is capped at its limit, and the excess is
    redistributed. Each iteration is a single aggregation, so this scales to any number of sources.
    """
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = checkpoint(null_safe_join(sizes, weights, ["source"], "left"))
    limit = F.col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = limit <= weight * words_per_weight
        remaining = config.share * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        # The rate only increases when another source reaches its cap, so the loop terminates.
        if next_rate is None or next_rate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(limit, weight * words_per_weight)
            )
        words_per_weight = next_rate


def _unit_key(config: MixConfig) -> Column:
    return F.struct(
        "source", F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("unit")
    )


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, ...]:
    """Return rows with word counts, per-source targets, and `copies` per `row_key` of nonzero size."""
    size = word_count(text_or_empty()).alias("size")
    rows = checkpoint(
        docs.select(_unit_key(config).alias("row_key"), "doc_id", "source", size)
    )
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / config.fan_in).alias("leaves"),
    )
    targets = compute_source_targets(sizes, weights, config).drop("weight")
    units = rows.filter("size > 0").groupBy("source", "row_key.unit")
    units = checkpoint(units.agg(F.sum("size").alias("weight")))
    rates = targets.selectExpr(
        "source", "leaves", "try_divide(target, source_size) AS expected"
    )
    units = lookup_join(units, rates, ["source"], null_safe=True)
    rounded = round_dependently(units, config.fan_in, config.seed)
    return (
        rows,
        targets,
        rounded.selectExpr("struct(source, unit) AS row_key", "rounded AS copies"),
    )
