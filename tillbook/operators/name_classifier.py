"""Classify short, manually entered names using labelled examples.

Examples within an edit distance of 1 vote first, with naive Bayes over character trigrams as the
fallback. Both are trained as counts per feature, which avoids pairwise name comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import tally
from tillbook.operators.joins import lookup_join
from tillbook.scratch import checkpoint

# A wildcard (`is_hole`) replaces one character or is inserted between two. Two names are within
# edit distance 1 if and only if they share the prefix and suffix around some wildcard.
_FEATURES = """inline(array_distinct(concat(
    transform(sequence(0, length(name)),
        i -> struct(true AS is_hole, xxhash64(i, left(name, i), substr(name, i + 1)) AS feature)),
    transform(sequence(0, length(name)),
        i -> struct(true AS is_hole, xxhash64(i, left(name, i), substr(name, i + 2)) AS feature)),
    transform(sequence(0, length(name)),
        i -> struct(false AS is_hole, xxhash64(substr('  ' || name || ' ', i + 1, 3)) AS feature))
)))"""


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name and trim surrounding spaces."""
    return F.lower(F.trim(name))


def classify_names(
    names: DataFrame, examples: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the `predicted` label for each distinct `name` that shares a feature with an example.

    `examples` has the columns `name`, `label` and `entries`, the frequency weight of each row.
    """
    label_counts = [
        tally(F.when(F.col("label") == label, F.col("entries"))) for label in labels
    ]
    smoothed_counts = [count + 1 for count in examples.agg(*label_counts).first()]
    priors = [count / sum(smoothed_counts) for count in smoothed_counts]
    feature_counts = (
        examples.selectExpr("label", "entries", _FEATURES)
        .groupBy("is_hole", "feature")
        .agg(F.array(*label_counts).alias("counts"), F.sum("entries").alias("seen"))
    )
    features = names.select("name").distinct().selectExpr("name", _FEATURES)
    matched_features = lookup_join(
        features, checkpoint(feature_counts), ["is_hole", "feature"]
    )

    def score_label(index: int) -> Column:
        prior = f"{priors[index]!r}D"
        votes = f"sum(if(is_hole, counts[{index}], 0)) AS votes"
        log_lift = f"ln((counts[{index}] + {prior}) / (seen + 1) / {prior})"
        log_score = f"ln({prior}) + sum(if(is_hole, 0, {log_lift})) AS odds"
        return F.struct(
            F.expr(votes), F.expr(log_score), F.lit(labels[index]).alias("label")
        )

    best = F.greatest(*map(score_label, range(len(labels))))
    return matched_features.groupBy("name").agg(best["label"].alias("predicted"))
