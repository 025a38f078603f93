"""Tests for per-source mixing targets and the dependent rounding used to meet them."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import corpus, edge_case_rows, generate_text, split_words
from tests.support import collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
    compute_source_targets,
)
from tillbook.llm.pivotal import pivotal_sample

WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_sampling_preserves_weighted_sum_and_marginals():
    probabilities = [0.1, 0.9, 0.5, 0.5, 0.3, 0.75]
    weights = [50, 3, 20, 20, 7, 1]
    draws = np.random.default_rng(0).random((20_000, 6)).tolist()
    results = np.array(
        [pivotal_sample(probabilities, weights, trial_draws) for trial_draws in draws]
    )
    assert np.allclose(results @ weights, np.dot(probabilities, weights))
    assert (((results > 0) & (results < 1)).sum(axis=1) <= 1).all()
    assert results.mean(axis=0) == pytest.approx(probabilities, abs=0.01)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, [(1, "", source) for source in (None, "a", "😀", "Z", "￿", "a")]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "￿": 1, "😀": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = [
        ("a", 10),
        ("b", 100),
        ("c", 500),
        (None, 300),
        ("empty", 0),
        ("unweighted", 90),
    ]
    weights = [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0), ("empty", 5.0)]
    targets = compute_source_targets(
        spark.createDataFrame(sizes, "source string, source_size long"),
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        MixConfig(),
    )
    expected = {"a": 30, "b": 300, "c": 335, None: 335, "empty": 0, "unweighted": 0}
    assert dict(targets.select("source", "target").collect()) == expected


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_dir):
    mix = jobs.source_mix(spark, sample_dir).toArrow().to_pandas()
    sources = mix.groupby("source")
    assert sources["target"].first().sum() == pytest.approx(mix["size"].sum())
    deviations = (sources["taken"].sum() - sources["target"].first()).abs()
    assert (deviations <= sources["size"].max() / 2).all()
    assert (mix["taken"] <= 3 * mix["size"]).all()


def test_multilevel_sampling_meets_targets_regardless_of_partitioning(
    spark, large_spark
):
    sources = ("hot", "hot", "hot", "small", None)
    rows = [(n, generate_text(n, 5 + n % 90), sources[n % 5]) for n in range(600)]
    rows += [(*row, "odd") for row in edge_case_rows()]
    weights = [("hot", 3.0), ("small", 9.0), (None, 1.0), ("odd", 6.0)]
    config = MixConfig(fan_in=8)
    plan = plan_mix(
        corpus(spark, rows), spark.createDataFrame(weights, WEIGHTS_SCHEMA), config
    ).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(row[1])) for row in rows
    )
    for source, _ in weights:
        source_rows = [row for row in plan if row.source == source and row.size]
        deviation = (
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        )
        assert abs(deviation) <= max(row.size for row in source_rows) / 2
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )

    docs = corpus(large_spark, reversed(rows)).repartition(5)
    mixed = mix_sources(
        docs, large_spark.createDataFrame(weights, WEIGHTS_SCHEMA), config
    )
    assert mixed.columns == docs.columns
    expected_counts = Counter(
        (row.doc_id, "mine") for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_sorted_rows(mixed, "doc_id", "Copy")) == expected_counts


def test_empty_corpus(spark):
    docs = corpus(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []
