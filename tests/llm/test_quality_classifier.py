"""Tests for the positive-unlabelled (PU) document quality classifier."""

import numpy as np
import pytest

from tests.llm.corpora import (
    corpus,
    held_out_balanced_accuracy,
    edge_case_rows,
    generate_text,
    words,
)
from tillbook.llm import jobs
from tillbook.llm.frames import valid_utf8_text
from tillbook.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    text_features,
)
from tillbook.scratch import checkpoint


def generate_low_quality_text(seed: int) -> str:
    word_list = words(seed, 60 + seed % 50)
    variants = (
        " | ".join(word_list),
        "!! ".join(word_list).upper(),
        " ".join(sorted(word_list[:4] * 20)),
    )
    return variants[seed % 3]


def test_balanced_accuracy_on_held_out_documents(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    assert (
        held_out_balanced_accuracy(
            jobs.quality_scores(spark, str(data_dir)), data_dir, "quality"
        )
        >= 0.9
    )


@pytest.mark.parametrize("good", [300, 800])
def test_recovers_prior_and_classes_without_negative_labels(spark, good):
    rows = [
        (n, generate_text(n, 60 + n % 50) if n < good else generate_low_quality_text(n))
        for n in range(1000)
    ]
    docs = corpus(spark, rows)
    features = checkpoint(
        docs.select("doc_id", text_features(valid_utf8_text()).alias("features"))
    )
    model = fit_quality_model(
        features.filter("doc_id < 200"), features, sample_rows=600
    )
    assert model.prior == pytest.approx(good / 1000, abs=0.05)
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert np.mean([(scores[n] >= 0.3) == (n < good) for n in scores]) >= 0.98


def test_edge_case_rows_are_scored_on_text_only(spark):
    rows = [
        *((n, generate_text(n)) for n in range(40)),
        (40, generate_text(0)),
        (41, generate_low_quality_text(0)),
        *edge_case_rows(),
    ]
    trusted = spark.createDataFrame(
        [(n,) for n in (*range(20), 0, None)], "doc_id long"
    )
    scored = score_quality(corpus(spark, rows), trusted).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert dict(scored)[0] == dict(scored)[40] > dict(scored)[41]
    assert dict(scored)[9001] in [row.score for row in scored if row.doc_id is None]


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    scored = score_quality(corpus(spark, rows), corpus(spark, []))
    assert [row.score for row in scored.collect()] == [0.5] * len(rows)
