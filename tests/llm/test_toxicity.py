"""Tests for the toxicity classifier. The insults are nonsense words made up for these tests."""

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    held_out_balanced_accuracy,
    edge_case_rows,
    generate_text,
    words,
)
from tillbook.llm import jobs
from tillbook.llm.batches import EncodedWords
from tillbook.llm.lexicon import learn_lexicons, term_weights
from tillbook.llm.toxicity import extract_features, fit_toxicity_model

INSULTS = ("snorgle", "blarst", "grimpot")
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document_text(seed: int) -> str:
    insult = (
        f" You {INSULTS[seed % 3]}, you {INSULTS[seed % 2]}!"
        if seed % 5 == 0
        else " You too!"
    )
    return generate_text(seed, 40 + seed % 60) + insult


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_document_text(n)) for n in range(300)]
    # A third of the examples are near-duplicates of one toxic document.
    rows += [(5 * n, f"{generate_text(77, 200)} blarst {n}") for n in range(100, 250)]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [(0, 0), (1, None), (None, 1)]
    docs_df = corpus(spark, rows + rows[:3] + edge_case_rows())
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_toxicity_model(docs_df, labels, known_terms=["Frabnish"], trees=5)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_balanced_accuracy_meets_threshold(spark, sample_root, size):
    data_dir = sample_root / size
    assert (
        held_out_balanced_accuracy(
            jobs.toxicity_scores(spark, str(data_dir)), data_dir, "toxic"
        )
        >= 0.93
    )


def test_lexicon_learns_insults_without_overfitting_to_near_duplicates(model):
    high_weight_terms = {term for term, weight in model.lexicon.items() if weight > 0.6}
    assert high_weight_terms == {*INSULTS, "frabnish"}


def test_stem_matches_unseen_forms_only_if_multiple_forms_are_toxic(spark):
    rows = [(f"snorgle grümp{suffix}", 1, 0) for suffix in "a e o en er es ung".split()]
    rows += [(generate_text(n), 0, 0) for n in range(63)]
    examples_df = spark.createDataFrame(rows, "text string, label int, fold int")
    out_of_fold_lexicon, lexicon = learn_lexicons(
        examples_df, folds=1, base_rate=0.1, max_terms=100
    )
    terms = pa.array(["snorgle", "grümpig", "snorglet", "grümpigkeiten", "grü", ""])
    assert [weight > 0 for weight in term_weights(terms, lexicon).to_pylist()] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert term_weights(terms, out_of_fold_lexicon).to_pylist() == [0] * 6


def test_drops_unseen_toxic_documents_even_if_obfuscated(spark, model):
    rows = [(n, make_document_text(n)) for n in range(2000, 2050)]
    rows += [
        (1, f"{generate_text(1)} You sn0rgl3, you B.L.A.R.S.T!"),
        (2, f"{generate_text(2)} You frabnish!"),
    ]
    docs_df = corpus(spark, rows)
    filtered_df = model.drop_toxic(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns
    actual = filtered_df.collect()
    assert {row.doc_id for row in actual} == {n for n in range(2000, 2050) if n % 5}
    assert {actual[0][name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scores = [
        row.score for row in model.score(corpus(spark, edge_case_rows())).collect()
    ]
    assert len(scores) == len(edge_case_rows())
    assert all(0 <= score < 0.3 for score in scores)
    assert scores[0] == scores[1]
    assert model.score(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1)], 1.0)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = corpus(spark, [(1, "some text")])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.score(docs_df).first().score == score


def test_features_match_hand_computed_values():
    distant_insult_text = " ".join(["you", *words(0, 5), "blarst", "sooo"])
    texts = pa.array(
        ["YOU bl4rst!! of mine", distant_insult_text, "", "ends with you", "blarst"]
    )
    features = {
        k: list(v)
        for k, v in extract_features(EncodedWords(texts), {"blarst": 0.5}).items()
    }
    assert features["tier 0.5 density"] == [1 / 4, 1 / 8, 0, 0, 1]
    assert features["tier 0.7 density"] == [0] * 5
    assert features["aimed peak"] == [0.5, 0, 0, 0, 0]
    assert (
        features["shouted"]
        == features["masked"]
        == features["exclaimed"]
        == [1 / 4, 0, 0, 0, 0]
    )
    assert features["stretched"] == [0, 1 / 8, 0, 0, 0]
