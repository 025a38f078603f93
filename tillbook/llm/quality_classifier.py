"""A positive-unlabelled (PU) quality classifier trained on trusted and unlabelled documents.

The corpus is a mixture of positive (high-quality) text, with proportion `prior`, and negative text.
The negative-class loss is therefore the corpus loss minus `prior` times the loss on trusted text.
Training minimises this unbiased risk while keeping that difference non-negative, following Kiryo
et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The class prior is
the best-bin estimate of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Batches,
    EncodedWords,
    slice_batches,
    matrix_to_list_array,
)
from tillbook.llm.frames import bounded_sample, valid_utf8_text
from tillbook.scratch import checkpoint

# Word categories whose frequencies serve as features for any space-delimited language.
_WORD_PATTERNS = {
    "plain": r"^\pL\p{Ll}*[.,;:?!]?$",
    "capitals": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with symbols": r"[\pS#*%&@]",
    "with a run of marks": r"[\pP\pS]{2}",
    "sentence end": r"\pL[.?!]$",
    "short": r"^\pL{1,3}$",
    "long": r"^.{15}",
}
_NUM_FEATURES = len(_WORD_PATTERNS) + 5
_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with separate slopes above and below each feature's centre."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the probability that a text is high quality, given its `text_features`."""
        centre = self.centre
        scale = self.scale
        weights = self.weights

        @F.arrow_udf("double")
        def quality(batch: pa.Array) -> pa.Array:
            # Unlike a matrix product, this sum does not depend on a row's position in its batch.
            logits = (_design_matrix(_as_matrix(batch), centre, scale) * weights).sum(
                axis=1
            )
            return pa.array(_sigmoid(logits))

        return quality(features)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each document is high quality."""
        return docs.withColumn(
            "score", self.probability(text_features(valid_utf8_text()))
        )


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = 20_000
) -> DataFrame:
    """Train with the trusted documents as positives and return `doc_id, score` for every row.

    Texts are read once and never shuffled. Scores depend only on the text, so duplicates score the
    same, as do null and empty texts. A null id is never trusted, and duplicate trusted ids have no
    effect. If there are no trusted documents to train on, every score is 0.5.
    """
    corpus = checkpoint(
        docs.select("doc_id", text_features(valid_utf8_text()).alias("features"))
    )
    trusted = checkpoint(
        corpus.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    )
    model = fit_quality_model(trusted, corpus, sample_rows)
    return corpus.select("doc_id", model.probability(F.col("features")).alias("score"))


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit the model on two `doc_id, features` DataFrames, each of which is read several times.

    The weights are fitted on at most `sample_rows` rows of each. The prior is estimated on all rows.
    """
    x_pos, pos_folds = _sample_features(trusted, sample_rows)
    x_unlabelled, unlabelled_folds = _sample_features(unlabelled, sample_rows)
    if not len(x_pos) or not len(x_unlabelled):
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), np.zeros(1), prior=0.5
        )
    centre = np.median(x_pos, axis=0)
    scale = np.maximum(x_unlabelled.std(axis=0), 0.01)
    x_pos, x_unlabelled = _design_matrix(x_pos, centre, scale), _design_matrix(
        x_unlabelled, centre, scale
    )

    def score_held_out_fold(fold: bool) -> Column:
        weights = _fit_initial_weights(
            x_pos[pos_folds != fold], x_unlabelled[unlabelled_folds != fold]
        )
        return QualityModel(centre, scale, weights, prior=0.5).probability(
            F.col("features")
        )

    # Use out-of-fold scores, since a model overestimates the trusted rows it was trained on.
    score = F.when(_in_first_fold(), score_held_out_fold(True)).otherwise(
        score_held_out_fold(False)
    )
    prior = _estimate_class_prior(
        _histogram(trusted, score), _histogram(unlabelled, score)
    )
    weights = _minimize_with_adam(
        lambda w: _non_negative_risk_gradient(x_pos, x_unlabelled, prior, w),
        x_pos.shape[1],
    )
    return QualityModel(centre, scale, weights, prior)


def text_features(text: Column) -> Column:
    """Extract length, repetition and word category frequency features as a numeric array."""

    @F.arrow_udf("array<float>")
    def quality_features(batches: Batches) -> Batches:
        for texts in slice_batches(batches):
            yield matrix_to_list_array(_feature_matrix(texts).astype(np.float32))

    return quality_features(text)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    words = EncodedWords(texts)
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    is_first_word = np.diff(words.owners, prepend=-1) != 0
    prev_codes = np.where(is_first_word, len(words.spellings), np.roll(words.codes, 1))
    bigram_codes = (
        pa.array(prev_codes * len(words.spellings) + words.codes)
        .dictionary_encode()
        .indices
    )
    doc_bigram_keys = np.sort(words.owners << 32 | bigram_codes.to_numpy())
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(words.counts / line_counts),
            np.log1p(words.mean(words.each(pc.utf8_length(words.spellings)))),
            words.mean(prev_codes == words.codes),
            words.mean(np.diff(doc_bigram_keys, prepend=-1) == 0),
            *(
                words.mean(words.matching(pattern))
                for pattern in _WORD_PATTERNS.values()
            ),
        ]
    )


def _in_first_fold() -> Column:
    return F.hash("doc_id") < 0


def _sample_features(df: DataFrame, sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and fold assignments of a bounded sample."""
    sample = bounded_sample(
        df.withColumn("half", _in_first_fold()), "doc_id", sample_rows
    ).toArrow()
    return _as_matrix(sample["features"].combine_chunks()), sample["half"].to_numpy()


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, _NUM_FEATURES)


def _design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    scaled = (features - centre) / scale
    return np.column_stack(
        [np.ones(len(scaled)), scaled.clip(min=0), scaled.clip(max=0)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logistic_loss(
    x: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, with `label` (+1 or -1) for every row."""
    neg_margins = -label * (x @ weights)
    return np.logaddexp(0, neg_margins).mean(), -label * _sigmoid(
        neg_margins
    ) @ x / len(x)


def _fit_initial_weights(x_pos: np.ndarray, x_unlabelled: np.ndarray) -> np.ndarray:
    """Fit a positive-versus-unlabelled classifier, whose scores rank texts by quality."""
    n_weights = x_pos.shape[1]
    if not len(x_pos) or not len(x_unlabelled):
        return np.zeros(n_weights)
    return _minimize_with_adam(
        lambda w: (
            _logistic_loss(x_pos, w, 1)[1] + _logistic_loss(x_unlabelled, w, -1)[1]
        )
        / 2,
        n_weights,
    )


def _non_negative_risk_gradient(
    x_pos: np.ndarray, x_unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the unbiased PU risk, with the non-negative correction.

    If the negative-class risk is below zero, return its negated gradient to raise it again.
    """
    unlabelled_as_neg_loss, unlabelled_gradient = _logistic_loss(
        x_unlabelled, weights, -1
    )
    pos_as_neg_loss, pos_gradient = _logistic_loss(x_pos, weights, -1)
    neg_risk_gradient = unlabelled_gradient - prior * pos_gradient
    if unlabelled_as_neg_loss < prior * pos_as_neg_loss:
        return -neg_risk_gradient
    return prior * _logistic_loss(x_pos, weights, 1)[1] + neg_risk_gradient


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The intercept (first weight) is not regularised."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    decay = np.r_[0, np.full(n_weights - 1, _WEIGHT_DECAY)]
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights) + decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _histogram(df: DataFrame, score: Column) -> np.ndarray:
    score_bin = F.floor(score * _SCORE_BINS).alias("bin")
    counts = dict(df.select(score_bin).groupBy("bin").count().collect())
    return np.array([counts.get(index, 0) for index in range(_SCORE_BINS + 1)])


def _estimate_class_prior(pos_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the proportion of positives in the corpus from two score histograms.

    Above a threshold that no negative reaches, the fraction of unlabelled rows equals the prior
    times the fraction of positive rows. The chosen threshold minimises that ratio's upper bound.
    """
    pos_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (pos_hist, unlabelled_hist)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (pos_hist, unlabelled_hist)
    )
    pos_tail, unlabelled_tail = pos_tail[pos_tail > 0], unlabelled_tail[pos_tail > 0]
    best_bin = np.argmin((unlabelled_tail + error_bound) / pos_tail)
    return float(min(1.0, unlabelled_tail[best_bin] / pos_tail[best_bin]))
