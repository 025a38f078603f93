"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are term densities per weight tier of a learned lexicon, the proximity of those terms
to second-person pronouns, and the rates of capitalization, punctuation and obfuscated spelling.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Batches,
    EncodedWords,
    slice_batches,
    matrix_to_list_array,
)
from tillbook.llm.frames import bounded_sample, unique_column_name, valid_utf8_text
from tillbook.llm.lexicon import Lexicon, normalize_terms, learn_lexicons, term_weights
from tillbook.llm.minhash import CirculantMinHash
from tillbook.operators.joins import union_all
from tillbook.scratch import checkpoint

# Second-person pronouns and possessives in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves youre u ur
    du dich dir dein deine ihr euch euer
    tu toi ton ta tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

# Word patterns whose match rates are features: capitalization, punctuation and obfuscation.
_WORD_PATTERNS = {
    "shouted": r"^\PL*\p{Lu}{2}[^\p{Ll}]*$",
    "capitalised": r"^\p{Lu}",
    "exclaimed": r"!",
    "with a run of marks": r"[!?]{2}",
    "punctuated": r"\pP",
    "masked": r"\pL[0-9@$*#!_]+\pL",
    "spelt out": r"^\pL(?:[.\-]\pL)*[.\-]?$",
    "stretched": "(?i)"
    + "|".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz"),
}
_TIER_WEIGHTS = (0.2, 0.35, 0.5, 0.7)
_NEAR_WORDS, _PASSAGE_WORDS = 5, 100
_FOLDS, _LEAF_EXAMPLES = 4, 5


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by `fit_toxicity_model`. Predicts the base rate if `trees` is None."""

    base_rate: float
    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each text is toxic, in one pass without a shuffle.

        The score depends only on the text, so duplicates score equally. Nulls are treated as empty.
        """
        if self.trees is None:
            return docs.withColumn(output_col, F.lit(self.base_rate))
        features_col, raw_col, calibrated_col = (
            unique_column_name(docs, x) for x in ("features", "vote", "fitted")
        )
        featurized = docs.withColumn(
            features_col, text_features(valid_utf8_text(), self.lexicon)
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(
            _with_raw_probability(featurized, self.trees, features_col, raw_col), params
        )
        # Isotonic calibration has flat regions. Blend in the raw probability to break ties there.
        score = 0.999 * F.col(calibrated_col) + 0.001 * F.col(raw_col)
        return scored.withColumn(output_col, score).drop(
            features_col, raw_col, calibrated_col
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Iterable[str] = (),
    sample_rows: int = 30_000,
    max_terms: int = 1000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on at most `sample_rows` documents labeled 0 or 1 in `labels` (`doc_id, toxic`).

    The lexicon contains `known_terms` and up to `max_terms` learned terms and stems. Examples are
    featurized with out-of-fold lexicons, and calibration uses a held-out fold. Null ids and labels
    are ignored, and an id with conflicting labels is treated as toxic. Unless both classes are
    present, the model predicts a constant: the fraction of toxic examples, or 0 for an empty sample.
    """
    examples = _sample_training_examples(docs, labels, sample_rows)
    label_counts = examples.groupBy("fold", "label").count().collect()
    toxic_count = sum(count for _, label, count in label_counts if label)
    base_rate = toxic_count / max(1, sum(count for *_, count in label_counts))
    seed_lexicon = dict.fromkeys(
        normalize_terms(pa.array(known_terms, pa.string())).to_pylist(), 1.0
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate, seed_lexicon)

    *fold_lexicons, lexicon = (
        x | seed_lexicon for x in learn_lexicons(examples, _FOLDS, base_rate, max_terms)
    )
    train_df = calibration_df = featurized = _featurize_examples(
        examples, fold_lexicons
    )
    # In a small sample either split may be missing a class. In that case, use all examples for both.
    if len({(fold == 0, label) for fold, label, _ in label_counts}) == 4:
        train_df = featurized.filter("fold != 0")
        calibration_df = featurized.filter("fold = 0")
    # Subsample features per split. Otherwise all trees use the same feature on small training sets.
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=256,
        minInstancesPerNode=min(_LEAF_EXAMPLES, 1 + toxic_count // 2),
        featureSubsetStrategy="onethird",
        seed=0,
    ).fit(train_df)
    raw_predictions = _with_raw_probability(
        calibration_df, gbt_model, "features", "vote"
    )
    calibration = IsotonicRegression(featuresCol="vote").fit(raw_predictions)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def text_features(text: Column, lexicon: Lexicon) -> Column:
    """Return the dense feature vector for a text column."""

    @F.arrow_udf("array<double>")
    def toxicity_features(batches: Batches) -> Batches:
        for texts in slice_batches(batches):
            yield matrix_to_list_array(
                np.column_stack(
                    [*extract_features(EncodedWords(texts), lexicon).values()]
                )
            )

    return array_to_vector(toxicity_features(text))


def extract_features(words: EncodedWords, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Map each feature name to an array with one value per text."""
    terms = normalize_terms(words.spellings)
    weights = words.each(term_weights(terms, lexicon))
    is_second_person = words.each(pc.is_in(terms, pa.array(_SECOND_PERSON_PRONOUNS)))
    targeted_weights = weights * _is_near_marked_word(is_second_person, words.owners)
    word_scores = {"lexicon": weights**2, "aimed": targeted_weights}
    tiers = {
        f"tier {min_weight}": weights >= min_weight for min_weight in _TIER_WEIGHTS
    }
    return (
        {
            f"{name} density": words.mean(values)
            for name, values in (word_scores | tiers).items()
        }
        | {
            f"{name} peak": _max_window_sum(values, words)
            for name, values in word_scores.items()
        }
        | {
            name: words.mean(words.matching(pattern))
            for name, pattern in _WORD_PATTERNS.items()
        }
        | {"second person": words.mean(is_second_person), "words": words.counts}
    )


def _max_window_sum(values: np.ndarray, words: EncodedWords) -> np.ndarray:
    """Return each text's maximum sliding-window sum, so length does not dilute a toxic passage."""
    indices = np.flatnonzero(values)
    max_sums = np.zeros(len(words.counts))
    positions = indices + words.owners[indices] * _PASSAGE_WORDS
    # Sum integer thousandths so that floating-point error does not carry over from earlier texts.
    prefix_sums = np.append(0, np.cumsum(np.rint(1000.0 * values[indices])))
    window_sums = (
        prefix_sums[1:]
        - prefix_sums[
            np.searchsorted(positions, positions - _PASSAGE_WORDS, side="right")
        ]
    )
    np.maximum.at(max_sums, words.owners[indices], window_sums / 1000)
    return max_sums


def _is_near_marked_word(is_marked: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words within `_NEAR_WORDS` of a marked word in the same text."""
    marked = np.flatnonzero(is_marked)[:, None]
    neighbors = np.clip(
        marked + np.arange(-_NEAR_WORDS, _NEAR_WORDS + 1), 0, len(text_indices) - 1
    )
    is_near = np.zeros(len(text_indices), bool)
    is_near[neighbors[text_indices[neighbors] == text_indices[marked]]] = True
    return is_near


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return a sample of `key, text, label, fold` with near-duplicate texts removed.

    Otherwise every word of a heavily duplicated toxic text would appear toxic, in every fold.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")).dropna()
    )
    matched_labels = checkpoint(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = checkpoint(
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(
            F.broadcast(bounded_sample(matched_labels, "doc_id", sample_rows)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            F.struct(F.xxhash64("text").alias("draw"), "doc_id").alias("key"),
            "text",
            "label",
        )
    )
    minhash = CirculantMinHash(bands=8)
    representative_keys = (
        sample.select(
            "key", F.explode(minhash.sketch(F.col("text"))["buckets"]).alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
        .filter(F.col("count") == minhash.bands)
    )
    deduplicated = sample.join(
        F.broadcast(checkpoint(representative_keys)), "key", "left_semi"
    )
    return deduplicated.withColumn("fold", F.pmod("key.draw", F.lit(_FOLDS)))


def _featurize_examples(
    examples: DataFrame, fold_lexicons: Sequence[Lexicon]
) -> DataFrame:
    """Featurize each fold with its lexicon, sorting by key to make training deterministic."""
    featurized = union_all(
        examples.filter(F.col("fold") == fold).select(
            "key",
            "label",
            "fold",
            text_features(F.col("text"), lexicon).alias("features"),
        )
        for fold, lexicon in enumerate(fold_lexicons)
    )
    # Use one partition: the sample is a few megabytes, and boosting runs a job per level per tree.
    return checkpoint(featurized.repartition(1).sortWithinPartitions("key"))


def _with_raw_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    """Add the GBT model's uncalibrated positive-class probability as `output_col`."""
    params = {
        trees.featuresCol: features_col,
        trees.probabilityCol: output_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    return trees.transform(df, params).withColumn(
        output_col, vector_to_array(F.col(output_col))[1]
    )
