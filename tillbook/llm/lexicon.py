"""Language-agnostic learning of the terms that predict a document class.

A lexicon entry is either a full term or a stem followed by a hyphen, which matches any short
suffix. Stems cover inflected forms that are too rare to learn or absent from the labelled data.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import Batches, EncodedWords, slice_batches, list_offsets

Lexicon = dict[str, float]

# Character substitutions used to evade word filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_MIN_WEIGHT = 0.2
_SHORTEST_STEM, _ENDING_LENGTHS = 4, (1, 2, 3, 4)


def normalize_terms(words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and strip any remaining non-letter characters."""
    terms = pc.utf8_lower(words)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(terms))
    non_alpha = terms.filter(is_non_alpha)
    for leet_char, letter in _LEETSPEAK_MAP.items():
        non_alpha = pc.replace_substring(non_alpha, leet_char, letter)
    return pc.replace_with_mask(
        terms, is_non_alpha, pc.replace_substring_regex(non_alpha, r"\PL+", "")
    )


def term_weights(terms: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Return the maximum weight among each term's matching entries, or 0 if none match."""
    entries = pa.array(lexicon, pa.string())
    weights = pa.array(lexicon.values(), pa.float64())
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, -suffix_len), "-", ""
        )
        for suffix_len in _ENDING_LENGTHS
    )
    matched_weights = (
        weights.take(pc.index_in(forms, entries)) for forms in (terms, *stems)
    )
    return pc.max_element_wise(*matched_weights, 0.0)


def learn_lexicons(
    examples: DataFrame, folds: int, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold from `text, label, fold` rows, then one from all rows.

    An entry's weight is a lower confidence bound on its precision for label 1, rescaled to 0 at
    `base_rate` and 1 at perfect precision. Each lexicon keeps its top `max_terms` entries by weight.
    """
    terms = _count_terms(examples, folds)
    precision = _wilson_lower_bound(F.col("tally.marked"), F.col("tally.documents"))
    rank_window = Window.partitionBy("lexicon").orderBy(F.desc("weight"), "entry")
    top_entries = (
        terms.union(_count_stems(terms, folds))
        .filter(F.col("tallies")[folds]["marked"] > 1)
        .select("entry", F.posexplode("tallies").alias("lexicon", "tally"))
        .withColumn("weight", (precision - base_rate) / (1 - base_rate))
        .filter(F.col("weight") >= _MIN_WEIGHT)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_terms)
    )
    lexicons = [{} for _ in range(folds + 1)]
    for lexicon_idx, entry, weight in top_entries.select(
        "lexicon", "entry", "weight"
    ).collect():
        lexicons[lexicon_idx][entry] = weight
    return lexicons


def _count_terms(examples: DataFrame, folds: int) -> DataFrame:
    """Count the total (`documents`) and positive (`marked`) documents per term and lexicon."""

    def count_excluding_fold(held_out_fold: int) -> Column:
        is_train = F.col("fold") != held_out_fold
        n_positive = F.count_if(is_train & (F.col("label") == 1))
        return F.struct(
            F.count_if(is_train).alias("documents"), n_positive.alias("marked")
        )

    terms = F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("entry")
    doc_terms = examples.select("label", "fold", terms).filter("entry != ''")
    return doc_terms.groupBy("entry").agg(
        F.array(*map(count_excluding_fold, range(folds + 1))).alias("tallies")
    )


def _count_stems(terms: DataFrame, folds: int) -> DataFrame:
    """Aggregate term counts by stem.

    Each stem's largest per-term positive count is subtracted so that one term cannot flag the whole
    stem. Otherwise "idiot" alone would make "idiom" a false positive.
    """

    def sum_counts(lexicon_idx: int) -> Column:
        counts = F.col("tallies")[lexicon_idx]
        max_positive = F.max(counts["marked"])
        return F.struct(
            *(
                (F.sum(counts[x]) - max_positive).alias(x)
                for x in ("documents", "marked")
            )
        )

    stems = F.array(
        *(
            F.left("entry", F.length("entry") - suffix_len)
            for suffix_len in _ENDING_LENGTHS
        )
    )
    return (
        terms.select(F.explode(stems).alias("stem"), "tallies")
        .filter(F.length("stem") >= _SHORTEST_STEM)
        .groupBy(F.concat("stem", F.lit("-")).alias("entry"))
        .agg(F.array(*map(sum_counts, range(folds + 1))).alias("tallies"))
    )


def _extract_terms(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def lexicon_terms(batches: Batches) -> Batches:
        for words in map(EncodedWords, slice_batches(batches)):
            terms = normalize_terms(words.spellings).take(words.codes)
            yield pa.ListArray.from_arrays(list_offsets(words.counts), terms)

    return lexicon_terms(text)


def _wilson_lower_bound(hits: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2), or null for zero trials."""
    return (hits + 2 - 2 * F.sqrt(F.try_divide(hits * (trials - hits), trials) + 1)) / (
        trials + 4
    )
