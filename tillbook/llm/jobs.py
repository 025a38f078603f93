"""Job entry points and settings for running the corpus operators on a data directory.

The directory contains `documents` (`doc_id, text, source`), `labels` (`doc_id, quality, toxic`) for
a subset of the documents, and `embeddings` (`vec_id, embedding`), each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import byte_bpe
from tillbook.llm.frames import text_or_empty
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import plan_mix, assign_cyclic_weights
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.neighbours import nearest_neighbours
from tillbook.llm.quality_classifier import score_quality
from tillbook.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from tillbook.llm.sharding import assign_shards
from tillbook.llm.token_counts import count_tokens, read_piece_scores
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity_model
from tillbook.sources.files import escape_glob

SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using only positive labels."""
    held_out = _in_fold(0, folds=5)
    positives = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("quality = 1")
    )
    return _with_prediction(
        score_quality(read_corpus_table(spark, data_dir), positives), held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being toxic."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    return _with_prediction(scored, _held_out_for_toxicity())


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes all quality rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_rules(read_corpus_table(spark, data_dir), reported=metrics)
    base_failed = TOO_SHORT.rejects(results) | REPETITIVE.rejects(results)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens using a SentencePiece vocabulary as a unigram model."""
    piece_scores = read_piece_scores(
        model_file or _tokenizer_file("piece_bpe_32k.model")
    )
    token_counts = count_tokens(read_corpus_table(spark, data_dir), piece_scores)
    return token_counts.select("doc_id", "n_tokens", "log_probability")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the canonical document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir), threshold)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return encode_with_digests(read_corpus_table(spark, data_dir), rank_file).drop(
        "token_ids"
    )


def line_dedup_digests(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Return each document's total and boilerplate line counts and a digest of the cleaned text."""
    cleaned = dedup_lines(read_corpus_table(spark, data_dir), min_documents)
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot. Balancing by bytes means shards cannot be added."""
    return assign_shards(read_corpus_table(spark, data_dir), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(vectors, queries, neighbours)


def source_mix(
    spark: SparkSession, data_dir: str, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return each document's sampled word count, assigning weights to sources round-robin."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, weights)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out a quarter of them."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~_held_out_for_toxicity()
    )
    return fit_toxicity_model(read_corpus_table(spark, folder), labels)


def encode_with_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Tokenize each row, adding digests and character coverage to verify a lossless round trip."""
    tokenizer = byte_bpe.load_bpe_tokenizer(
        rank_file or _tokenizer_file("byte_bpe_50k.tiktoken")
    )
    return byte_bpe.encode(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "cast(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "coalesce(try_element_at(token_ends, -1), 0L) AS n_chars_covered",
        "token_ids",
    )


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _held_out_for_toxicity() -> Column:
    return _in_fold(2, folds=4)


def _with_prediction(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
