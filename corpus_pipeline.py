"""Convert raw documents to token ids for training: filter, clean, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See the operators in `tillbook.llm` for how nulls,
empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import mix_sources, assign_cyclic_weights
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.sources.warehouse import Warehouse


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus in `sf_dir`."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, jobs.SCORE_THRESHOLD
    )


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more documents and update `n_chars`. No rows are dropped."""
    cleaned = dedup_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text."""
    return jobs.encode_with_digests(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_frequent_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final output.

    Each stage's output is written to a Parquet table named after it and read back for the next.
    Tables are stored under `target`, which defaults to a new directory in shared cluster storage.
    """
    warehouse = Warehouse(spark, target)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = warehouse[name].replace(stage(spark, docs, sf_dir))
    return docs
