"""Near-duplicate detection: MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

A skewed bucket can hold a third of the corpus, so buckets are never expanded into all pairs:

1. Collapse documents with identical shingle sets into one node.
2. Compare every node with the centre of each of its buckets. This takes linear time and connects
   nearly all duplicate groups.
3. Where a bucket's other nodes still span multiple components, use an exact overlap bound to prune
   pairs that cannot connect two components, and compare the rest.

This connects at least the documents that an all-pairs comparison within each bucket would.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bridges import find_cross_component_keys, find_candidate_edges
from tillbook.llm.frames import row_key, skew_join, unique_column_name, text_or_empty
from tillbook.llm.minhash import CirculantMinHash
from tillbook.operators.components import connected_components
from tillbook.scratch import checkpoint


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component, and that document is
    `kept`. Texts that are null or have no words have no edges. Null ids sort last, so `component_id`
    is null only if all ids in the component are. Rows with the same id and text get the same result,
    while rows that share only an id are separate documents. Other columns are ignored.
    """
    return _flag_duplicates(docs, threshold, minhash).select(
        "row_key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return one row, with all columns, for each document that `find_near_duplicates` keeps."""
    key = unique_column_name(docs, "row_key")
    canonical_keys = (
        _flag_duplicates(docs, threshold, minhash)
        .filter("kept")
        .select(F.col("row_key").alias(key))
    )
    distinct_docs = docs.withColumn(key, row_key()).dropDuplicates([key])
    return distinct_docs.join(canonical_keys, key, "left_semi").drop(key)


def _flag_duplicates(
    docs: DataFrame, threshold: float, minhash: CirculantMinHash
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    sketches = texts.select("row_key", minhash.sketch(F.col("text")).alias("sketch"))
    rows = checkpoint(sketches.select("row_key", "sketch.*"))
    nodes = checkpoint(
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("row_key").alias("row_key"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    clustered = _assign_components(
        nodes, texts, Fraction(threshold).limit_denominator(10_000), minhash
    )
    labelled = checkpoint(clustered.select("fingerprint", "row_key", "component"))
    canonical_keys = labelled.groupBy("component").agg(F.min("row_key").alias("keeper"))
    canonical_lookup = skew_join(labelled, canonical_keys, "component").select(
        "fingerprint", "keeper"
    )
    return (
        skew_join(rows, canonical_lookup, "fingerprint", "left")
        .select(
            "row_key", "n_shingles", F.coalesce("keeper", "row_key").alias("keeper")
        )
        .withColumn("kept", F.col("row_key") == F.col("keeper"))
    )


def _assign_components(
    nodes: DataFrame, texts: DataFrame, threshold: Fraction, minhash: CirculantMinHash
) -> DataFrame:
    """Add each node's `component`."""
    memberships = _bucket_memberships(nodes)
    candidates = nodes.select("node", "row_key").join(memberships, "node", "left_semi")
    texts = checkpoint(
        texts.join(candidates, "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    non_centres = memberships.filter("node != centre")
    centre_pairs = non_centres.select("node", F.col("centre").alias("other")).distinct()
    initial_components = connected_components(
        _confirmed(centre_pairs, texts, threshold, minhash)
    )

    non_centres = checkpoint(
        _relabel_components(
            non_centres.withColumn("component", F.col("node")), initial_components
        )
    )
    cross_component_buckets = find_cross_component_keys(non_centres, "bucket")
    unresolved = (
        skew_join(non_centres, cross_component_buckets, "bucket")
        .select("node", "component")
        .distinct()
    )
    texts = checkpoint(texts.join(unresolved, "node"))
    shingle_sets = checkpoint(
        texts.withColumn("set", minhash.shingles(F.col("text"))).drop("text")
    )
    pairs = find_candidate_edges(shingle_sets, threshold)
    merged_components = connected_components(
        _confirmed(pairs, texts, threshold, minhash, "component")
    )
    return _relabel_components(
        _relabel_components(
            nodes.withColumn("component", F.col("node")), initial_components
        ),
        merged_components,
    )


def _bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return `bucket, node, centre` rows for buckets with more than one node.

    The centre is the node whose shared buckets have the largest total size. In a group of edited
    copies, this is the least edited one, which the others are most likely to match.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    collision_counts = checkpoint(
        skew_join(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    members = collision_counts.select(
        "node", "company", F.explode("buckets").alias("bucket")
    )
    centre = F.max_by("node", F.struct("company", "node")).alias("centre")
    memberships = skew_join(members, members.groupBy("bucket").agg(centre), "bucket")
    return checkpoint(memberships.drop("company"))


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    mapping = components.selectExpr("node AS component", "component AS merged").hint(
        "merge"
    )
    joined = rows.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _confirmed(
    pairs: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    minhash: CirculantMinHash,
    label: str = "node",
) -> DataFrame:
    """Return the `node, other` pairs whose exact Jaccard similarity is at least `threshold`.

    In the output, each endpoint is replaced by its value in the `label` column of `texts`.
    """

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs arrive sorted by `other`, so its shingle set is computed once for all its pairs.
        shingle_set = lru_cache(maxsize=2)(minhash.shingle_set)

        def meets_threshold(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            left = shingle_set(text.as_py())
            right = shingle_set(other_text.as_py())
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            return overlap >= threshold * (len(left) + len(right) - overlap)

        for batch in batches:
            mask = pa.array(
                map(meets_threshold, batch["text"], batch["other_text"]), pa.bool_()
            )
            yield batch.select(["node", "other"]).filter(mask)

    endpoints = texts.select(
        "node", F.col(label).alias("label"), F.col("text").cast("binary")
    )
    return (
        pairs.join(endpoints.hint("merge"), "node")
        .join(
            endpoints.toDF("other", "other_label", "other_text").hint("merge"), "other"
        )
        .selectExpr("label AS node", "other_label AS other", "text", "other_text")
        .mapInArrow(filter_pairs, "node long, other long")
    )
