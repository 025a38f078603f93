"""Generate candidate edges between connected components, pruned with exact similarity bounds.

Only shingles that occur in multiple components are considered. A `passage` is a group of shingles
that occur in exactly the same nodes, so each node reduces to a short list of passages plus text
that is unique to its component.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import skew_join
from tillbook.scratch import checkpoint


def find_candidate_edges(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate `node, other` pairs for rows of `node, component, set`.

    The candidates are sufficient to produce the same component merges as an all-pairs comparison.

    Among nodes with the same passages, the smallest (the `leader`) matches every node that the
    others match. A node that connects to its leader is therefore paired only with the leader, so
    many variants edited in the same place are processed once.
    """
    passages_df = checkpoint(_prefix_filter_passages(sets_df, threshold))
    leader = F.min(F.struct("size", "node", "component")).alias("leader")
    with_leader_df = checkpoint(
        skew_join(passages_df, passages_df.groupBy("kind").agg(leader), "kind")
    )
    connects_to_leader = F.expr(
        "component = leader.component OR leader.size <= widest_room"
    )
    is_covered = connects_to_leader & F.expr("node != leader.node")
    cross_component_df = with_leader_df.filter(
        is_covered & F.expr("component != leader.component")
    )
    leader_edges_df = cross_component_df.selectExpr("node", "leader.node AS other")
    return leader_edges_df.union(
        _filter_by_overlap_bound(with_leader_df.filter(~is_covered))
    ).distinct()


def find_cross_component_keys(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Return the keys that occur in more than one `component`, with any extra aggregates."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    return df.groupBy(key).agg(is_mixed, *agg_exprs).filter("is_mixed").drop("is_mixed")


def _prefix_filter_passages(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix passages. A match in another component must share at least one.

    If two nodes share none of the rarer passages, their overlap is at most the shingles from the
    current passage onward. This gives an upper bound, `room`, on the size of a matching node. It is
    the prefix and positional filtering of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). Nodes that share boilerplate but have enough unique text are pruned
    entirely.
    """
    shingles_df = sets_df.selectExpr(
        "node", "component", "size(set) AS size", "explode(set) AS shingle"
    )
    agg_exprs = (
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("passage"),
    )
    node_window = Window.partitionBy("node")
    suffix_window = node_window.orderBy(F.desc("holders"), F.desc("passage"))
    numerator, denominator = threshold.as_integer_ratio()
    return (
        skew_join(
            shingles_df,
            find_cross_component_keys(shingles_df, "shingle", *agg_exprs),
            "shingle",
        )
        .groupBy("node", "component", "size", "holders", "passage")
        .count()
        .withColumn("kind", F.bit_xor(F.xxhash64("passage")).over(node_window))
        .withColumn("common", F.sum("count").over(suffix_window))
        .filter(f"common * {denominator} >= size * {numerator}L")
        .withColumn(
            "room", F.expr(f"common * {numerator + denominator} DIV {numerator} - size")
        )
        .withColumn("widest_room", F.max("room").over(node_window))
        .select("passage", "component", "node", "size", "room", "widest_room", "kind")
    )


def _filter_by_overlap_bound(passages_df: DataFrame) -> DataFrame:
    """Return cross-component node pairs that share a passage and satisfy both size bounds.

    Nodes are first joined to per-component summaries to avoid generating pairs within a component.
    """
    passages_df = passages_df.select("passage", "component", "node", "size", "room")
    smaller_df = passages_df.filter("size <= room").toDF(
        "passage", "other_component", "other", "other_size", "other_room"
    )
    summaries_df = smaller_df.groupBy("passage", "other_component").agg(
        F.min("other_size").alias("least_size"), F.max("other_room").alias("most_room")
    )
    candidates_df = skew_join(passages_df, summaries_df, "passage").filter(
        "component != other_component AND least_size <= least(size, room) AND size <= most_room"
    )
    return (
        candidates_df.join(smaller_df.hint("merge"), ["passage", "other_component"])
        .filter("other_size < size OR other_size = size AND other < node")
        .filter("other_size <= room AND size <= other_room")
        .select("node", "other")
    )
