"""Tests for minimax partitioning against brute force, and for the resulting shard assignments."""

import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import corpus, edge_case_rows, generate_text
from tests.support import collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.minimax import GroupLayout, find_split_offsets, find_min_capacity
from tillbook.llm.sharding import assign_shards, plan_shards, write_shards


def make_group_layout(sizes: list[int]) -> GroupLayout:
    bounds = [0, *accumulate(sizes)]

    def find_span(offset: int, stride: int) -> tuple[int, int]:
        assert 0 <= offset < bounds[-1] and stride != 0
        return (
            bounds[bisect_right(bounds, offset) - 1],
            bounds[bisect_right(bounds, offset)],
        )

    return GroupLayout(len(sizes), bounds[-1], max(sizes), find_span)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_splits_minimize_largest_contiguous_partition(sizes, n_partitions):
    def get_partition_sizes(splits):
        return [end - start for start, end in pairwise([0, *splits, sum(sizes)])]

    all_splits = combinations_with_replacement(accumulate(sizes), n_partitions - 1)
    capacity = find_min_capacity(make_group_layout(sizes), n_partitions)
    splits = find_split_offsets(make_group_layout(sizes), n_partitions, capacity)
    assert (
        capacity
        == max(get_partition_sizes(splits))
        == min(max(get_partition_sizes(candidate)) for candidate in all_splits)
    )
    assert set(splits) <= set(accumulate(sizes))
    assert min(get_partition_sizes(splits)) > 0 and len(splits) + 1 == min(
        n_partitions, len(sizes)
    )


def test_paginated_planning_matches_in_memory_splits(large_spark):
    sizes = [3_000_000 if n == 700 else 1 + n * 7919 % 20_000 for n in range(3000)]
    plan = plan_shards(
        large_spark.createDataFrame(enumerate(sizes), "group long, size long"), 7
    )
    assert plan.capacity == find_min_capacity(make_group_layout(sizes), 7)
    splits = [sum(sizes[:group]) for group in plan.first_groups]
    assert splits == find_split_offsets(make_group_layout(sizes), 7, plan.capacity)


def test_sample_shard_sizes_are_balanced(spark, sample_dir):
    manifest = jobs.shard_manifest(spark, sample_dir).toArrow().to_pandas()
    sizes = manifest.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8))
    assert sizes.max() - sizes.min() <= manifest["size"].max()


def test_duplicates_share_a_shard_and_slots_are_contiguous(large_spark, tmp_path):
    rows = [
        (n, generate_text(n if n % 3 else 0, 400)) for n in range(300)
    ] + edge_case_rows()
    docs = corpus(large_spark, rows)
    manifest = assign_shards(docs, 8)
    manifest_rows = manifest.collect()
    slots = defaultdict(list)
    shards_by_crc = defaultdict(set)
    for row in manifest_rows:
        slots[row.shard].append(row.slot)
        shards_by_crc[row.text_crc32].add(row.shard)
    encoded = [(text or "").encode() for _, text in rows]
    expected = [(len(text) + 1, zlib.crc32(text)) for text in encoded]
    assert sorted((row.size, row.text_crc32) for row in manifest_rows) == sorted(
        expected
    )
    assert all(
        sorted(slots[shard]) == list(range(len(slots[shard]) or 1))
        for shard in range(8)
    )
    assert all(len(shards) == 1 for shards in shards_by_crc.values())

    write_shards(docs, 8, str(tmp_path / "shards"))
    written = large_spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written, "doc_id", "shard") == collect_sorted_rows(
        manifest, "doc_id", "shard"
    )


@pytest.mark.parametrize(
    "rows, places", [([], []), ([(2, None), (1, "")], [(1, 0, 0), (2, 0, 1)])]
)
def test_fewer_groups_than_shards(spark, rows, places):
    assert (
        collect_sorted_rows(
            assign_shards(corpus(spark, rows), 8), "doc_id", "shard", "slot"
        )
        == places
    )
