"""The data sorted per task for the audit sample stays bounded as the feeds grow."""

from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_reference, collect_sorted_rows, write_tables
from tillbook.operators import sizing
from tillbook.plans.checks.profile import audit_sample


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(sizing, "_SORT_FILE_BYTES", 200)


@pytest.mark.parametrize(
    ("megabytes", "tasks"),
    [(1, None), (100, 50), (400, 200), (1600, 200), (16_000, 2000)],
)
def test_sort_task_count_scales_with_scan_size(spark, monkeypatch, megabytes, tasks):
    monkeypatch.setattr(sizing, "_estimated_bytes", Mock(return_value=megabytes << 20))
    assert sizing.sort_task_count(spark.range(1000, numPartitions=125)) == tasks


def test_few_large_scan_partitions_avoid_map_side_shuffle_sort(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_estimated_bytes", Mock(return_value=3200 << 20))
    assert sizing.sort_task_count(spark.range(1000, numPartitions=25)) == 200


def test_sample_with_nulls_and_duplicates_is_stable_with_more_partitions(
    spark, messy_dir, small_shares
):
    sample_df = audit_sample(spark, messy_dir)
    assert sample_df.rdd.getNumPartitions() > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_matches_reference(sample_df, messy_dir, "audit_sample")


def test_sample_avoids_skew_with_duplicate_sales_and_an_empty_feed(
    spark, tmp_path, small_shares
):
    duplicate_sales = [(None, None, None, 1, 0, 1, "2024-01-02")] * 900
    data_dir = write_tables(tmp_path, toast_transactions=duplicate_sales)
    sample_df = audit_sample(spark, data_dir, interval=Decimal("1.00"))
    assert collect_sorted_rows(sample_df, "running_total", "hits") == [
        (n, 1) for n in range(1, 901)
    ]
    partition_sizes_df = (
        sample_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 225
