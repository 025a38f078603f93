"""Tests for the correctness of scale-optimized operators and for expected query plans."""

import datetime
import random
from itertools import accumulate
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, write_tables
from tillbook import StarModel
from tillbook.feeds import FEEDS
from tillbook.measures import saved_filters
from tillbook.operators.calendar import date_span
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join, null_safe_join
from tillbook.operators.ordering import with_row_number, with_running_total
from tillbook.operators.sizing import fits_broadcast, measure_bytes
from tillbook.plans.estimates.outliers import score_ledger_anomalies
from tillbook.plans.facts.sales import conformed_net_sales, enrich_sales
from tillbook.plans.reports.movement import prime_cost_ranking
from tillbook.plans.reports.saved_views import slice_measures
from tillbook.plans.reports.weeks import rolling_4_week_avg
from tillbook.scratch import get_checkpoint_dir
from tillbook.sources.tables import span_from_footers


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(large_spark):
    """Return a skewed DataFrame (a third each: key 1, null keys, unique keys) and a lookup."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    df = large_spark.range(600, numPartitions=6).selectExpr(key_expr)
    lookup_df = large_spark.range(400).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS value"
    )
    return df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_standard_join(skewed, how):
    df, lookup_df = skewed
    standard_df = df.join(lookup_df, "key", how)
    null_safe_df = null_safe_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(standard_df)
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how, null_safe=True)
    ) == collect_sorted_rows(null_safe_df)


def test_hot_keys_stay_distributed_across_partitions(skewed):
    joined_df = lookup_join(*skewed, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_key[1] == partitions_per_key[None] == 6


def test_broadcast_size_estimate_includes_string_length(spark):
    df = spark.range(100)
    assert measure_bytes(df.selectExpr("string(id) AS code")) <= 10_000
    assert measure_bytes(df.selectExpr("repeat(string(id), 100) AS code")) > 10_000


def test_fits_broadcast_enforces_size_threshold(spark):
    df = spark.range(3_000_000)
    assert fits_broadcast(df.filter("id % 1000 = 0"))
    assert not fits_broadcast(df)


def test_row_numbers_span_partitions_with_nulls_last(large_spark):
    df = large_spark.range(500).selectExpr("nullif(id * 37 % 101, 7) AS value")
    numbered_df = with_row_number(df, ["value"])
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 3
    assert numbered_df.collect() == [
        (n, value) for n, (value,) in enumerate(collect_sorted_rows(df), start=1)
    ]


def test_running_total_spans_partitions(large_spark):
    df = large_spark.range(500).selectExpr(
        "cast((id * 37 % 101 - 9) / 4 AS decimal(9,2)) amount"
    )
    expected = accumulate(amount for (amount,) in collect_sorted_rows(df))
    actual = collect_sorted_rows(
        with_running_total(df, ["amount"], "amount"), "running_total"
    )
    assert [total for (total,) in actual] == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        *random_edges,
    ]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_small_dimension_is_broadcast_without_shuffling_sales(
    spark, sample_dir, plan_of
):
    plan = plan_of(enrich_sales(spark, sample_dir))
    assert "BroadcastHashJoin [feed" in plan
    assert "hashpartitioning(feed" not in plan


def test_sales_enrichment_excludes_ledger_codes_and_avoids_sort_merge_join(
    large_spark, sample_dir, plan_of
):
    plan = plan_of(enrich_sales(large_spark, sample_dir))
    assert "ShuffledHashJoin [feed" in plan
    assert "r365" not in plan and "SortMergeJoin" not in plan


def test_fact_has_one_file_per_month_regardless_of_task_count(large_spark, sample_dir):
    fact_df = conformed_net_sales(large_spark, sample_dir)
    month_count = (
        fact_df.selectExpr("trunc(transaction_date, 'month')").distinct().count()
    )
    assert len(fact_df.inputFiles()) == month_count


def test_calendar_span_uses_parquet_footer_statistics_when_available(
    spark, sample_dir, tmp_path
):
    scanned_span = date_span(
        StarModel.open(spark, sample_dir).feed_rows, "business_date"
    )
    assert span_from_footers(spark, sample_dir, FEEDS) == scanned_span
    for feed in FEEDS:
        arrow_table = pq.read_table(f"{sample_dir}/{feed.table.name}.parquet")
        pq.write_table(
            arrow_table, tmp_path / f"{feed.table.name}.parquet", write_statistics=False
        )
    assert span_from_footers(spark, str(tmp_path), FEEDS) is None
    assert StarModel.open(spark, str(tmp_path)).span == scanned_span


def test_ranking_distributes_duplicate_entries_across_partitions(large_spark, tmp_path):
    duplicate_entries = [("G", "A", 5100, "Food", "2024-01-01", -5, "2024-01-02")] * 900
    ranked_df = score_ledger_anomalies(
        large_spark, write_tables(tmp_path, r365_gl_entries=duplicate_entries)
    )
    partition_sizes_df = (
        ranked_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 450


def test_window_rows_per_scope_are_bounded_by_days_not_filter_count(
    spark, tmp_path, monkeypatch
):
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(n) for n in range(40)]
    filters = [(n, None, None, None, days[n // 40], days[n % 40]) for n in range(1600)]
    tables = {
        "dim_locations": [(1, None, None, None, "A")],
        "toast_transactions": [(None, "A", day, 1, 0, 1, day) for day in days[15:25]],
        "report_filters": filters,
    }
    spy = Mock(wraps=saved_filters._running_totals)
    monkeypatch.setattr(saved_filters, "_running_totals", spy)
    result_df = slice_measures(spark, write_tables(tmp_path, **tables))
    actual = collect_sorted_rows(result_df, "filter_id", "transactions")
    assert actual == [
        (n, sum(start <= day <= end for day in days[15:25]))
        for n, *_, start, end in filters
    ]
    assert spy.call_args.args[1].count() == 11


def test_totals_aggregate_without_broadcast(large_spark, sample_dir, plan_of):
    model = StarModel.open(large_spark, sample_dir)
    net_sales_agg = F.sum("net_sales").alias("net_sales")
    plan = plan_of(model.totals(model.sales, ["brand", "business_date"], net_sales_agg))
    assert "Broadcast" not in plan
    assert "HashAggregate(keys=[feed" in plan


def test_trailing_period_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(rolling_4_week_avg(spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(transaction_date," in plan
    assert "transaction_id" not in plan


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(prime_cost_ranking(spark, sample_dir))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
