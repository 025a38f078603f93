"""Ledger anomaly scoring minimizes shuffles and checkpoints of the ledger entries."""

from tests.support import collect_sorted_rows, write_tables
from tillbook.operators import anomalies, ordering
from tillbook.operators.joins import null_safe_join, shuffled_once
from tillbook.plans.estimates.outliers import score_ledger_anomalies
from tillbook.scratch import checkpoint


def test_only_ranking_reshuffles_and_checkpoints_entries(
    large_spark, tmp_path, monkeypatch, shuffled_rows
):
    shuffle_counts, checkpoint_counts = [], []

    def checkpoint_spy(df):
        shuffle_counts.extend(shuffled_rows(df))
        checkpointed_df = checkpoint(df)
        checkpoint_counts.append(checkpointed_df.count())
        return checkpointed_df

    for module in (anomalies, ordering):
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    entries = [
        ("G", f"S{n % 20}", 5100, None, "2024-01-01", -n, "2024-01-02")
        for n in range(600)
    ]
    score_ledger_anomalies(large_spark, write_tables(tmp_path, r365_gl_entries=entries))
    assert [count for count in shuffle_counts if count > 100] == [600]
    assert [count for count in checkpoint_counts if count > 100] == [600]


def test_shuffled_once_matches_null_safe_join_and_distributes_hot_keys(large_spark):
    key_expr = "CASE id % 4 WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id) END AS key"
    df = large_spark.range(600, numPartitions=6).selectExpr(key_expr, "id")
    lookup_df = large_spark.range(8).selectExpr(key_expr, "id AS value")
    with shuffled_once(df, "key", tasks=5) as join_with:
        joined_df = join_with(lookup_df).drop("lane")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            null_safe_join(df, lookup_df, ["key"], "left")
        )
        partitions_per_key = (
            joined_df.selectExpr("key", "spark_partition_id()")
            .distinct()
            .groupBy("key")
            .count()
        )
        partitions_per_key = dict(partitions_per_key.collect())
    assert (
        partitions_per_key[""] > 3
        and partitions_per_key[None] > 3
        and partitions_per_key["2"] == 1
    )


def test_with_row_number_respects_task_count_and_drops_sort_columns(large_spark):
    df = large_spark.range(500).selectExpr("id", "-id AS backwards")
    numbered_df = ordering.with_row_number(
        df, ["backwards"], drop=["backwards"], tasks=5
    )
    assert numbered_df.rdd.getNumPartitions() == 5
    assert numbered_df.collect() == [(n + 1, 499 - n) for n in range(500)]
