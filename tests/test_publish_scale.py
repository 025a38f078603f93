"""Fact tables are written to monthly partitions without buffering rows for a sort."""

from collections import Counter

import pytest

from tests.support import assert_matches_reference, collect_sorted_rows
from tillbook.plans.facts.publish import publish_star_model
from tillbook.sources.stored_table import Table


def monthly_write_plan(df, output_dir) -> str:
    """Return the plan for a month-partitioned write, using the DataFrame's own session."""
    session = df._jdf.sparkSession()
    df.select("location_key", "month_start").createOrReplaceTempView("monthly_rows")
    session.sql(
        "CREATE TABLE monthly (location_key bigint, month_start date) USING parquet "
        f"PARTITIONED BY (month_start) LOCATION '{output_dir}'"
    )
    try:
        return (
            session.sql("EXPLAIN INSERT INTO monthly TABLE monthly_rows")
            .first()
            .getString(0)
        )
    finally:
        session.sql("DROP TABLE monthly")


def test_facts_are_published_without_a_sort(
    large_spark, messy_dir, tmp_path, monkeypatch
):
    written_dfs, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda *args: written_dfs.append(args[1]) or original_writer(*args),
    )
    totals_df = publish_star_model(large_spark, messy_dir)
    assert_matches_reference(totals_df, messy_dir, "publish_star_model")
    fact_dfs = [df for df in written_dfs if "month_start" in df.columns]
    assert len(fact_dfs) == 2
    for df in fact_dfs:
        plan = monthly_write_plan(df, tmp_path)
        assert "REBALANCE_PARTITIONS_BY_COL" in plan
        assert "Sort [month_start" not in plan


@pytest.mark.parametrize(("size", "months"), [(0, 1), (400, 3), (400, 40)])
def test_writes_one_file_per_month_preserving_nulls_and_duplicates(
    spark, target, size, months
):
    df = spark.range(size).selectExpr(
        "nullif(id % 2, 0) AS amount",
        f"add_months(DATE '2020-01-01', nullif(id % {months}, 0)) AS month_start",
    )
    original_conf = spark.conf.getAll
    stored_df = Table(spark, target).replace_by_month(df)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    files_per_partition = Counter(
        path.rpartition("/")[0] for path in stored_df.inputFiles()
    )
    assert list(files_per_partition.values()) == [1] * months
    assert spark.conf.getAll == original_conf
