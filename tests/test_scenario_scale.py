"""Per-task memory for the scenario P&L stays bounded as accounts, scenarios and stores grow."""

from tests.support import assert_matches_reference, write_tables
from tillbook.operators import sizing
from tillbook.plans.reports.finance import pnl_under_assumptions


def test_shuffles_one_row_per_store_week(spark, tmp_path, shuffled_rows):
    accounts = range(5000, 7000, 50)
    data_dir = write_tables(
        tmp_path,
        dim_locations=[(1, None, None, None, "A")],
        r365_gl_entries=[
            ("G", "A", n, None, "2024-01-01", -5, "2024-01-02") for n in accounts
        ],
    )
    report_df = pnl_under_assumptions(spark, data_dir)
    assert max(shuffled_rows(report_df)) == 1
    assert_matches_reference(report_df, data_dir, "pnl_under_assumptions")


def test_large_feeds_are_aggregated_across_more_partitions(
    large_spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "_TASK_FILE_BYTES", 2000)
    report_df = pnl_under_assumptions(large_spark, messy_dir)
    assert report_df.rdd.getNumPartitions() > 3
    assert_matches_reference(report_df, messy_dir, "pnl_under_assumptions")
