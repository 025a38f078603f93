"""Tests for the tables and reports that the location dimension jobs write as side effects."""

import pytest

from tests.support import assert_matches_reference, collect_sorted_rows
from tillbook import StarModel, Warehouse
from tillbook.plans.facts.publish import publish_star_model
from tillbook.plans.locations import repair


def test_repair_reports_unresolved_mappings(spark, messy_dir, target):
    for _ in range(2):
        repair.repair_location_dimension(spark, messy_dir, target)
    warehouse = Warehouse(spark, target)
    assert_matches_reference(
        warehouse["dim_locations"].read(), messy_dir, "repair_location_dimension"
    )
    assert collect_sorted_rows(
        warehouse["refused_qu_mappings"].read(), "qu_store_code", "status"
    ) == [
        ("Q-0", "unknown_location"),
        ("Q-6b", "overruled"),
        ("Q-7-TOO-LONG", "too_long"),
        ("Q-99", "unknown_location"),
        (None, "unknown_location"),
    ]
    assert collect_sorted_rows(
        warehouse["unmapped_qu_locations"].read(), "location_key"
    ) == [(7,)]
    codes = [
        code
        for (code,) in collect_sorted_rows(
            warehouse["unmapped_qu_codes"].read(), "code"
        )
    ]
    assert codes == ["Q-0", "Q-6b", "Q-7-TOO-LONG", "T-1", None]
    stages_df = warehouse["qu_brand_before_and_after"].read().filter("location_key = 6")
    assert collect_sorted_rows(stages_df, "stage", "qu_store_code") == [
        ("after", "Q-6"),
        ("before", None),
    ]


def test_dimension_updates_are_cumulative_and_idempotent(spark, messy_dir, target):
    def apply_updates():
        repair.add_ledger_key(spark, messy_dir, target)
        repair.merge_location_snapshot(spark, messy_dir, target)
        repair.reapply_crosswalk(spark, messy_dir, target)
        return {
            row[0]: row[1:]
            for row in collect_sorted_rows(StarModel.open(spark, target).locations)
        }

    locations = apply_updates()
    assert locations[1] == ("Busy", "Brand A", "North", "T-1", "T-4", "T-1")
    assert locations[5] == ("Same code in both", "Brand B", "North", "X-5", None, None)
    assert locations[6] == (None, "Brand B", None, None, "Q-6b", None)
    assert locations[50] == (None, "Brand D", None, None, None, None)
    assert apply_updates() == locations
    publish_star_model(spark, messy_dir, target)
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(spark.table("dim_locations"))
    } == locations

    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(
        warehouse["overlong_crosswalk_lines"].read(), "location_key"
    ) == [(8,)]
    assert collect_sorted_rows(
        warehouse["rejected_crosswalk_lines"].read(), "line_text"
    ) == [("Q-3,x",)]
    assert warehouse["rejected_location_lines"].read().count() == 6


def test_interrupted_merge_leaves_dimension_unchanged(
    spark, messy_dir, target, stop_at
):
    repair.repair_location_dimension(spark, messy_dir, target)
    with stop_at("dim_locations", 2):
        repair.merge_location_snapshot(spark, messy_dir, target)
    stored_df = Warehouse(spark, target)["dim_locations"].read()
    assert_matches_reference(stored_df, messy_dir, "repair_location_dimension")


@pytest.mark.parametrize("table", ["crosswalk_changes", "dim_locations"])
def test_interrupted_backfill_returns_report_on_rerun(
    spark, messy_dir, target, stop_at, table
):
    with stop_at(table):
        repair.reapply_crosswalk(spark, messy_dir, target)
    for _ in range(2):
        report_df = repair.reapply_crosswalk(spark, messy_dir, target)
        assert_matches_reference(report_df, messy_dir, "reapply_crosswalk")
