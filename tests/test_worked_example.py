"""Tests for null handling, sign conventions and week boundaries on a hand-checkable dataset."""

from dataclasses import replace

import pytest

from tests.support import day, collect_sorted_rows, write_tables
from tillbook import Slicers, StarModel, Warehouse, evaluate
from tillbook.feeds import QU, TOAST
from tillbook.plans.checks.reconciliation import (
    attribute_sales,
    validate_conformed_sales,
)
from tillbook.plans.facts import publish
from tillbook.plans.facts.ledger import conform_gl
from tillbook.plans.facts.sales import brand_summary
from tillbook.plans.locations.audits import mapping_coverage
from tillbook.plans.reports import pnl
from tillbook.plans.reports.movement import prime_cost_bridge

EXPORTED = "2024-04-10"
TABLES = {
    "dim_locations": [
        (1, "A One", "Brand A", "North", "A-1"),
        (2, "A Two", "Brand A", "South", "A-2"),
        (3, "B One", "Brand B", "North", None),
        (4, "B Two", "Brand B", "South", None),
    ],
    "qu_location_crosswalk": [(3, "B One", "B-1")],
    "toast_transactions": [
        ("T1", "A-1", "2024-04-07", 100, 10, 2, EXPORTED),
        ("T2", "A-1", "2024-04-08", 200, 0, 4, EXPORTED),
        ("T3", "A-1", "2024-04-08", 200, 0, 4, EXPORTED),
        ("T4", "A-99", "2024-04-08", 50, 0, 1, EXPORTED),
        ("T5", None, "2024-04-08", 25, 0, 1, EXPORTED),
    ],
    "qu_transactions": [
        ("Q1", "B-1", "2024-04-08", 300, 24, 3, EXPORTED),
        ("Q2", "B-1", "2024-04-09", 80, None, 1, EXPORTED),
        ("Q3", "B-2", "2024-04-08", 120, 0, 2, EXPORTED),
        ("Q4", "B-1", "2024-04-02", 40, 40, 1, EXPORTED),
    ],
    "r365_gl_entries": [
        ("G1", "A-1", 5100, "Food", "2024-04-08", -120, EXPORTED),
        ("G2", "A-1", 6000, "Wages", "2024-04-08", -100, EXPORTED),
        ("G3", "A-1", 5999, "Vendor credit", "2024-04-09", 20, EXPORTED),
        ("G4", "A-1", 7000, "Rent", "2024-04-08", -500, EXPORTED),
        ("G5", "B-1", 5000, "Food", "2024-04-08", -69, EXPORTED),
        ("G6", "B-1", 6999, "Wages", "2024-04-02", -30, EXPORTED),
        ("G7", "A-2", 6000, "Wages", "2024-04-08", -45, EXPORTED),
        ("G8", "OFFICE", 6000, "Wages", "2024-04-08", -7, EXPORTED),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


def test_weekly_report(spark, data_dir):
    week1 = day("2024-04-01")
    week2 = day("2024-04-08")
    assert collect_sorted_rows(
        pnl.weekly_pnl(spark, data_dir).drop("location_name")
    ) == [
        ("Brand A", 1, week1, 100, None, None, None),
        ("Brand A", 1, week2, 400, 100, 100, 0.5),
        ("Brand A", 2, week2, None, None, 45, None),
        ("Brand B", 3, week1, 0, None, 30, None),
        ("Brand B", 3, week2, 276, 69, None, 0.25),
    ]


def test_checks_report_unmapped_locations_and_sales(spark, data_dir):
    assert collect_sorted_rows(mapping_coverage(spark, data_dir)) == [(2, 1, 1)]
    assert collect_sorted_rows(validate_conformed_sales(spark, data_dir)) == [
        (5, 4, 6, 2, 1, 575, 396, 776, 195, False)
    ]
    assert collect_sorted_rows(attribute_sales(spark, data_dir)) == [
        ("after", "Brand B", 3, 276),
        ("after", None, 1, 120),
        ("before", None, 4, 396),
    ]


def test_clean_feeds_pass_validation(spark, tmp_path):
    clean_tables = {
        name: rows[:2] if "transactions" in name else rows
        for name, rows in TABLES.items()
    }
    assert (
        validate_conformed_sales(spark, write_tables(tmp_path, **clean_tables))
        .first()
        .passed
    )


def test_duplicated_row_does_not_mask_dropped_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_locations=[(1, None, None, None, "A"), (2, None, None, None, "A")],
        toast_transactions=[(None, code, None, 5, 0, 1, EXPORTED) for code in "AB"],
    )
    metrics = validate_conformed_sales(spark, data_dir).first()
    assert (metrics.conformed_rows, metrics.difference, metrics.passed) == (2, 0, False)


def test_brand_summary_is_sorted(spark, data_dir):
    brands = brand_summary(spark, data_dir).collect()
    assert brands == [(1, "Brand A", 3, 500), (2, "Brand B", 3, 276)]


def test_prime_cost_is_a_ratio_of_sums(spark, data_dir):
    overall = evaluate(StarModel.open(spark, data_dir), ["prime_cost_pct"]).first()
    assert overall.prime_cost_pct == pytest.approx((169 + 175) / 776)


@pytest.mark.parametrize(
    ("dates", "sales"),
    [(None, (400, 276)), ("calendar_date <= '2024-04-03'", (100, 0))],
)
def test_date_slicer_selects_current_week_without_truncating_it(
    spark, data_dir, dates, sales
):
    model = StarModel.open(spark, data_dir)
    result_df = evaluate(model, ["current_week_sales"], ["brand"], Slicers(dates=dates))
    assert collect_sorted_rows(result_df) == list(zip(["Brand A", "Brand B"], sales))


def test_feed_can_be_reconfigured_as_gross(spark, data_dir):
    model = StarModel.open(spark, data_dir).with_feeds(
        [replace(TOAST, is_gross=True), QU]
    )
    assert collect_sorted_rows(evaluate(model, ["net_sales"])) == [(766,)]


def test_cost_fact_reports_unmapped_codes(spark, data_dir, target):
    conform_gl(spark, data_dir, target)
    problems_df = Warehouse(spark, target)["ledger_code_problems"].read()
    assert collect_sorted_rows(problems_df, "code", "matches", "labor") == [
        ("OFFICE", 0, 7)
    ]


def test_publish_retry_after_interruption_creates_sql_views(
    spark, data_dir, target, stop_at
):
    with stop_at("fct_sales"):
        publish.publish_star_model(spark, data_dir, target)
    publish.publish_star_model(spark, data_dir, target)
    monday_sales_df = spark.sql(
        """SELECT brand, sum(net_sales) FROM fct_sales
           JOIN dim_date ON calendar_date = transaction_date WHERE weekday = 0 GROUP BY brand"""
    )
    assert collect_sorted_rows(monday_sales_df) == [("Brand A", 400), ("Brand B", 276)]
    assert Warehouse(spark, target)["fct_gl"].read().count() == 6


def test_database_views_are_visible_to_other_sessions(spark, data_dir, target):
    spark.sql("CREATE DATABASE finance")
    publish.publish_star_model(spark, data_dir, target, database="finance")
    assert spark.newSession().table("finance.fct_sales").count() == 6


def test_prime_cost_bridge_separates_rate_and_mix_effects(spark, tmp_path):
    store_months = [("A", "01", 100, 50), ("B", "01", 100, 70)]
    store_months += [("A", "02", 100, 60), ("B", "02", 300, 210)]
    data_dir = write_tables(
        tmp_path,
        dim_locations=[
            (1, None, "Brand A", None, "A"),
            (2, None, "Brand A", None, "B"),
        ],
        toast_transactions=[
            (None, code, f"2024-{month}-15", sales, 0, 1, EXPORTED)
            for code, month, sales, _ in store_months
        ],
        r365_gl_entries=[
            (None, code, 5100, None, f"2024-{month}-15", -cost, EXPORTED)
            for code, month, _, cost in store_months
        ],
    )
    (february,) = prime_cost_bridge(spark, data_dir).collect()
    assert february[2:] == pytest.approx((0.6, 0.025, 0.05, 0.675))
