"""Tests for evaluating named measures with slicers, and for the underlying calendar."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_rows, write_tables
from tillbook import Slicers, StarModel, evaluate
from tillbook.functions.money import exact_ratio_sort_keys, ratio
from tillbook.measures.definitions import MEASURES, DerivedMeasure
from tillbook.measures.evaluation import slice_facts
from tillbook.operators.calendar import DateSpan, attach_fiscal_calendar, build_calendar
from tillbook.plans.reports.saved_views import slice_measures
from tillbook.plans.reports.weeks import rolling_trend_daily
from tillbook.schemas import FISCAL_YEARS


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory):
    """Write five weeks of sales at 100 per day for two stores, with store B closed in week two."""
    days = [day("2024-04-01") + datetime.timedelta(n) for n in range(35)]
    open_days = {"A": days, "B": days[:7] + days[14:]}
    return write_tables(
        tmp_path_factory.mktemp("steady"),
        dim_locations=[
            (1, "One", "Brand A", "North", "A"),
            (2, "Two", "Brand B", "North", "B"),
        ],
        toast_transactions=[
            (None, code, date, 100, 0, 1, date)
            for code in open_days
            for date in open_days[code]
        ],
        r365_gl_entries=[("G", "OFFICE", 7000, "Rent", "2024-06-30", -1, "2024-07-01")],
        fiscal_years=[("2024-01-01", 2024)],
        report_filters=[
            (1, "Brand B", None, None, "2024-04-07", "2024-04-15"),
            (2, "Brand B", None, 1, None, None),
            (3, None, "North", None, "2024-04-15", "2024-04-07"),
        ],
    )


@pytest.fixture(scope="module")
def steady(spark, steady_dir):
    return StarModel.open(spark, steady_dir)


ROLLING_AVERAGES = {
    "2024-04-03": (300, 300),
    "2024-04-10": (500, 700),
    "2024-04-28": (700, 700),
    "2024-05-01": (560, 525),
    "2024-05-12": (700, 700),
    "2024-06-02": (None, None),
}


@pytest.mark.parametrize("anchor", ROLLING_AVERAGES)
def test_rolling_average_includes_dates_before_slicer_range(steady, anchor):
    slicers = Slicers(dates=F.col("calendar_date") == day(anchor))
    result_df = evaluate(
        steady, ["rolling_4_week_avg"], ["location_key"], slicers, keep_empty=True
    )
    assert collect_sorted_rows(result_df) == list(
        enumerate(ROLLING_AVERAGES[anchor], start=1)
    )


def test_daily_trend_matches_measures_evaluated_per_day(spark, messy_dir):
    measures = ["trailing_weeks", "rolling_4_week_avg"]
    group_cols = ["location_key", "calendar_date"]
    expected_df = evaluate(StarModel.open(spark, messy_dir), measures, group_cols)
    assert collect_sorted_rows(
        rolling_trend_daily(spark, messy_dir)
    ) == collect_sorted_rows(expected_df.dropna())


def test_closed_store_does_not_fall_back_to_its_last_week(steady):
    slicers = Slicers(locations="location_key = 1")
    measures = ["current_week_start", "current_week_sales"]
    result_df = evaluate(steady, measures, [], slicers, keep_empty=True)
    assert collect_sorted_rows(result_df) == [(day("2024-06-24"), None)]


def test_location_and_date_slicers_filter_measures_and_drill_through(steady):
    slicers = Slicers(locations="brand = 'Brand B'", dates="weekday >= 5")
    assert collect_sorted_rows(
        evaluate(steady, ["net_sales", "avg_weekly_sales"], [], slicers)
    ) == [(800, 200)]
    assert slice_facts(steady, steady.sales, slicers).count() == 8


def test_saved_filters_with_conflicts_or_reversed_dates_match_no_rows(
    spark, steady_dir
):
    actual = collect_sorted_rows(
        slice_measures(spark, steady_dir), "filter_id", "transactions", "net_sales"
    )
    assert actual == [(1, 2, 200), (2, 0, None), (3, 0, None)]


def test_custom_measures_reference_other_measures_by_name(steady):
    catalog = {
        **MEASURES,
        "avg_check": DerivedMeasure(ratio, ("net_sales", "transactions")),
    }
    assert collect_sorted_rows(
        evaluate(steady, ["avg_check"], ["region"], catalog=catalog)
    ) == [("North", 100)]
    with pytest.raises(ValueError, match="unknown measure 'avg_check'"):
        evaluate(steady, ["avg_check"])


def test_measures_by_fiscal_period(steady):
    fiscal_calendar_df = attach_fiscal_calendar(
        steady.calendar, "calendar_date", steady.source(FISCAL_YEARS)
    )
    measures = ["net_sales", "current_week_sales"]
    result_df = evaluate(
        steady, measures, ["fiscal_period"], calendar=fiscal_calendar_df
    )
    assert collect_sorted_rows(result_df) == [(4, 4900, 1400), (5, 1400, None)]


def test_fiscal_year_follows_4_4_5_with_extended_last_period(spark):
    years_df = spark.sql(
        "VALUES (DATE '2024-01-01', 2024) AS years (year_start, fiscal_year)"
    )
    calendar_df = build_calendar(spark, DateSpan(day("2023-12-31"), day("2025-01-05")))
    periods_df = (
        attach_fiscal_calendar(calendar_df, "calendar_date", years_df)
        .groupBy("fiscal_period")
        .count()
    )
    assert [length for _, length in collect_sorted_rows(periods_df)] == [
        *[28, 28, 35] * 3,
        28,
        28,
        42,
        1,
    ]


def test_reversed_date_span_builds_empty_calendar(spark):
    assert build_calendar(
        spark, DateSpan(day("2024-01-02"), day("2024-01-01"))
    ).isEmpty()


def test_equal_ratios_have_equal_sort_keys(spark):
    ratios_df = spark.sql(
        "VALUES (2.00, 3.00), (0.14, 0.21), (2e15BD, 3e15BD) AS r (cost, sales)"
    )
    assert (
        ratios_df.select(*exact_ratio_sort_keys("cost", "sales")).distinct().count()
        == 1
    )


def test_ratios_sort_correctly_beyond_double_precision(spark):
    big = 10**20
    expected = [
        (-3, 2),
        (-1, 2),
        (-1, 3),
        (0, 1),
        (big - 2, big - 1),
        (big - 1, big),
        (1, 1),
    ]
    values = ", ".join(f"({cost}.00, {sales}.00)" for cost, sales in reversed(expected))
    ratios_df = spark.sql(f"VALUES {values} AS ratios (cost, sales)")
    assert (
        ratios_df.orderBy(*exact_ratio_sort_keys("cost", "sales")).collect() == expected
    )
