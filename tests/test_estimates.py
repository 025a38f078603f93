"""Test jobs with no SQL reference against brute-force results, invariants or held-out data."""

import datetime
import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from tests.support import day, collect_sorted_rows, run_sql, sql_rows, write_tables
from tillbook import Warehouse
from tillbook.plans.checks.profile import approx_feed_volumes, approx_ticket_percentiles
from tillbook.plans.estimates.accounts import classify_uncoded_entries
from tillbook.plans.estimates.mappings import propose_store_mappings
from tillbook.plans.estimates.outliers import score_ledger_anomalies
from tillbook.plans.estimates.sales import (
    estimate_missing_sales,
    forecast_weekly_sales,
    location_segments,
)

MONDAY = day("2024-01-01")


def after(days):
    return MONDAY + datetime.timedelta(days)


def make_stores(count):
    return [(key, f"Store {key}", "Brand A", None, f"T-{key}") for key in range(count)]


def make_sale(location_key, days, amount):
    return None, f"T-{location_key}", after(days), amount, 0, 1, after(days + 1)


def entry(code, days, amount, account_code=5100, account_name="Food", entry_id=None):
    return (
        entry_id,
        code,
        account_code,
        account_name,
        after(days),
        amount,
        after(days + 1),
    )


@pytest.fixture(params=["sf0.001", "sf0.01", "messy"])
def data_dir(request, sample_root, messy_dir):
    return messy_dir if request.param == "messy" else str(sample_root / request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = sql_rows(
        data_dir,
        """-- uses: placed_sales
        SELECT brand, month_start, list(net_sales ORDER BY net_sales) FROM placed_sales
        WHERE net_sales IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_sorted_rows(approx_ticket_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(amounts)) for *key, amounts in groups
    ]
    for row, (*_, amounts) in zip(actual, groups):
        tolerance = len(amounts) / 500 + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """-- uses: feed_sales
        SELECT feed, date_trunc('month', export_date)::DATE AS month, count(*),
               count(DISTINCT source_id), count(DISTINCT code)
        FROM (SELECT feed, source_id, code, export_date FROM feed_sales UNION ALL
              SELECT 'r365', entry_id, location_code, export_date FROM r365_gl_entries)
        GROUP BY feed, ROLLUP (month)""",
    )
    actual = collect_sorted_rows(approx_feed_volumes(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_imputed_sales_match_iterative_proportional_fitting(spark, data_dir):
    daily_sales = run_sql(
        data_dir,
        """-- uses: placed_postings
        SELECT location_key, business_date, sum(net_sales)::DOUBLE AS sales,
               bool_or(is_sale) AS sold
        FROM placed_postings WHERE business_date IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    observed = daily_sales[daily_sales.sales > 0]
    sales_matrix = observed.pivot(
        index="location_key", columns="business_date", values="sales"
    )
    observed_mask = sales_matrix.notna().to_numpy(dtype=float)
    location_totals = sales_matrix.sum(axis=1).to_numpy()
    date_totals = sales_matrix.sum(axis=0).to_numpy()
    date_factors = np.ones(len(date_totals))
    connected_mask = observed_mask
    for _ in range(5000):
        location_factors = location_totals / (observed_mask @ date_factors)
        date_factors = date_totals / (location_factors @ observed_mask)
    for _ in sales_matrix.index:
        connected_mask = np.sign(connected_mask @ observed_mask.T @ observed_mask)
    sales_matrix[:] = np.where(
        connected_mask, np.outer(location_factors, date_factors), np.nan
    )
    fitted = sales_matrix.stack().to_dict()
    missing_keys = zip(
        daily_sales.location_key[~daily_sales.sold],
        daily_sales.business_date[~daily_sales.sold],
    )

    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimate_missing_sales(spark, data_dir))
    }
    assert actual == pytest.approx(
        {key: fitted[key] for key in missing_keys if key in fitted}, 1e-8
    )


def test_imputes_sales_only_within_connected_components(spark, tmp_path):
    chained_sales = [
        make_sale(key, n, (key + 1) * (n + 1))
        for key in range(8)
        for n in (key, key + 1)
    ]
    cost_days = [(0, 8), (0, 20), (0, 30), (9, 1)]
    data_dir = write_tables(
        tmp_path,
        dim_locations=make_stores(10),
        toast_transactions=[*chained_sales, make_sale(8, 20, 5)],
        r365_gl_entries=[entry(f"T-{key}", days, -1) for key, days in cost_days],
    )
    assert collect_sorted_rows(estimate_missing_sales(spark, data_dir)) == [
        (0, after(8), pytest.approx(9))
    ]


def test_single_small_sale_connects_two_high_volume_periods(spark, tmp_path):
    early_sales = [make_sale(0, days, 5000) for days in range(5)]
    late_sales = [make_sale(1, days, 3000) for days in range(5, 10)]
    data_dir = write_tables(
        tmp_path,
        dim_locations=make_stores(2),
        toast_transactions=[*early_sales, make_sale(0, 5, "0.05"), *late_sales],
        r365_gl_entries=[entry("T-1", 0, -1)],
    )
    assert collect_sorted_rows(estimate_missing_sales(spark, data_dir)) == [
        (1, MONDAY, pytest.approx(3e8))
    ]


def test_imputation_converges_with_weak_link_and_long_chain_over_5000_dates(
    spark, tmp_path
):
    early_sales = [
        make_sale(key, n, 50 + (n + key) % 2 * 20)
        for key in (0, 1)
        for n in range(2000)
    ]
    late_sales = [make_sale(2, days, 30) for days in range(2000, 4001)]
    chained_sales = [
        make_sale(3 + n, 4000 + n + step, 7) for n in range(1000) for step in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        dim_locations=make_stores(1003),
        toast_transactions=[
            *early_sales,
            make_sale(0, 2000, "0.05"),
            *late_sales,
            *chained_sales,
            make_sale(1, 1999, 60),
        ],
        r365_gl_entries=[entry("T-1002", 0, -1)],
    )
    # The linking sale is fitted exactly, so day 0 scales by store 0's fitted sales over that sale.
    fitted = 120 * 120_000 / 240_060
    expected = pytest.approx(7 * fitted / 0.05, rel=1e-4)
    assert collect_sorted_rows(estimate_missing_sales(spark, data_dir)) == [
        (1002, MONDAY, expected)
    ]


def test_segments_converge_with_inertia_no_worse_than_weekend_quartiles(
    spark, data_dir
):
    counts = run_sql(
        data_dir,
        """-- uses: placed_sales
        SELECT location_key, isodow(business_date) AS weekday, count(*) AS n FROM placed_sales
        WHERE business_date IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    counts = counts.pivot(index="location_key", columns="weekday", values="n").fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    actual = collect_sorted_rows(location_segments(spark, data_dir))
    keys, transactions, weekend_shares, labels = map(np.array, zip(*actual))
    assert list(keys) == list(counts.index)
    assert list(transactions) == list(counts.sum(axis=1))
    assert weekend_shares == pytest.approx(profiles[:, 5:].sum(axis=1))
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]

    clusters = [profiles[labels == label] for label in (1, 2, 3, 4)]
    distances = np.linalg.norm(
        [profiles - cluster.mean(axis=0) for cluster in clusters], axis=2
    )
    assert (np.choose(labels - 1, distances) <= distances.min(axis=0) + 0.005).all()

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) <= compute_inertia(
        np.array_split(profiles[np.lexsort((keys, weekend_shares))], 4)
    )


@pytest.mark.parametrize(
    ("weekdays", "segments"),
    [
        ([6, 0, 6], [1, 2, 1]),
        ([0] * 9 + [1, 2, 3], [1] * 9 + [2, 3, 4]),
        ([2, 2], [1, 1]),
    ],
)
def test_identical_profiles_share_a_segment_and_no_segment_is_empty(
    spark, tmp_path, weekdays, segments
):
    sales = [make_sale(key, weekday, 1) for key, weekday in enumerate(weekdays)]
    data_dir = write_tables(
        tmp_path, dim_locations=make_stores(12), toast_transactions=sales
    )
    assert [
        row[-1] for row in collect_sorted_rows(location_segments(spark, data_dir))
    ] == segments


@pytest.mark.parametrize(
    "scale, locations, bound",
    [("sf0.001", 10, 1.25), ("sf0.01", 10, 1.25), ("sf0.1", 100, 1)],
)
def test_forecast_error_is_bounded_relative_to_baseline(
    spark, sample_root, target, scale, locations, bound
):
    forecast_weekly_sales(spark, str(sample_root / scale), target)
    errors = Warehouse(spark, target)["forecast_errors"].read().first()
    assert errors.location_weeks >= 4 * locations
    assert errors.forecast_error < bound * errors.baseline_error


def test_backtest_detects_yearly_seasonality(spark, tmp_path):
    seasonal_pattern = [100, 300, 150, 220, 90, 260, 130, 280, 110, 170, 240, 80, 200]
    sales = [
        make_sale(0, 7 * week + 6, seasonal_pattern[week % 13]) for week in range(100)
    ]
    data_dir = write_tables(
        tmp_path, dim_locations=make_stores(1), toast_transactions=sales
    )
    rows = collect_sorted_rows(
        forecast_weekly_sales(spark, data_dir), "actual_sales", "forecast"
    )
    assert [forecast for _, forecast in rows] == pytest.approx(
        [110, 130, 260, 280], rel=0.01
    )


def test_test_period_does_not_leak_into_forecast(spark, tmp_path):
    history = [
        make_sale(key, 7 * week, 100 + week * key)
        for key in (0, 1)
        for week in range(10)
    ]
    history += [make_sale(2, 7 * week, 50) for week in (6, 7, 9)]

    def run_forecast(name, test_sales):
        sales = [
            *history,
            make_sale(1, 7 * 10, test_sales),
            make_sale(0, 7 * 13 + 6, None),
        ]
        data_dir = write_tables(
            tmp_path / name, dim_locations=make_stores(3), toast_transactions=sales
        )
        return collect_sorted_rows(forecast_weekly_sales(spark, data_dir))

    low_sales_rows = run_forecast("quiet", 1)
    high_sales_rows = run_forecast("busy", 9000)
    assert [row[:4] for row in low_sales_rows] == [
        (key, after(7 * week), int((key, week) == (1, 10)), baseline)
        for key, baseline in ((0, 100), (1, 107.5))
        for week in range(10, 14)
    ]
    assert [row[4] for row in low_sales_rows] == [row[4] for row in high_sales_rows]


def test_forecast_is_robust_to_duplicate_sales(spark, tmp_path):
    constant_sales = [
        make_sale(key, 7 * week + 6, 100) for key in range(5) for week in range(20)
    ]
    duplicates = [make_sale(0, 7 * 10, 100)] * 5000
    data_dir = write_tables(
        tmp_path,
        dim_locations=make_stores(5),
        toast_transactions=constant_sales + duplicates,
    )
    forecasts = [
        row.forecast for row in forecast_weekly_sales(spark, data_dir).collect()
    ]
    assert forecasts == pytest.approx([100] * 20, rel=0.15)


def test_classifier_is_accurate_on_held_out_entries(spark, sample_root, target):
    classify_uncoded_entries(spark, str(sample_root / "sf0.01"), target)
    report = Warehouse(spark, target)["account_classifier_accuracy"].read().first()
    assert report.entries > 1000
    assert report.accuracy > 0.98


def test_classifier_prefers_rare_close_match_over_frequent_similar_names(
    spark, tmp_path
):
    labeled_accounts = (
        [(5100, "Kitchen food")] * 50
        + [(6000, "Shift wages")] * 50
        + [(7000, "Kitchen hoods")]
    )
    # The misspellings are intentional, synthetic test data.
    expected = {
        "kitchen hoodz": "Other",
        "Kitchen hoodss": "Other",
        "Kitchn hoods": "Other",
        "  SHIFT WAGES ": "Labor",
        "Wages, night": "Labor",
        "Frozen food": "COGS",
        "§": "Other",
        "": "Other",
        None: "Other",
    }
    accounts = [*labeled_accounts, *((None, name) for name in expected)]
    data_dir = write_tables(
        tmp_path, r365_gl_entries=[entry("T-1", 0, -1, *row) for row in accounts]
    )
    predictions_df = classify_uncoded_entries(spark, data_dir)
    assert (
        dict(collect_sorted_rows(predictions_df, "account_name", "predicted_class"))
        == expected
    )


def test_proposes_store_mapping_for_each_evidence_type(spark, tmp_path):
    weekly_revenue = [(7 * week, 100 + week) for week in range(3)]
    orders = [("Q-RENAMED", days, amount) for days, amount in weekly_revenue]
    orders += [
        (code, 0, 5) for code in ("t-0 ", "QB-TOO-LONG", "QC", "Z4", "NOTHING", None)
    ]
    orders.append(("Q-TAKES-OVER", 101, 5))
    data_dir = write_tables(
        tmp_path,
        dim_locations=make_stores(6),
        toast_transactions=[make_sale(5, 100, 5)],
        qu_location_crosswalk=[(1, None, "QB-TOO-LONG"), (None, " STORE 2", "QC")],
        qu_transactions=[
            (None, code, after(n), gross, 0, 1, MONDAY) for code, n, gross in orders
        ],
        r365_gl_entries=[
            entry("T-3", days + 6, amount, 4000) for days, amount in weekly_revenue
        ],
    )
    assert collect_sorted_rows(
        propose_store_mappings(spark, data_dir), "location_key", "code", "evidence"
    ) == [
        (0, "t-0 ", "spelling"),
        (1, "QB-TOO-LONG", "spelling"),
        (2, "QC", "name"),
        (3, "Q-RENAMED", "revenue"),
        (4, "Z4", "digits"),
        (5, "Q-TAKES-OVER", "handover"),
        (None, "NOTHING", None),
    ]


def test_mistyped_sample_codes_map_to_correct_location(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    expected = sql_rows(
        data_dir,
        """-- uses: unmapped_codes
        SELECT feed, code, min(location_key) FROM unmapped_codes
        JOIN dim_locations ON upper(trim(code)) = trim(toast_loc_id) GROUP BY ALL""",
    )
    proposed = collect_sorted_rows(
        propose_store_mappings(spark, data_dir), "feed", "code", "location_key"
    )
    assert len(expected) > 20
    assert set(expected) <= set(proposed)


def test_injected_ledger_anomalies_rank_first(spark, tmp_path):
    rng = random.Random(2)

    def make_typical_amount(base_amount, days):
        seasonal_factor = 3 if 182 <= days < 213 else 1
        return Decimal(-base_amount * seasonal_factor * rng.randint(90, 110)).scaleb(-2)

    entries = [
        entry(f"T-{n}", days, make_typical_amount(10**n, days))
        for n in (1, 2, 3)
        for days in range(360)
    ]
    entries += [
        entry("T-1", 5, -1000, entry_id="large for this store"),
        entry("T-3", 5, -10, entry_id="small for this store"),
        entry("T-2", 5, 100, entry_id="wrong sign"),
        entry(None, 5, "-8000000000", 1900, entry_id="rare account"),
        entry("T-2", 5, None, entry_id="blank"),
    ]
    data_dir = write_tables(
        tmp_path, dim_locations=make_stores(4), r365_gl_entries=entries
    )
    ranked = score_ledger_anomalies(spark, data_dir).collect()
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(entries) + 1))
    assert {
        row.entry_id: (row.location_key, row.reason) for row in ranked[:4] + ranked[-1:]
    } == {
        "large for this store": (1, "larger than usual"),
        "small for this store": (3, "smaller than usual"),
        "wrong sign": (2, "unusual sign"),
        "rare account": (None, "larger than usual"),
        "blank": (2, "no amount"),
    }


def test_costs_proportional_to_sales_spike_are_not_anomalous(spark, tmp_path):
    daily_sales = [5000 if days == 50 else 500 + days * 37 % 400 for days in range(200)]
    entries = [
        entry("T-0", days, Decimal(-3 * x) / 10) for days, x in enumerate(daily_sales)
    ]
    entries[50] = entry("T-0", 50, -1500, entry_id="busy day")
    entries[60] = entry("T-0", 60, -1500, entry_id="quiet day")
    data_dir = write_tables(
        tmp_path,
        dim_locations=make_stores(1),
        toast_transactions=[
            make_sale(0, days, amount) for days, amount in enumerate(daily_sales)
        ],
        r365_gl_entries=entries,
    )
    scores = dict(
        collect_sorted_rows(
            score_ledger_anomalies(spark, data_dir), "entry_id", "anomaly_score"
        )
    )
    assert scores["busy day"] < 1 and scores["quiet day"] > 10
