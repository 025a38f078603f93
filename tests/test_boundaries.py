"""Boundary tests for the jobs' business rules, with hand-computed expected values."""

import datetime
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support import day, collect_sorted_rows, write_tables
from tillbook import StarModel, Warehouse
from tillbook.feeds import QU, TOAST
from tillbook.plans.checks import completeness, deliveries, profile
from tillbook.plans.estimates.outliers import daily_sales_outliers
from tillbook.plans.facts.ledger import accrue_costs
from tillbook.plans.facts.sales import conform_feeds, dated_crosswalk_sales
from tillbook.plans.reports import finance, movement, saved_views, weeks

MONDAY = day("2024-01-01")
STORES = [(1, "One", "Brand A", "North", "A"), (2, "Two", "Brand A", "North", "B")]


def date_at_offset(days: int | None) -> datetime.date | None:
    return None if days is None else MONDAY + datetime.timedelta(days)


def make_sale(days, amount, code="A", *, exported=0, sale_id=None, discount=0):
    return (
        sale_id,
        code,
        date_at_offset(days),
        amount,
        discount,
        1,
        date_at_offset(exported),
    )


def cost(days, amount, code="A", account=5100, *, exported=0, entry_id=None):
    return (
        entry_id,
        code,
        account,
        None,
        date_at_offset(days),
        -Decimal(amount),
        date_at_offset(exported),
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, sales=(), costs=(), *, columns=(), **tables):
        tables = {"dim_locations": STORES, **tables}
        data_dir = write_tables(
            tmp_path, toast_transactions=sales, r365_gl_entries=costs, **tables
        )
        return collect_sorted_rows(job(spark, data_dir), *columns)

    return run_job


def test_accruals_round_half_cents_away_from_zero(run):
    sales = [
        make_sale(n, amount)
        for n, amount in enumerate(["0.10", "-0.10", "0.09", "0.18", "0"])
    ]
    rates = [("A", 5100, "Food", "0.2500")]
    actual = run(
        accrue_costs, sales, columns=["posting_date", "amount"], cost_rates=rates
    )
    assert [str(amount) for _, amount in actual] == [
        "-0.03",
        "0.03",
        "-0.02",
        "-0.05",
        "0.00",
    ]


def test_audit_sample_selects_sale_with_running_total_on_interval_boundary(run):
    sales = [
        make_sale(0, "4999.99"),
        make_sale(1, "0.01"),
        make_sale(2, "0.01"),
        make_sale(3, "9999.99"),
        make_sale(4, 1),
    ]
    actual = run(
        profile.audit_sample, sales, columns=["business_date", "running_total", "hits"]
    )
    assert actual == [(date_at_offset(1), 5000, 1), (date_at_offset(3), 15000, 2)]


def test_week_exactly_at_threshold_ends_prime_cost_streak(run):
    costs = [cost(7 * week, "64.00" if week == 2 else "64.01") for week in range(6)]
    actual = run(
        movement.prime_cost_streaks,
        [make_sale(7 * week, 100) for week in range(6)],
        costs,
    )
    assert actual == [
        (
            1,
            date_at_offset(21),
            date_at_offset(35),
            3,
            300,
            Decimal("192.03"),
            pytest.approx(0.6401),
        )
    ]


def test_day_at_exactly_five_deviations_is_not_an_outlier(run):
    amounts = ["89.99", 98, 98, 100, 100, 100, 102, 102, 110]
    actual = run(
        daily_sales_outliers, [make_sale(7 * week, x) for week, x in enumerate(amounts)]
    )
    assert actual == [(1, MONDAY, Decimal("89.99"), 100, 2, pytest.approx(-5.005))]


def test_rows_are_late_from_eight_days_after_week_start(run):
    sales = [
        make_sale(0, 10, exported=7),
        make_sale(6, 5, exported=8),
        make_sale(0, 1, "B", exported=7),
    ]
    actual = run(deliveries.late_row_restatements, sales, [cost(3, 4, exported=9)])
    assert actual == [(1, MONDAY, 2, date_at_offset(9), 10, 15, None, 4)]


def test_gaps_are_bounded_by_sales_including_null_amounts(run):
    sales = [make_sale(1, 5), make_sale(2, 5), make_sale(4, None), make_sale(8, 5)]
    costs = [cost(days, 1) for days in (0, 4, 5, 5, 7, 9)]
    assert run(completeness.sales_gaps, sales, costs) == [
        (1, date_at_offset(3), date_at_offset(3), 1, 0),
        (1, date_at_offset(5), date_at_offset(7), 3, 2),
    ]


def test_same_store_sales_requires_sales_exactly_52_weeks_earlier(run):
    sales = [
        make_sale(6, 80),
        make_sale(364, 100),
        make_sale(7, 1, "B"),
        make_sale(370, 900, "B"),
    ]
    assert run(movement.same_store_sales, sales) == [
        ("Brand A", date_at_offset(364), 1, 100, 80, 0.25)
    ]


def test_filter_dates_select_current_week_without_truncating_it(run):
    ranges = [(None, 6), (7, 7), (14, None), (15, None), (3, 2)]
    filters = [
        (n, None, None, None, date_at_offset(start), date_at_offset(end))
        for n, (start, end) in enumerate(ranges)
    ]
    sales = [
        make_sale(0, 1),
        make_sale(6, 2),
        make_sale(7, 4),
        make_sale(13, 8),
        make_sale(14, 16, "unknown"),
    ]
    assert run(saved_views.slice_current_week, sales, report_filters=filters) == [
        (0, date_at_offset(0), 3),
        (1, date_at_offset(7), 12),
        (2, date_at_offset(14), None),
        (3, None, None),
        (4, None, None),
    ]


def test_rolling_window_spans_28_days_and_extends_before_filter_start(run):
    filters = [
        (days, None, None, None, date_at_offset(days), date_at_offset(days))
        for days in (2, 27, 28, 29, 30)
    ]
    sales = [make_sale(0, 100), make_sale(1, 10), make_sale(14, 0), make_sale(29, 20)]
    assert run(saved_views.slice_rolling_avg, sales, report_filters=filters) == [
        (2, date_at_offset(2), 3, 1, 110),
        (27, date_at_offset(27), 28, 2, 55),
        (28, date_at_offset(28), 28, 2, 5),
        (29, date_at_offset(29), 28, 2, 10),
        (30, None, 0, 0, None),
    ]


def test_constant_sales_average_700_on_sundays_and_560_midweek(run):
    columns = ["anchor_date", "net_sales", "rolling_4_week_avg"]
    actual = run(
        weeks.rolling_trend_weekly,
        [make_sale(n, 100) for n in range(31)],
        columns=columns,
    )
    assert actual == [
        *((date_at_offset(days), 700, 700) for days in (6, 13, 20, 27)),
        (date_at_offset(30), 300, 560),
    ]


def test_delivery_lag_cumulative_share_excludes_null_dates(run):
    sales = [make_sale(0, 1, exported=1)] * 3 + [
        make_sale(2, 1, exported=9),
        make_sale(None, 1),
    ]
    assert run(deliveries.delivery_lag, sales) == [
        ("toast", 1, 3, 0.75),
        ("toast", 7, 1, 1.0),
    ]


def test_deduplication_keeps_latest_version_and_all_null_id_rows(run):
    sales = [
        make_sale(6, 90, sale_id="T"),
        make_sale(7, 40, sale_id="T", exported=1),
        *[make_sale(7, 5)] * 2,
    ]
    costs = [cost(7, 10, entry_id="G")] * 2
    columns = ["week_start_date", "net_sales", "cogs", "prime_cost_pct"]
    actual = run(deliveries.deduplicated_weekly_pnl, sales, costs, columns=columns)
    assert actual == [(date_at_offset(7), 50, 10, 0.2)]


def test_new_feed_requires_only_configuration(run):
    kiosk = replace(QU, name="kiosk", location_columns=("location_name",))

    def job(spark, data_dir):
        model = StarModel.open(spark, data_dir).with_feeds([TOAST, kiosk])
        return conform_feeds(model, Warehouse(spark))

    orders = [
        (None, code, MONDAY, 10, 1, 1, MONDAY) for code in ("One", "Two", "Three")
    ]
    assert run(job, [make_sale(0, 5)], qu_transactions=orders) == [
        ("kiosk", "Brand A", 2, 2, 18),
        ("toast", "Brand A", 1, 1, 5),
    ]


def test_temporarily_reassigned_code_reverts_to_original_location(spark, run, target):
    mappings = [(1, "A", None, None), (2, "A", 3, 4), (9, "A", 5, 5), (2, "A", 6, 0)]
    mappings += [(2, "B", 2, None), (1, "B", 2, 2)]
    crosswalk = [
        (key, "toast", code, date_at_offset(start), date_at_offset(end))
        for key, code, start, end in mappings
    ]
    sales = [
        make_sale(days, 1, code) for code in "AB" for days in (1, 2, 3, 4, 5, None)
    ]
    actual = run(
        lambda spark, data_dir: dated_crosswalk_sales(spark, data_dir, target),
        sales,
        columns=["store_code", "transaction_date", "location_key"],
        dated_location_crosswalk=crosswalk,
    )
    assert [key for *_, key in actual] == [1, 1, 2, 2, 1, 1] + [1, 2, 2, 2]
    assert collect_sorted_rows(
        Warehouse(spark, target).read("uncovered_sales_codes")
    ) == [("toast", "B", 2, 2)]


def test_latest_budget_fully_replaces_earlier_versions(run):
    budgets = [(1, 1, 2024, 1, 500, 100, 100), (2, 1, 2024, 1, 80, None, 20)]
    budgets += [
        (3, 1, 2024, 2, 0, 5, 5),
        (4, 1, 2024, 13, 1, 1, 1),
        (5, 7, 2024, 1, 1, 1, 1),
    ]
    tables = {"location_budgets": budgets, "fiscal_years": [(MONDAY, 2024)]}
    assert run(
        finance.budget_variance, [make_sale(27, 100)], [cost(0, 30)], **tables
    ) == [
        (1, 2024, 1, 100, 80, 20, 0.25, 30, 20, 10, 0.3, 0.25),
        (1, 2024, 2, None, 0, None, None, None, 10, None, None, None),
    ]


def test_overhead_is_allocated_to_the_cent_or_left_unallocated(run):
    sales = [
        make_sale(0, 10),
        make_sale(0, 20, "B"),
        make_sale(31, -5),
        make_sale(None, 1),
        make_sale(None, 1, "B"),
    ]
    costs = [
        cost(0, 1, "OFFICE-FIN"),
        cost(0, 2, account=6999),
        cost(0, 3, account=7000),
    ]
    costs += [cost(31, 7, "COMMISSARY", 7999), cost(None, "-0.01", "OFFICE-OPS")]
    costs += [cost(0, 50, account=8000), cost(60, 0, "COMMISSARY")]
    assert run(finance.operating_profit, sales, costs) == [
        (1, date_at_offset(0), 10, 2, 3, Decimal("0.33"), Decimal("4.67")),
        (1, date_at_offset(31), -5, 0, 0, 0, -5),
        (1, None, 1, 0, 0, 0, 1),
        (2, date_at_offset(0), 20, 0, 0, Decimal("0.67"), Decimal("19.33")),
        (2, None, 1, 0, 0, Decimal("-0.01"), Decimal("1.01")),
        (None, date_at_offset(31), 0, 0, 0, 7, -7),
    ]
