"""Test point-in-time location lookups: shuffles scale with the crosswalk; each sale appears once."""

import datetime
import random

from tests.support import day, collect_sorted_rows
from tillbook.operators import dated_codes
from tillbook.operators.calendar import DateSpan
from tillbook.scratch import checkpoint

SALES_SCHEMA = "feed string, code string, business_date date"
RECORDS_SCHEMA = (
    "feed string, code string, location_key bigint, valid_from date, valid_to date"
)


def date_at_offset(days):
    return None if days is None else day("2024-01-01") + datetime.timedelta(days)


def test_long_validity_range_does_not_shuffle_expanded_dates_or_sales(
    spark, monkeypatch, shuffled_rows
):
    session, shuffle_sizes = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")

    def checkpoint_spy(df):
        shuffle_sizes.extend(shuffled_rows(df))
        return checkpoint(df)

    monkeypatch.setattr(dated_codes, "checkpoint", checkpoint_spy)
    sales_df = session.createDataFrame(
        [("toast", "A", date_at_offset(n)) for n in range(1000)], SALES_SCHEMA
    )
    crosswalk_df = session.createDataFrame(
        [("toast", "A", 1, None, None)], RECORDS_SCHEMA
    )
    resolved_df = dated_codes.resolve_location_by_date(
        sales_df, crosswalk_df, DateSpan(date_at_offset(0), date_at_offset(999))
    )
    assert max(shuffle_sizes) <= 2
    assert shuffled_rows(resolved_df) == []
    assert collect_sorted_rows(resolved_df, "location_key") == [(1,)] * 1000


def test_overlapping_validity_ranges_resolve_each_sale_once(large_spark):
    rng = random.Random(5)
    bounds = [None] * 8 + list(range(-5, 35))
    crosswalk = [
        (
            "toast",
            f"C{n}",
            rng.randrange(4),
            date_at_offset(rng.choice(bounds)),
            date_at_offset(rng.choice(bounds)),
        )
        for n in range(30)
        for _ in range(n)
    ]
    sales = [
        ("toast", f"C{n}", date_at_offset(days))
        for n in range(30)
        for days in (None, *range(30))
    ]

    def is_valid_on(valid_from, valid_to, date):
        return (
            (valid_from or date) <= date <= (valid_to or date)
            if date
            else not (valid_from or valid_to)
        )

    def get_expected_location(code, date):
        matches = [
            row for row in crosswalk if row[1] == code and is_valid_on(*row[3:], date)
        ]
        matches.sort(key=lambda row: (row[3] or datetime.date.min, -row[2]))
        return matches[-1][2] if matches else None

    resolved_rows = dated_codes.resolve_location_by_date(
        large_spark.createDataFrame(sales, SALES_SCHEMA),
        large_spark.createDataFrame(crosswalk, RECORDS_SCHEMA),
        DateSpan(date_at_offset(0), date_at_offset(29)),
    ).collect()
    assert len(resolved_rows) == len(sales)
    assert set(map(tuple, resolved_rows)) == {
        (*sale, get_expected_location(*sale[1:])) for sale in sales
    }
