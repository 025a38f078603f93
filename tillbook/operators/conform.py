"""Conform feeds to a common schema and map their rows to locations.

Code matching is exact: case and whitespace are significant, and nulls never match. A row with no
matching location is dropped, and a row with several matches is counted once for each. The jobs in
`plans.checks` report both cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feeds import Feed
from tillbook.functions.accounts import (
    COGS_ACCOUNTS,
    LABOR_ACCOUNTS,
    flip_cost_sign,
    in_account_ranges,
)
from tillbook.functions.money import SALE_AMOUNT_TYPE

SOURCE_CODE_KEY = ["feed", "code"]


def _shared_columns(feed: Feed) -> list[str]:
    return [
        f"{feed.name!r} AS feed",
        f"{feed.id_column} AS source_id",
        f"{feed.code_column} AS code",
        f"{feed.date_column} AS business_date",
        "export_date" if feed.table.stamped else "cast(NULL AS date) AS export_date",
    ]


def normalize_sales(df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a sales feed to the common schema, with `net_sales`, `discount` and `guests`.

    `transactions` is 1 in every row, so counts can be summed across aggregation stages like amounts.
    """
    return df.selectExpr(
        *_shared_columns(feed),
        f"cast({feed.net_amount} AS {SALE_AMOUNT_TYPE}) AS net_sales",
        f"cast({feed.discount_column or 'NULL'} AS {SALE_AMOUNT_TYPE}) AS discount",
        f"cast({feed.guests_column or 'NULL'} AS int) AS guests",
        "1L AS transactions",
    )


def normalize_ledger(df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a ledger to the common schema, with accounts, signed `amount` and `entries` set to 1."""
    return df.selectExpr(
        *_shared_columns(feed),
        "account_code",
        "account_name",
        f"{feed.amount_column} AS amount",
        "1L AS entries",
    )


def split_costs(entries: DataFrame) -> DataFrame:
    """Filter to cost accounts and add each cost as positive `cogs` or `labor`."""
    cost = flip_cost_sign()
    return entries.filter(in_account_ranges(COGS_ACCOUNTS, LABOR_ACCOUNTS)).withColumns(
        {
            "cogs": F.when(in_account_ranges(COGS_ACCOUNTS), cost),
            "labor": F.when(in_account_ranges(LABOR_ACCOUNTS), cost),
        }
    )


def unpivot_location_codes(locations: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Unpivot the dimension to one row per location, `feed` and non-null `code`.

    This replaces an OR condition across code columns with one equi-join for all feeds. A code that
    appears in two of a location's columns for the same feed is deduplicated.
    """
    pairs = ", ".join(
        f"struct({feed.name!r} AS feed, {column} AS code)"
        for feed in feeds
        for column in feed.location_columns
    )
    codes = locations.selectExpr("*", f"inline(array_distinct(array({pairs})))")
    return codes.filter("code IS NOT NULL")


def count_matches(codes: DataFrame) -> DataFrame:
    """Count locations per `feed` and `code` in the output of `unpivot_location_codes`, as `matches`."""
    return codes.groupBy(*SOURCE_CODE_KEY).agg(F.count("*").alias("matches"))
