"""Standard cost accruals: ledger entries derived from sales and a rate table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_TYPE, tallies, totals


def daily_code_sales(sales: DataFrame) -> DataFrame:
    """Sum transactions and net sales by raw `location_code` and `business_date`, across feeds."""
    grouped = sales.groupBy(F.col("code").alias("location_code"), "business_date")
    return grouped.agg(*tallies("transactions"), *totals("net_sales"))


def standard_rates(rates: DataFrame) -> DataFrame:
    """Keep the highest rate per store and account, breaking ties by account name (nulls last)."""
    valid_rates = rates.dropna(subset=["location_code", "account_code", "rate"])
    highest_rate = F.expr(
        "min(struct(-rate, account_name IS NULL, account_name, rate)) AS best"
    )
    return (
        valid_rates.groupBy("location_code", "account_code")
        .agg(highest_rate)
        .select("location_code", "account_code", "best.account_name", "best.rate")
    )


def build_accrual_entries(daily_sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a negative ledger entry per store, day and account with a rate, rounded to the cent.

    `entry_id` is derived from the entry's natural key, so it is unique and deterministic.
    """
    valid_sales = daily_sales.dropna(
        subset=["location_code", "business_date", "net_sales"]
    )
    return valid_sales.join(standard_rates(rates), "location_code").selectExpr(
        "concat_ws(':', 'STD', business_date, account_code, location_code) AS entry_id",
        "location_code",
        "account_code",
        "account_name",
        "business_date AS posting_date",
        f"cast(-round(net_sales * rate, 2) AS {MONEY_TYPE}) AS amount",
    )
