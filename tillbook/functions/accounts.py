"""The chart of accounts and the ledger's sign convention."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

AccountRange = tuple[int, int]

# Inclusive account code range for each category.
REVENUE_ACCOUNTS = (4000, 4999)
COGS_ACCOUNTS = (5000, 5999)
LABOR_ACCOUNTS = (6000, 6999)
OTHER_COST_ACCOUNTS = (7000, 7999)

COST_CLASSES = {"COGS": COGS_ACCOUNTS, "Labor": LABOR_ACCOUNTS}


def in_account_ranges(*ranges: AccountRange) -> Column:
    """Return whether `account_code` falls within any of the ranges."""
    return F.expr(
        " OR ".join(f"account_code BETWEEN {low} AND {high}" for low, high in ranges)
    )


def account_class(classes: Mapping[str, AccountRange] = COST_CLASSES) -> Column:
    """Return the name of the first class whose range contains `account_code`, or null."""
    return F.coalesce(
        *(F.when(in_account_ranges(bounds), name) for name, bounds in classes.items())
    )


def flip_cost_sign(amount: Column | str = "amount") -> Column:
    """Convert a ledger amount to a cost. Uses negation, not `abs`, so credits reduce costs."""
    return F.negative(amount)
