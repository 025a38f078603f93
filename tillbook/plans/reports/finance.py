"""Period-close reports: scenario analysis, budget variance and operating profit."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import TOAST
from tillbook.functions.accounts import (
    COGS_ACCOUNTS,
    LABOR_ACCOUNTS,
    OTHER_COST_ACCOUNTS,
    AccountRange,
    flip_cost_sign,
    in_account_ranges,
)
from tillbook.functions.money import to_money, prime_cost, ratio, sum_or_zero, totals
from tillbook.model import AMOUNT_COLUMNS, StarModel
from tillbook.operators.allocation import allocate
from tillbook.operators.calendar import fiscal_period_start
from tillbook.operators.joins import lookup_join, null_safe_join, union_all
from tillbook.operators.sizing import task_count
from tillbook.operators.versions import get_latest_versions
from tillbook.plans.reports.pnl import (
    FISCAL_REPORT_KEY,
    build_fiscal_report,
    with_prime_cost,
)
from tillbook.schemas import FISCAL_YEARS, LOCATION_BUDGETS
from tillbook.scratch import checkpoint


@dataclass(frozen=True)
class Assumptions:
    """Configurable business assumptions for a P&L. Any combination is valid."""

    fiscal: bool = False
    toast_gross: bool = False
    cogs_accounts: AccountRange = COGS_ACCOUNTS
    labor_accounts: AccountRange = LABOR_ACCOUNTS


_CORE_ACCOUNTS = {"cogs_accounts": (5100, 5299), "labor_accounts": (6000, 6199)}
SCENARIOS = {
    "base": Assumptions(),
    "fiscal": Assumptions(fiscal=True),
    "toast_gross": Assumptions(toast_gross=True),
    "accounts": Assumptions(**_CORE_ACCOUNTS),
    "combined": Assumptions(fiscal=True, toast_gross=True, **_CORE_ACCOUNTS),
}


def period_pnl(
    spark: SparkSession,
    data_dir: str,
    fiscal: bool = False,
    toast_gross: bool = False,
    cogs_accounts: AccountRange = COGS_ACCOUNTS,
    labor_accounts: AccountRange = LABOR_ACCOUNTS,
) -> DataFrame:
    """Return each location's P&L by week or fiscal period for the given sales rule and accounts."""
    scenario = Assumptions(fiscal, toast_gross, cogs_accounts, labor_accounts)
    return compare_scenarios(
        StarModel.open(spark, data_dir), {"chosen": scenario}
    ).drop("scenario")


def pnl_under_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the P&L for the base case, each alternative assumption, and all of them combined."""
    return compare_scenarios(StarModel.open(spark, data_dir), SCENARIOS)


def compare_scenarios(
    model: StarModel, scenarios: Mapping[str, Assumptions]
) -> DataFrame:
    """Return the P&L per scenario, location and period, reading and aggregating the feeds once.

    Each account range is summed in its own column, so a store-week stays one row regardless of the
    number of accounts and scenarios. Rows are exploded by scenario only after the last shuffle.
    """
    used_ranges = (
        codes
        for s in scenarios.values()
        for codes in (s.cogs_accounts, s.labor_accounts)
    )
    ranges = {
        codes: f"cost_{i}"
        for i, codes in enumerate(sorted(set(map(tuple, used_ranges))))
    }
    costs = model.ledger.filter(in_account_ranges(*ranges)).withColumns(
        {
            name: F.when(in_account_ranges(codes), flip_cost_sign())
            for codes, name in ranges.items()
        }
        | {f"has_{name}": in_account_ranges(codes) for codes, name in ranges.items()}
    )
    restated_sales = F.expr(
        f"if(feed = '{TOAST.name}', net_sales - discount, net_sales)"
    )
    sales = model.sales.withColumns(
        {"restated": restated_sales, "has_sales": F.lit(True)}
    )
    rows = union_all([sales, costs])
    grain = ["brand", "location_key", "week_start_date"]
    if any(scenario.fiscal for scenario in scenarios.values()):
        period_start = fiscal_period_start("business_date", model.source(FISCAL_YEARS))
        rows = rows.withColumn("fiscal_start", period_start)
        grain = [*grain, "fiscal_start"]
    feeds = (
        model.source(feed.table) for feed in (*model.sales_feeds, model.ledger_feed)
    )
    weekly_totals = model.totals(
        rows,
        grain,
        *totals("net_sales", "restated", *ranges.values()),
        *(
            F.expr(f"max(has_{name}) AS has_{name}")
            for name in ("sales", *ranges.values())
        ),
        tasks=task_count(*feeds),
    )

    def build_posting(name: str, scenario: Assumptions) -> Column:
        cogs = ranges[tuple(scenario.cogs_accounts)]
        labor = ranges[tuple(scenario.labor_accounts)]
        return F.struct(
            F.lit(name).alias("scenario"),
            F.col("fiscal_start" if scenario.fiscal else "week_start_date").alias(
                "period_start"
            ),
            F.col("restated" if scenario.toast_gross else "net_sales").alias(
                "net_sales"
            ),
            F.col(cogs).alias("cogs"),
            F.col(labor).alias("labor"),
            F.expr(f"has_sales OR has_{cogs} OR has_{labor}").alias("counts"),
        )

    postings = weekly_totals.select(
        "brand",
        "location_key",
        F.inline(F.array(*(build_posting(*item) for item in scenarios.items()))),
    )
    group_keys = ["scenario", "brand", "location_key", "period_start"]
    return with_prime_cost(
        postings.filter("counts").groupBy(*group_keys).agg(*totals(*AMOUNT_COLUMNS))
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's sales and prime cost per fiscal period with its latest budget.

    A period is included if it has actuals or a budget. Budgets are not prorated for incomplete
    periods, and those for unknown locations, years or periods are ignored.
    """
    model = StarModel.open(spark, data_dir)
    precedence = ["budget_id", "budget_net_sales", "budget_cogs", "budget_labor"]
    budget_versions = model.source(LOCATION_BUDGETS).filter(
        "fiscal_period BETWEEN 1 AND 12"
    )
    years = model.source(FISCAL_YEARS).select("fiscal_year")
    budget_versions = lookup_join(budget_versions, years, ["fiscal_year"], "left_semi")
    budgets = get_latest_versions(budget_versions, FISCAL_REPORT_KEY, precedence)
    budgets = budgets.join(model.locations, "location_key", "left_semi")

    cost = to_money(prime_cost())
    budget_cost = to_money(prime_cost("budget_cogs", "budget_labor"))
    sales_variance = to_money("net_sales - budget_net_sales")
    comparison = build_fiscal_report(model).join(budgets, FISCAL_REPORT_KEY, "full")
    return comparison.select(
        *FISCAL_REPORT_KEY,
        "net_sales",
        to_money("budget_net_sales").alias("budget_net_sales"),
        sales_variance.alias("sales_variance"),
        ratio(sales_variance, "budget_net_sales").alias("sales_variance_pct"),
        cost.alias("prime_cost"),
        budget_cost.alias("budget_prime_cost"),
        to_money(cost - budget_cost).alias("prime_cost_variance"),
        "prime_cost_pct",
        ratio(budget_cost, "budget_net_sales").alias("budget_prime_cost_pct"),
    )


def operating_profit(
    spark: SparkSession,
    data_dir: str,
    office_codes: tuple[str, ...] = ("OFFICE-FIN", "OFFICE-OPS", "COMMISSARY"),
) -> DataFrame:
    """Return each location's monthly profit after its own costs and allocated office overhead.

    Overhead is allocated in proportion to sales across locations with positive sales. If a month has
    none, it is reported on a row with a null location, so allocations always reconcile to the ledger.
    """
    model = StarModel.open(spark, data_dir)
    amounts = ("net_sales", "prime_cost", "other_cost")
    is_prime = in_account_ranges(COGS_ACCOUNTS, LABOR_ACCOUNTS)
    is_office = F.col("code").isin(*office_codes)
    costs = model.ledger.filter(is_prime | in_account_ranges(OTHER_COST_ACCOUNTS))
    overhead = costs.filter(is_office).groupBy("month_start")
    overhead = checkpoint(overhead.agg(sum_or_zero(flip_cost_sign()).alias("amount")))

    costs = costs.withColumn("prime_cost", F.when(is_prime, flip_cost_sign()))
    costs = costs.withColumn("other_cost", F.when(~is_prime, flip_cost_sign()))
    grain = ["location_key", "month_start"]
    monthly = model.totals(
        union_all([model.sales, costs.filter(~is_office)]), grain, *totals(*amounts)
    )
    monthly = checkpoint(monthly.fillna(0, amounts))

    positive_sales = monthly.filter("net_sales > 0")
    months_with_sales = positive_sales.select("month_start").distinct()
    unallocated = null_safe_join(
        overhead, months_with_sales, ["month_start"], "left_anti"
    )
    parts = [
        allocate(positive_sales, overhead, "month_start", "location_key", "net_sales"),
        monthly.filter("net_sales <= 0"),
        unallocated.filter("amount != 0").withColumnRenamed("amount", "share"),
    ]
    profit = to_money("net_sales - prime_cost - other_cost - share").alias("profit")
    report = union_all(parts).fillna(0, [*amounts, "share"])
    return report.select(
        *grain, *amounts, F.col("share").alias("overhead_share"), profit
    )
