"""The cost fact, account totals and standard costs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.accounts import account_class, flip_cost_sign
from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    to_money,
    zero_if_null,
    ratio,
    tallies,
    total,
    totals,
)
from tillbook.model import StarModel
from tillbook.operators.accruals import build_accrual_entries, daily_code_sales
from tillbook.schemas import COST_RATES
from tillbook.session import run_concurrently
from tillbook.sources.stored_table import Audit
from tillbook.sources.warehouse import Warehouse


def store_cost_fact(
    model: StarModel, warehouse: Warehouse, audit: Audit | None = None
) -> DataFrame:
    """Overwrite `fct_gl`, partitioned by month, with one row per cost entry and location."""
    fact = model.place(model.costs, feeds=[model.ledger_feed]).selectExpr(
        "location_key",
        "business_date AS posting_date",
        "cogs AS cogs_amount",
        "labor AS labor_amount",
        "month_start",
    )
    return warehouse["fct_gl"].replace_by_month(fact, audit)


def conform_gl(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cost fact as positive COGS or labor, resolving locations by either system's code.

    Codes whose costs match no location, or more than one, are written to `ledger_code_problems`.
    """
    model = StarModel.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    invalid_codes = model.totals_by_matches(
        model.costs, ["code"], *tallies("entries"), *totals("cogs", "labor")
    ).filter("matches != 1")
    fact, _ = run_concurrently(
        spark,
        partial(store_cost_fact, model, warehouse),
        partial(warehouse["ledger_code_problems"].replace, invalid_codes),
    )
    return fact.drop("month_start")


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and credits per account, classified as COGS, labor or neither."""
    monthly = (
        StarModel.open(spark, data_dir)
        .ledger.groupBy("month_start", "account_code")
        .agg(
            *tallies("entries"),
            total(flip_cost_sign()).alias("cost_amount"),
            total("if(amount > 0, amount, NULL)").alias("credit_amount"),
        )
    )
    return monthly.select(
        "month_start",
        "account_code",
        account_class().alias("account_class"),
        "entries",
        "cost_amount",
        "credit_amount",
    )


def accrue_costs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write standard-cost accruals: each store's daily net sales times its rate per account."""
    entries = _compute_accruals(StarModel.open(spark, data_dir))
    return Warehouse(spark, target)["accrued_costs"].replace(entries)


def accrual_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked costs with standard costs by store, month and account."""
    model = StarModel.open(spark, data_dir)
    key_cols = ["location_code", "month_start", "account_code"]
    standard = (
        _compute_accruals(model)
        .withColumn("month_start", month_start("posting_date"))
        .groupBy(*key_cols)
        .agg(total(flip_cost_sign()).alias("standard_cost"))
    )
    booked = (
        model.ledger.withColumnRenamed("code", "location_code")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("booked_entries"),
            total(flip_cost_sign()).alias("booked_cost"),
        )
    )
    return (
        standard.join(booked, key_cols, "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("booked_entries", "booked_cost")}
        )
        .withColumn("variance", to_money("booked_cost - standard_cost"))
        .withColumn("variance_pct", ratio("variance", "standard_cost"))
    )


def _compute_accruals(model: StarModel) -> DataFrame:
    return build_accrual_entries(
        daily_code_sales(model.sales), model.source(COST_RATES)
    )
