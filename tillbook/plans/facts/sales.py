"""The sales fact and its aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import TOAST
from tillbook.functions.money import (
    to_money,
    ratio,
    tallies,
    tally,
    sum_or_zero,
    totals,
)
from tillbook.model import StarModel
from tillbook.operators.accruals import daily_code_sales
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.dated_codes import resolve_location_by_date
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_row_number
from tillbook.operators.quality import require_empty
from tillbook.schemas import DATED_CROSSWALK, LOCATIONS
from tillbook.sources.warehouse import Warehouse

LOCATION_ATTRIBUTES = ("location_name", "brand", "region")


def sales_fact(model: StarModel, *columns: str) -> DataFrame:
    """Return one row per sale and location, with any extra feed, calendar or location columns."""
    attributes = [name for name in columns if name in model.locations.columns]
    return model.place(model.sales, *attributes, feeds=model.sales_feeds).selectExpr(
        "location_key", "business_date AS transaction_date", "net_sales", *columns
    )


def conformed_net_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write transaction-level net sales from both feeds, mapped to their locations.

    Rows are not deduplicated: the fact has no id, so identical rows are separate sales.
    """
    fact = sales_fact(StarModel.open(spark, data_dir), "month_start")
    table = Warehouse(spark, target)["conformed_net_sales"]
    return table.replace_by_month(fact).drop("month_start")


def dated_crosswalk_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sales using a point-in-time location lookup, so reused codes do not restate history.

    Codes with sales that no crosswalk record covers are written to `uncovered_sales_codes`. The
    fact is only published if stored plus uncovered row counts and net sales reconcile to each feed.
    """
    model = StarModel.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    crosswalk = model.source(DATED_CROSSWALK).withColumnRenamed("store_code", "code")
    location_keys = model.source(LOCATIONS).select("location_key")
    crosswalk = lookup_join(crosswalk, location_keys, ["location_key"], "left_semi")
    sales = resolve_location_by_date(model.sales, crosswalk, model.span)
    uncovered = sales.filter("location_key IS NULL").groupBy(*SOURCE_CODE_KEY)
    uncovered = warehouse["uncovered_sales_codes"].replace(
        uncovered.agg(*tallies("transactions"), *totals("net_sales"))
    )

    def audit(staged: DataFrame) -> None:
        staged_sales = staged.selectExpr("feed", "1L AS transactions", "net_sales")
        expected = _feed_totals(model, model.sales)
        signed_totals = [
            _feed_totals(model, staged_sales),
            uncovered.drop("code"),
            expected.selectExpr(
                "feed", "-transactions AS transactions", "-net_sales AS net_sales"
            ),
        ]
        diffs = (
            tally("transactions").alias("rows"),
            sum_or_zero("net_sales").alias("dollars"),
        )
        mismatches = (
            union_all(signed_totals)
            .groupBy("feed")
            .agg(*diffs)
            .filter("rows != 0 OR dollars != 0")
        )
        require_empty(
            mismatches, "placed and uncovered sales do not add up to the feeds"
        )

    fact = sales.filter("location_key IS NOT NULL").selectExpr(
        "feed",
        "source_id",
        "code AS store_code",
        "location_key",
        "business_date AS transaction_date",
        "net_sales",
        "month_start",
    )
    return warehouse["dated_sales"].replace_by_month(fact, audit).drop("month_start")


def _feed_totals(model: StarModel, sales: DataFrame) -> DataFrame:
    """Sum transactions and net sales per model feed, grouping any other rows under a null feed.

    A global aggregate lets Spark avoid serializing and deserializing a wide decimal sum per row.
    """
    feed_names = [feed.name for feed in model.sales_feeds]
    predicates = {f"{name!r}": f"feed = {name!r}" for name in feed_names}
    predicates["NULL"] = f"({' OR '.join(predicates.values())}) IS NOT TRUE"
    aggs = ", ".join(
        f"struct({name} AS feed, sum(transactions) FILTER (WHERE {predicate}) AS transactions,"
        f" sum(net_sales) FILTER (WHERE {predicate}) AS net_sales)"
        for name, predicate in predicates.items()
    )
    return sales.selectExpr(f"array({aggs}) AS feeds").selectExpr("inline(feeds)")


def conform_feeds(model: StarModel, warehouse: Warehouse) -> DataFrame:
    """Write the sales fact for any number of feeds and return a summary by feed and brand."""
    fact = sales_fact(model, "feed", "month_start")
    fact = warehouse["conformed_feed_sales"].replace_by_month(fact)
    return summarize_sales(fact, model.locations, "feed").drop("last_date")


def summarize_sales(
    fact: DataFrame, locations: DataFrame, *group_cols: str
) -> DataFrame:
    """Return location count, transactions, net sales and latest date by `group_cols` and brand."""
    location_totals = fact.groupBy(*group_cols, "location_key").agg(
        F.count("*").alias("transactions"),
        *totals("net_sales"),
        F.max("transaction_date").alias("last_date"),
    )
    return (
        location_totals.join(locations, "location_key")
        .groupBy(*group_cols, "brand")
        .agg(
            F.count("*").alias("locations"),
            *tallies("transactions"),
            *totals("net_sales"),
            F.max("last_date").alias("last_date"),
        )
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich conformed sales with location name, brand, region and calendar week."""
    week_cols = ("week_start_date", "weekday")
    fact = sales_fact(StarModel.open(spark, data_dir), *LOCATION_ATTRIBUTES, *week_cols)
    return fact.select(
        "location_key",
        *LOCATION_ATTRIBUTES,
        "transaction_date",
        *week_cols,
        "net_sales",
    )


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions and net sales per brand, ordered by brand, as a completeness check."""
    model = StarModel.open(spark, data_dir)
    brands = model.totals(
        model.sales, ["brand"], *tallies("transactions"), *totals("net_sales")
    )
    return with_row_number(brands, ["brand"])


def restate_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly brand sales with a restatement treating toast sales as gross of discounts."""
    model = StarModel.open(spark, data_dir)
    restated = F.expr(f"if(feed = '{TOAST.name}', net_sales - discount, net_sales)")
    weekly = model.totals(
        model.sales.withColumn("restated_net_sales", restated),
        ["brand", "week_start_date"],
        *tallies("transactions"),
        *totals("net_sales", "restated_net_sales"),
    )
    return weekly.withColumn("difference", to_money("restated_net_sales - net_sales"))


def daily_source_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net sales per raw store code in both feeds, without the location dimension."""
    return daily_code_sales(StarModel.open(spark, data_dir).sales)


def discount_and_guest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average check, sales per guest and discount rate by location and month.

    Each ratio only uses sales with both a numerator and a denominator, so nulls do not bias it.
    """
    model = StarModel.open(spark, data_dir)
    sales = model.sales.filter("net_sales IS NOT NULL").selectExpr(
        "* EXCEPT (guests)",
        "if(guests > 0, guests, NULL) AS guests",
        "if(guests > 0, net_sales, NULL) AS guest_sales",
        "net_sales + discount AS gross_sales",
    )
    monthly = model.totals(
        sales,
        ["location_key", "month_start"],
        *tallies("transactions", "guests"),
        *totals("net_sales", "guest_sales", "discount", "gross_sales"),
    )
    return monthly.select(
        "location_key",
        "month_start",
        "transactions",
        "net_sales",
        ratio("net_sales", "transactions").alias("avg_check"),
        "guests",
        ratio("guest_sales", "guests").alias("sales_per_guest"),
        ratio("discount", "gross_sales").alias("discount_rate"),
    )
