"""Feed profiling and sampling for validating a load before use."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import FEED_TABLES, FEEDS
from tillbook.functions.dates import month_start
from tillbook.functions.money import MONEY_TYPE, SALE_AMOUNT_TYPE, tallies
from tillbook.model import StarModel
from tillbook.operators.joins import union_all
from tillbook.operators.ordering import with_running_total
from tillbook.operators.quality import find_key_violations, profile_columns
from tillbook.operators.sizing import sort_task_count
from tillbook.schemas import LOCATIONS, QU_CROSSWALK, TableSchema
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_table

# The columns that the model treats as keys, and whether each is nullable.
_KEY_CHECKS = (
    (LOCATIONS, "location_key", False),
    (LOCATIONS, "toast_loc_id", True),
    (QU_CROSSWALK, "location_key", False),
    (QU_CROSSWALK, "qu_store_code", False),
    *((feed.table, feed.id_column, False) for feed in FEEDS),
)

# 2^14 HyperLogLog registers give a standard error of 0.8%; percentile rank error is at most 1/2000.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2000


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls and duplicates in every key column. One distinct row means exact duplicates."""

    def check_key(table: TableSchema, key: str, allow_null: bool) -> DataFrame:
        df = read_table(spark, data_dir, table).select(*table.columns)
        return find_key_violations(df, key, allow_null).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS column_name",
            f"string({key}) AS key_value",
            "row_count",
            "distinct_rows",
        )

    return union_all(
        run_concurrently(spark, *(partial(check_key, *spec) for spec in _KEY_CHECKS))
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, exact distinct counts and min/max for each column of the three feeds."""
    tables = {table.name: read_table(spark, data_dir, table) for table in FEED_TABLES}
    return union_all(
        profile_columns(df, df.columns).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables.items()
    )


def approx_feed_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids and store codes per feed, by export month and over all time.

    The all-time rows have a null month. They merge the monthly sketches, so each row is read once.
    """
    sketch_columns = {"source_id": "distinct_ids", "code": "distinct_codes"}
    monthly = (
        StarModel.open(spark, data_dir)
        .feed_rows.groupBy("feed", month_start("export_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(column)
                for column in sketch_columns
            ),
        )
    )
    return monthly.groupingSets(
        [["feed", "month_start"], ["feed"]], "feed", "month_start"
    ).agg(
        *tallies("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(column)).alias(name)
            for column, name in sketch_columns.items()
        ),
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 ticket size per brand and month."""
    model = StarModel.open(spark, data_dir)
    sales = model.place(
        model.sales.dropna(subset="net_sales"), "brand", feeds=model.sales_feeds
    )
    monthly = sales.groupBy("brand", "month_start").agg(
        F.count("*").alias("transactions"),
        F.percentile_approx("net_sales", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
            "at"
        ),
    )
    return monthly.selectExpr(
        "* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def audit_sample(
    spark: SparkSession, data_dir: str, interval: Decimal = Decimal("5000.00")
) -> DataFrame:
    """Draw a deterministic monetary unit sample of each feed's sales, every `interval` dollars."""
    model = StarModel.open(spark, data_dir)
    sampling_jobs = (
        partial(_sample_monetary_units, model.with_feeds([feed]).sales, interval)
        for feed in model.sales_feeds
    )
    return union_all(run_concurrently(spark, *sampling_jobs))


def _sample_monetary_units(sales: DataFrame, interval: Decimal) -> DataFrame:
    # Duplicate rows are interchangeable. Breaking ties by scan position, which is stable across
    # retries, lets heavily duplicated rows span several partitions.
    population = sales.filter("net_sales > 0").selectExpr(
        "feed",
        "source_id",
        "code",
        "business_date",
        "bigint(net_sales * 100) AS cents",
        "monotonically_increasing_id() AS scan_position",
    )
    sort_keys = ["business_date", "code", "source_id", "cents", "scan_position"]
    step_cents = int(interval * 100)
    tasks = sort_task_count(population)
    cumulative = with_running_total(
        population, sort_keys, "cents", "running_cents", tasks=tasks
    )
    return cumulative.selectExpr(
        "feed",
        f"cast(running_cents * 0.01 AS {MONEY_TYPE}) AS running_total",
        "source_id",
        "code",
        "business_date",
        f"cast(cents * 0.01 AS {SALE_AMOUNT_TYPE}) AS net_sales",
        f"running_cents div {step_cents} - (running_cents - cents) div {step_cents} AS hits",
    ).filter("hits > 0")
