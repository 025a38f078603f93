"""Outlier detection for daily sales and ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import FEED_TABLES, LEDGER
from tillbook.functions.money import totals
from tillbook.model import LOCATION_DAY_KEY, StarModel
from tillbook.operators.anomalies import (
    pack_scores,
    score_entries,
    unpack_scores,
    find_weekday_outliers,
)
from tillbook.operators.conform import SOURCE_CODE_KEY, unpivot_location_codes
from tillbook.operators.joins import shuffled_once
from tillbook.operators.ordering import with_row_number
from tillbook.operators.sizing import task_count


def daily_sales_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 8, max_deviations: int = 5
) -> DataFrame:
    """Find location-days with unusual sales for the weekday, e.g. from entry errors or outages."""
    model = StarModel.open(spark, data_dir)
    daily = model.totals(model.dated_sales, LOCATION_DAY_KEY, *totals("net_sales"))
    return find_weekday_outliers(daily, min_peers, max_deviations)


def score_ledger_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ledger entries by anomaly score, given their store, account, season and sales.

    `location_key` and `day_sales` are set only when the entry's code maps to exactly one location.
    Entries with a null amount have no score and are ranked last.
    """
    model = StarModel.open(spark, data_dir)
    unique_location = F.expr(
        "if(count(*) = 1, min(location_key), NULL) AS location_key"
    )
    code_lookup = (
        unpivot_location_codes(model.locations, [LEDGER])
        .groupBy(*SOURCE_CODE_KEY)
        .agg(unique_location)
    )
    daily = model.totals(model.dated_sales, LOCATION_DAY_KEY, *totals("net_sales"))
    ledger = model.ledger.select(
        "source_id", "code", "account_code", "business_date", "amount"
    )
    num_tasks = task_count(*map(model.source, FEED_TABLES))
    with shuffled_once(ledger, "code", num_tasks) as join_ledger:
        scored = score_entries(join_ledger, code_lookup.drop("feed"), daily).selectExpr(
            "source_id AS entry_id",
            "code AS location_code",
            "location_key",
            "account_code",
            "business_date AS posting_date",
            "amount",
            "day_sales",
            "expected_amount",
            "compared_with",
            "reason",
            "anomaly_score",
            "lane",
        )
        # `lane` salts the sort key, spreading identical entries across tasks to avoid skew.
        tiebreakers = [
            "entry_id",
            "location_code",
            "account_code",
            "posting_date",
            "amount",
            "lane",
        ]
        sort_keys = [F.desc_nulls_last("score_points"), *tiebreakers]
        packed = pack_scores(scored)
        ranked = with_row_number(
            packed, sort_keys, "anomaly_rank", drop=["lane"], tasks=num_tasks
        )
    return unpack_scores(ranked)
