"""Suggest a location for each unmapped store code.

Codes and locations are matched by an equi-join on derived match keys, avoiding pairwise comparison.
Evidence is keyed by normalized code (`spelling`), so case and punctuation variants share it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.accounts import REVENUE_ACCOUNTS, in_account_ranges
from tillbook.functions.money import tallies, totals
from tillbook.model import StarModel
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.trends import lag_weeks
from tillbook.plans.locations.audits import get_assigned_codes
from tillbook.schemas import (
    LEDGER_CROSSWALK,
    LEDGER_KEY,
    LOCATIONS,
    QU_CROSSWALK,
    QU_KEY,
)
from tillbook.scratch import checkpoint

# Confidence that each kind of evidence provides on its own.
_EVIDENCE_WEIGHTS = {
    "spelling": 0.95,  # a table maps the code to the location, ignoring case and punctuation
    "revenue": 0.9,  # revenue matches one of the location's codes for two consecutive weeks
    "name": 0.7,  # a crosswalk maps the code to the location's name
    "digits": 0.4,  # one of the location's codes has the same digits
    "handover": 0.4,  # sales start the day after they end under a location's code, or vice versa
}


def propose_store_mappings(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.1
) -> DataFrame:
    """Propose the most likely location for each unmapped store code, for manual review.

    `evidence` lists the kinds of evidence that matched and `confidence` combines their weights. A
    match key shared by several locations counts toward the lowest `location_key`, with its weight
    divided by the number of locations. Codes without enough evidence have a null location.
    """
    model = StarModel.open(spark, data_dir)
    weekly = checkpoint(_aggregate_weekly_activity(model))
    unmapped = (
        weekly.groupBy(*SOURCE_CODE_KEY, "spelling")
        .agg(*tallies("row_count"), *totals("amount"))
        .join(model.codes, SOURCE_CODE_KEY, "left_anti")
    )
    matches = _select_best_matches(*_build_match_evidence(model, weekly))
    proposals = matches.filter(F.col("confidence") >= min_confidence).join(
        model.locations, "location_key"
    )
    proposal_cols = ("location_key", "location_name", "confidence", "evidence")
    return unmapped.join(proposals, "spelling", "left").select(
        *SOURCE_CODE_KEY, "row_count", "amount", *proposal_cols
    )


def _plain(column: str) -> Column:
    return F.nullif(F.upper(F.regexp_replace(column, r"[^\p{L}\p{N}]", "")), F.lit(""))


def _evidence_columns(kind: str, value: Column) -> list[Column]:
    return [F.lit(kind).alias("kind"), value.alias("clue")]


def _aggregate_weekly_activity(model: StarModel) -> DataFrame:
    is_sale = F.isnotnull("transactions")
    sale_date = F.when(is_sale, F.col("business_date"))
    revenue = F.when(is_sale | in_account_ranges(REVENUE_ACCOUNTS), F.col("amount"))
    return (
        model.feed_rows.filter("code IS NOT NULL")
        .groupBy(*SOURCE_CODE_KEY, "week_start_date")
        .agg(
            F.count("*").alias("row_count"),
            *totals("amount"),
            F.sum(revenue).alias("takings"),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
        )
        .withColumn("spelling", _plain("code"))
    )


def _build_activity_evidence(weekly: DataFrame) -> DataFrame:
    """Build match keys from each normalized code's consecutive-week revenue and sales date range.

    `clue` is the join key for a known code and `sought` is the join key for an unknown one. They
    differ for a cutover (`handover`), where one code's end must match the other's start.
    """
    revenue_key = F.concat_ws(" ", "week_start_date", "week_before", "takings")
    revenue_evidence = (
        weekly.withColumn("week_before", lag_weeks("takings", 1, SOURCE_CODE_KEY))
        .filter("week_start_date IS NOT NULL AND takings > 0 AND week_before > 0")
        .select(
            "spelling",
            *_evidence_columns("revenue", revenue_key),
            revenue_key.alias("sought"),
        )
    )
    date_ranges = weekly.groupBy("spelling").agg(
        F.min("first_sale").alias("opens"),
        F.date_add(F.max("last_sale"), 1).alias("shuts"),
    )
    cutover_evidence = date_ranges.selectExpr(
        "spelling",
        "'handover' AS kind",
        """stack(2, 'opens ' || opens, 'shuts ' || opens,
                    'shuts ' || shuts, 'opens ' || shuts) AS (clue, sought)""",
    )
    return union_all([revenue_evidence, cutover_evidence]).dropna()


def _build_match_evidence(
    model: StarModel, weekly: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the match keys for each normalized code in the feeds and for each `location_key`."""
    assigned = get_assigned_codes(model).select(
        "location_key", _plain("code").alias("spelling")
    )
    unique_location = "if(min(location_key) = max(location_key), min(location_key), NULL) location_key"
    known_codes = assigned.groupBy("spelling").agg(F.expr(unique_location))
    activity = checkpoint(_build_activity_evidence(weekly))
    feed_codes = weekly.select("spelling").distinct()

    code_cols = _evidence_columns("spelling", F.col("spelling"))
    name_cols = _evidence_columns("name", _plain("location_name"))
    digit_cols = _evidence_columns(
        "digits", F.expr("nullif(regexp_replace(spelling, '[^0-9]', ''), '')")
    )
    location_evidence = [
        assigned.select("location_key", *code_cols),
        assigned.select("location_key", *digit_cols),
        model.source(LOCATIONS).select("location_key", *name_cols),
        activity.join(known_codes, "spelling").select("location_key", "kind", "clue"),
    ]
    # Exclude known codes from digit and activity evidence, which would only produce self-matches.
    indirect_evidence = feed_codes.select("spelling", *digit_cols).unionByName(
        activity.selectExpr("spelling", "kind", "sought AS clue")
    )
    code_evidence = [
        feed_codes.select("spelling", *code_cols),
        model.source(QU_CROSSWALK).select(
            _plain(QU_KEY.name).alias("spelling"), *name_cols
        ),
        model.source(LEDGER_CROSSWALK).select(
            _plain(LEDGER_KEY.name).alias("spelling"), *name_cols
        ),
        indirect_evidence.join(known_codes, "spelling", "left_anti"),
    ]
    return union_all(code_evidence).dropna(), union_all(location_evidence).dropna()


def _select_best_matches(
    code_evidence: DataFrame, location_evidence: DataFrame
) -> DataFrame:
    weight = F.create_map(
        *(F.lit(item) for pair in _EVIDENCE_WEIGHTS.items() for item in pair)
    )[F.col("kind")]
    location_lookup = location_evidence.groupBy("kind", "clue").agg(
        F.min("location_key").alias("location_key"),
        (weight / F.count_distinct("location_key")).alias("trust"),
    )
    candidates = (
        lookup_join(code_evidence, checkpoint(location_lookup), ["kind", "clue"])
        .groupBy("spelling", "location_key", "kind")
        .agg(F.max("trust").alias("trust"))
        .groupBy("spelling", "location_key")
        .agg(
            F.round(1 - F.product(1 - F.col("trust")), 6).alias("confidence"),
            F.concat_ws(",", F.sort_array(F.collect_list("kind"))).alias("evidence"),
        )
    )
    best_match = F.expr(
        "max(struct(confidence, -location_key, location_key, evidence)) AS best"
    )
    return candidates.groupBy("spelling").agg(best_match).select("spelling", "best.*")
