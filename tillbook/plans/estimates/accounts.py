"""Classify ledger entries that are excluded from prime cost because they have no account code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.accounts import COST_CLASSES, account_class
from tillbook.functions.money import ratio, tallies, tally, totals
from tillbook.model import StarModel
from tillbook.operators.name_classifier import classify_names, normalize_name
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

_OTHER = "Other"
_LABELS = [*COST_CLASSES, _OTHER]
_HOLDOUT_FRACTION = 0.2


def classify_uncoded_entries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict from its account name whether each uncoded entry is COGS, labor or neither.

    The classifier is trained on all coded entries. `account_classifier_accuracy` reports the same
    method's accuracy on a 20% holdout set when trained on the remaining coded entries.
    """
    ledger = StarModel.open(spark, data_dir).ledger
    label = F.when(
        F.isnotnull("account_code"), F.coalesce(account_class(), F.lit(_OTHER))
    )
    # Hash the id so that duplicates of an entry cannot leak across the train/test split.
    is_held_out = F.hash("source_id") / 2**32 + 0.5 < _HOLDOUT_FRACTION
    name_totals = checkpoint(
        ledger.groupBy(
            "account_name", label.alias("label"), is_held_out.alias("is_held_out")
        )
        .agg(*tallies("entries"), *totals("amount"))
        .withColumn("name", normalize_name("account_name"))
    )
    labeled = name_totals.filter("label IS NOT NULL")

    def report_accuracy() -> None:
        holdout = _predict_account_classes(
            labeled.filter("is_held_out"), labeled.filter("NOT is_held_out")
        )
        accuracy = ratio(
            tally("if(predicted_class = label, entries, 0)"), tally("entries")
        )
        report = holdout.agg(*tallies("entries"), accuracy.alias("accuracy"))
        Warehouse(spark, target)["account_classifier_accuracy"].replace(report)

    predictions, _ = run_concurrently(
        spark,
        lambda: _predict_account_classes(name_totals.filter("label IS NULL"), labeled),
        report_accuracy,
    )
    return (
        predictions.groupBy("account_name", "predicted_class")
        .agg(*tallies("entries"), *totals("amount"))
        .select("account_name", "entries", "amount", "predicted_class")
    )


def _predict_account_classes(df: DataFrame, train_df: DataFrame) -> DataFrame:
    predictions = df.join(classify_names(df, train_df, _LABELS), "name", "left")
    return predictions.withColumn(
        "predicted_class", F.coalesce("predicted", F.lit(_OTHER))
    )
