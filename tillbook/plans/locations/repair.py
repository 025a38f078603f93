"""Jobs that modify the stored location dimension."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import LEDGER, QU
from tillbook.functions.accounts import flip_cost_sign
from tillbook.functions.money import zero_if_null, tallies, totals
from tillbook.model import StarModel
from tillbook.operators.conform import SOURCE_CODE_KEY
from tillbook.operators.dimension import (
    backfill_dimension,
    is_too_long,
    merge_snapshot,
    find_rejected_mappings,
)
from tillbook.operators.ingest import (
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.quality import require_empty
from tillbook.plans.checks.reconciliation import find_unmapped_codes
from tillbook.plans.locations.audits import QU_BRAND, build_repair_stages
from tillbook.schemas import (
    LEDGER_CROSSWALK,
    LEDGER_KEY,
    LOCATIONS,
    QU_CROSSWALK,
    QU_KEY,
    TableSchema,
)
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.exports import read_export_lines
from tillbook.sources.tables import read_repaired_locations
from tillbook.sources.warehouse import Warehouse


def repair_location_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the Qu store code to the dimension and backfill it so Qu orders can join to locations.

    Also writes audit tables for sign-off: rejected mappings, the Qu brand before and after, its
    locations that still have no code, and Qu codes that still match no location.
    """
    model = StarModel.open(spark, data_dir).with_feeds([QU])
    warehouse = Warehouse(spark, target)
    crosswalk = model.source(QU_CROSSWALK)
    dimension = warehouse[LOCATIONS.name]
    existing = dimension.read() if dimension.exists() else model.source(LOCATIONS)
    repaired = dimension.replace(backfill_dimension(existing, crosswalk, QU_KEY))

    qu_locations = repaired.filter(F.col("brand") == QU_BRAND)
    orders = model.sales.withColumnRenamed("net_sales", "amount")
    warehouse.replace_all(
        {
            "refused_qu_mappings": find_rejected_mappings(repaired, crosswalk, QU_KEY),
            "qu_brand_before_and_after": build_repair_stages(qu_locations),
            "unmapped_qu_locations": qu_locations.filter(F.isnull(QU_KEY.name)),
            "unmapped_qu_codes": find_unmapped_codes(
                model.with_locations(repaired), orders
            ),
        }
    )
    return repaired


def merge_location_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Upsert a CSV location snapshot, preserving backfilled codes and locations absent from it."""
    model, warehouse = _open_model_and_warehouse(spark, data_dir, target)
    validated = _read_and_validate_exports(spark, exports_dir or data_dir, LOCATIONS)
    snapshot = get_accepted_rows(validated, LOCATIONS).select(*LOCATIONS.columns)
    merged = warehouse.replace_all(
        {
            "location_changes": merge_snapshot(model.locations, snapshot),
            "rejected_location_lines": get_rejected_lines(validated),
        }
    )["location_changes"]
    warehouse[LOCATIONS.name].replace(merged.drop("action"), audit=_require_unique_keys)
    return merged


def reapply_crosswalk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Rerun the backfill with a corrected crosswalk and report the reassigned historical sales.

    The report is written to `crosswalk_changes` before the dimension is updated. A rerun with no
    further changes returns the stored report, so an interrupted run cannot lose it.
    """
    model, warehouse = _open_model_and_warehouse(spark, data_dir, target)
    model = model.with_feeds([QU])
    validated = _read_and_validate_exports(spark, exports_dir or data_dir, QU_CROSSWALK)
    crosswalk = get_accepted_rows(validated, QU_CROSSWALK)
    updated = checkpoint(backfill_dimension(model.locations, crosswalk, QU_KEY))

    grouped_sales = model.sales.groupBy(F.col("code").alias(QU_KEY.name))
    sales_by_code = checkpoint(grouped_sales.agg(*totals("net_sales")))

    def join_sales(locations: DataFrame, prefix: str) -> DataFrame:
        return lookup_join(locations, sales_by_code, [QU_KEY.name], "left").select(
            "location_key",
            F.col(QU_KEY.name).alias(f"{prefix}_code"),
            zero_if_null("net_sales").alias(f"{prefix}_net_sales"),
        )

    comparison = join_sales(model.locations, "old").join(
        join_sales(updated, "new"), "location_key"
    )
    changed_expr = "NOT old_code <=> new_code AS changed"
    report = comparison.selectExpr(
        "location_key",
        "old_code",
        "new_code",
        changed_expr,
        "old_net_sales",
        "new_net_sales",
    )
    outputs = {
        "rejected_crosswalk_lines": get_rejected_lines(validated),
        "overlong_crosswalk_lines": crosswalk.filter(is_too_long(QU_KEY)),
    }
    if not (
        warehouse["crosswalk_changes"].exists() and report.filter("changed").isEmpty()
    ):
        outputs["crosswalk_changes"] = report
    warehouse.replace_all(outputs)
    warehouse[LOCATIONS.name].replace(updated)
    return warehouse["crosswalk_changes"].read()


def add_ledger_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the ledger code as a third dimension join key; report matched costs before and after."""
    model, warehouse = _open_model_and_warehouse(spark, data_dir, target)
    crosswalk = model.source(LEDGER_CROSSWALK)
    aggs = [*tallies("entries"), *totals("cost")]
    costs = model.costs.withColumn("cost", flip_cost_sign())
    backfilled = warehouse[LOCATIONS.name].replace(
        backfill_dimension(model.locations, crosswalk, LEDGER_KEY)
    )
    costs_by_code, _ = run_concurrently(
        spark,
        partial(checkpoint, costs.groupBy(*SOURCE_CODE_KEY).agg(*aggs)),
        lambda: warehouse["refused_ledger_mappings"].replace(
            find_rejected_mappings(backfilled, crosswalk, LEDGER_KEY)
        ),
    )

    before = model.with_locations(backfilled)
    after = before.with_feeds(
        ledger=replace(
            LEDGER, location_columns=(*LEDGER.location_columns, LEDGER_KEY.name)
        )
    )
    report = backfilled.select("location_key", LEDGER_KEY.name)
    for stage, stage_model in (("before", before), ("after", after)):
        matched_costs = stage_model.totals(costs_by_code, ["location_key"], *aggs)
        matched_costs = matched_costs.toDF(
            "location_key", f"entries_{stage}", f"cost_{stage}"
        )
        report = report.join(matched_costs, "location_key", "left")
    metrics = ("entries_before", "entries_after", "cost_before", "cost_after")
    return report.select(
        "location_key",
        LEDGER_KEY.name,
        *(zero_if_null(name).alias(name) for name in metrics),
    )


def _open_model_and_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[StarModel, Warehouse]:
    """Open the model and warehouse, using any stored repaired dimension so updates accumulate."""
    model = StarModel.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    repaired = read_repaired_locations(spark, warehouse.root)
    return model if repaired is None else model.with_locations(repaired), warehouse


def _read_and_validate_exports(
    spark: SparkSession, exports_dir: str, table: TableSchema
) -> DataFrame:
    return checkpoint(
        validate_lines(read_export_lines(spark, exports_dir, [table]), [table])
    )


def _require_unique_keys(locations: DataFrame) -> None:
    duplicate_keys = locations.groupBy("location_key").count().filter("count > 1")
    require_empty(duplicate_keys, "dim_locations has repeated keys")
