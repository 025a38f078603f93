"""Read-only views of the location dimension and its crosswalks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds import QU
from tillbook.functions.money import zero_if_null, tally
from tillbook.model import StarModel
from tillbook.operators.components import connected_components
from tillbook.operators.dimension import audit_crosswalk, key_coverage
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ordering import with_row_number
from tillbook.schemas import (
    LEDGER_CROSSWALK,
    LEDGER_KEY,
    LOCATIONS,
    QU_CROSSWALK,
    QU_KEY,
)
from tillbook.scratch import checkpoint

# The brand whose sales come from the Qu feed and therefore depend on the dimension repair.
QU_BRAND = "Brand B"


def build_repair_stages(repaired: DataFrame) -> DataFrame:
    """Return two rows per location: `stage` 'before' without its Qu code and 'after' with it."""
    stack_expr = (
        f"stack(2, 'before', NULL, 'after', {QU_KEY.name}) AS (stage, {QU_KEY.name})"
    )
    stacked = repaired.selectExpr(f"* EXCEPT ({QU_KEY.name})", stack_expr)
    return stacked.select("stage", *repaired.columns)


def dimension_slice(
    spark: SparkSession, data_dir: str, brand: str = QU_BRAND
) -> DataFrame:
    """Return a brand's locations and source keys before and after repair, numbered in key order."""
    locations = StarModel.open(spark, data_dir).locations.filter(
        F.col("brand") == brand
    )
    return build_repair_stages(
        with_row_number(locations.drop("region"), ["location_key"])
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Brand B locations with and without a store code after the backfill."""
    locations = StarModel.open(spark, data_dir).locations.filter(
        F.col("brand") == QU_BRAND
    )
    return key_coverage(locations, QU_KEY).withColumnRenamed(
        "locations", "brand_b_locations"
    )


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations per brand, and how many have a join key for each sales feed."""
    return (
        StarModel.open(spark, data_dir)
        .locations.groupBy("brand")
        .agg(
            F.count("*").alias("locations"),
            F.count("toast_loc_id").alias("with_toast_code"),
            F.count(QU_KEY.name).alias("with_qu_code"),
            F.count_if(F.isnull("toast_loc_id") & F.isnull(QU_KEY.name)).alias(
                "without_code"
            ),
        )
    )


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each Qu crosswalk mapping and the number of orders using its code."""
    model = StarModel.open(spark, data_dir).with_feeds([QU])
    audit = audit_crosswalk(model.locations, model.source(QU_CROSSWALK), QU_KEY)
    order_counts = model.sales.groupBy(F.col("code").alias(QU_KEY.name)).count()
    return lookup_join(audit, checkpoint(order_counts), [QU_KEY.name], "left").select(
        *audit.columns, zero_if_null("count").alias("order_rows")
    )


def get_assigned_codes(model: StarModel) -> DataFrame:
    """Return each `code` mapped to a known `location_key`, with its source table as `listed_in`."""
    code_sources = (
        (LOCATIONS, "toast_loc_id"),
        (QU_CROSSWALK, QU_KEY.name),
        (LEDGER_CROSSWALK, LEDGER_KEY.name),
    )
    mappings = union_all(
        model.source(table).selectExpr(
            "location_key", f"{code} code", f"'{table.name}' listed_in"
        )
        for table, code in code_sources
    )
    location_keys = model.source(LOCATIONS).select("location_key")
    return mappings.dropna().distinct().join(location_keys, "location_key")


def location_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into connected components based on shared store codes.

    Locations that share a code are each linked to the minimum location key for that code, which
    connects them without generating every pair.
    """
    model = StarModel.open(spark, data_dir)
    mappings = checkpoint(get_assigned_codes(model).select("location_key", "code"))
    min_keys = checkpoint(
        mappings.groupBy("code").agg(F.min("location_key").alias("other"))
    )
    edges = lookup_join(mappings, min_keys, ["code"]).selectExpr(
        "location_key AS node", "other"
    )

    # Attribute each code to its minimum location key so it is counted once per group.
    code_counts = min_keys.groupBy(F.col("other").alias("location_key")).agg(
        F.count("*").alias("codes")
    )
    components = connected_components(edges).withColumnRenamed("node", "location_key")
    members = checkpoint(
        model.source(LOCATIONS)
        .join(components, "location_key", "left")
        .join(code_counts, "location_key", "left")
        .selectExpr(
            "location_key", "coalesce(component, location_key) AS group_key", "codes"
        )
    )
    groups = members.groupBy("group_key").agg(
        F.count("*").alias("group_locations"), tally("codes").alias("group_codes")
    )
    return lookup_join(members, groups, ["group_key"]).select(
        "location_key", "group_key", "group_locations", "group_codes"
    )
