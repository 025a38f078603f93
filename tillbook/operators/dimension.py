"""Maintain the location dimension: one row per location, with every source system's code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, union_all
from tillbook.schemas import Field


def add_source_key(locations: DataFrame, key: Field) -> DataFrame:
    """Add a null column for a source system's code if it does not already exist."""
    if key.name in locations.columns:
        return locations
    return locations.withColumn(key.name, F.lit(None).cast(key.data_type))


def is_too_long(key: Field) -> Column:
    """Return whether the code exceeds the dimension column's width; false for null codes."""
    if key.width is None:
        return F.lit(False)
    return F.expr(f"coalesce(length({key.name}) > {key.width}, false)")


def backfill_dimension(
    locations: DataFrame, crosswalk: DataFrame, key: Field
) -> DataFrame:
    """Backfill a source key from a crosswalk, adding the column if needed but never inserting rows.

    A location in the crosswalk gets its smallest code, or null if all its codes are null; other
    locations are unchanged. Codes that exceed the column width are rejected, since a truncated code
    could collide with another store's.
    """
    locations = add_source_key(locations, key)
    updates = crosswalk.filter(~is_too_long(key)).selectExpr(
        "location_key", f"{key.name} AS _code", "true AS _listed"
    )
    # A union and aggregation shuffle no more than a join, and unlike a join they preserve a usable
    # size estimate, so Spark can still broadcast a small dimension when joining it to facts.
    unioned = union_all([locations.selectExpr("*", "true AS _known"), updates])
    aggregates = (
        F.expr(f"min({name}) AS {name}")
        for name in unioned.drop("location_key").columns
    )
    backfill_sql = f"if(_listed, _code, {key.name}) AS {key.name}"
    return (
        unioned.groupBy("location_key")
        .agg(*aggregates)
        .filter("_known")
        .selectExpr(
            *(backfill_sql if name == key.name else name for name in locations.columns)
        )
    )


def audit_crosswalk(
    backfilled: DataFrame, crosswalk: DataFrame, key: Field
) -> DataFrame:
    """Report the backfill outcome per distinct mapping: `copies`, `status` and `name_differs`."""
    mappings = crosswalk.groupBy("location_key", key.name).agg(
        F.count("*").alias("copies"),
        F.min("location_name").alias("first_name"),
        F.max("location_name").alias("last_name"),
    )
    current_codes = backfilled.selectExpr(
        "location_key", "location_name", f"{key.name} AS held_code", "true AS known"
    )
    shared_codes = (
        backfilled.groupBy(key.name)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    status = (
        F.when(F.isnull("known"), "unknown_location")
        .when(F.isnull(key.name), "no_code")
        .when(is_too_long(key), "too_long")
        .when(F.expr(f"NOT held_code <=> {key.name}"), "overruled")
        .when(F.isnotnull("holders"), "shared")
        .otherwise("applied")
    )
    name_differs = (
        "coalesce(first_name != location_name OR last_name != location_name, false)"
    )
    with_location = lookup_join(mappings, current_codes, ["location_key"], "left")
    return lookup_join(with_location, shared_codes, [key.name], "left").select(
        "location_key",
        key.name,
        "copies",
        status.alias("status"),
        F.expr(name_differs).alias("name_differs"),
    )


def find_rejected_mappings(
    backfilled: DataFrame, crosswalk: DataFrame, key: Field
) -> DataFrame:
    """Return the mappings the backfill could not apply, for the crosswalk's owner to correct."""
    audit = audit_crosswalk(backfilled, crosswalk, key)
    return audit.filter(
        F.col("status").isin("unknown_location", "too_long", "overruled")
    )


def key_coverage(locations: DataFrame, key: Field) -> DataFrame:
    """Return one row of source key coverage counts: `locations`, `mapped` and `still_missing`."""
    return locations.selectExpr(
        "count(*) AS locations",
        f"count({key.name}) AS mapped",
        f"count(*) - count({key.name}) AS still_missing",
    )


def merge_snapshot(locations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot with one row per key, recording each location's outcome in `action`.

    Snapshot values overwrite existing ones, even when null. Other columns are preserved, and
    locations missing from the snapshot are retained and marked 'absent'.
    """
    value_columns = [name for name in snapshot.columns if name != "location_key"]
    target = locations.withColumn("_old", F.struct(*value_columns))
    source = snapshot.select("location_key", F.struct(*value_columns).alias("_new"))
    action_sql = """
        CASE WHEN _old IS NULL THEN 'inserted'
             WHEN _new IS NULL THEN 'absent'
             WHEN _old = _new THEN 'unchanged'
             ELSE 'updated' END AS action"""
    merged_columns = [
        f"coalesce(_new, _old).{name} AS {name}" if name in value_columns else name
        for name in locations.columns
    ]
    return target.join(source, "location_key", "full").selectExpr(
        *merged_columns, action_sql
    )
