"""Validate the lines of a CSV export against the declared schemas.

Line 1 of a file is its header and may list the columns in any order or omit some. Every other
non-empty line is either accepted or rejected with the first reason that applies:

    file    the file could not be read; line 0 holds the cause
    header  line 1 is missing or malformed, or has an unknown or duplicate column name
    shape   quoting is malformed, or the field count differs from the header's
    type    a date or number is malformed or out of range
    width   a string exceeds its declared width
    key     the primary key is null, or duplicates that of an earlier accepted line
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_text import parse_value, split_fields
from tillbook.functions.expressions import evaluate_once
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.sizing import fits_broadcast, repartition_if_small
from tillbook.schemas import EXPORT_LINES, Field, TableSchema
from tillbook.scratch import checkpoint

IS_DATA_LINE = "line_no != 1 AND line_text != ''"

_LINE_KEY = ["file_name", "line_no"]


def with_table_name(lines: DataFrame, tables: Sequence[TableSchema]) -> DataFrame:
    """Filter to lines from the tables' subfolders and add `table_name`."""
    folder_filter = " OR ".join(
        f"startswith(file_name, '{table.name}/')" for table in tables
    )
    return lines.filter(folder_filter).selectExpr(
        "substring_index(file_name, '/', 1) AS table_name", *EXPORT_LINES.columns
    )


def validate_lines(
    lines: DataFrame,
    tables: Sequence[TableSchema],
    existing: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per data line with its typed columns, or `reason` and `line_text` if rejected.

    The result has the columns of all tables; split it with `get_accepted_rows` and
    `get_rejected_lines`. `existing` maps table names to rows whose primary keys are already in use.
    """
    headers = checkpoint(
        _parse_valid_headers(_split_lines(lines.filter("line_no = 1")), tables)
    )
    is_small = fits_broadcast(headers)
    data_lines = lines.filter(IS_DATA_LINE)

    def validate(
        group_lines: DataFrame, group_tables: Sequence[TableSchema]
    ) -> DataFrame:
        with_headers = lookup_join(
            group_lines, headers, ["file_name"], "left", is_small=is_small
        )
        return _parse_lines(
            _split_lines(with_headers), _get_distinct_fields(group_tables)
        )

    results = [
        _reject_invalid_keys(
            validate(with_table_name(data_lines, [table]), [table]),
            table,
            existing or {},
        )
        for table in tables
        if table.primary_key
    ]
    if keyless := [table for table in tables if not table.primary_key]:
        results.append(
            validate(
                repartition_if_small(with_table_name(data_lines, keyless), *_LINE_KEY),
                keyless,
            )
        )
    return union_all(results).withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )


def get_accepted_rows(validated: DataFrame, table: TableSchema) -> DataFrame:
    """Return a table's accepted rows with `file_name`, `line_no` and the declared columns."""
    accepted = validated.filter(f"table_name = '{table.name}' AND reason IS NULL")
    return accepted.select(*_LINE_KEY, *table.columns)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines of all tables with their raw text and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        *_LINE_KEY, "table_name", "reason", "line_text"
    )


def first_schema_violation(df: DataFrame, table: TableSchema) -> Column:
    """Return an error message for each row's first type or width violation, or null if valid."""

    def check_field(field: Field) -> Column:
        value = f"try_cast({field.name} AS {field.data_type})"
        too_long = f"length({value}) > {field.width}" if field.width else "false"
        message = f"'{table.name}.{field.name} cannot hold ' || string({field.name})"
        return F.expr(f"if({value} IS NULL OR {too_long}, {message}, NULL)")

    present_fields = (field for field in table.fields if field.name in df.columns)
    return F.coalesce(*map(check_field, present_fields), F.lit(None).cast("string"))


def enforce_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    """Cast the declared columns by name, failing the job on any schema violation.

    Missing columns are filled with null. Extra columns are appended unchanged.
    """

    def cast_field(field: Field) -> Column:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        return value.try_cast(field.data_type).alias(field.name)

    violation = first_schema_violation(df, table)
    validated = df.filter(F.isnull(F.assert_true(violation.isNull(), violation)))
    extra_columns = [name for name in df.columns if name not in table.columns]
    return validated.select(*map(cast_field, table.fields), *extra_columns)


def _split_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(split_fields(F.col("line_text"))))


def _get_distinct_fields(tables: Sequence[TableSchema]) -> list[Field]:
    return list(dict.fromkeys(field for table in tables for field in table.fields))


def _parse_valid_headers(
    headers: DataFrame, tables: Sequence[TableSchema]
) -> DataFrame:
    """Return `field_count` and each column's index (-1 if absent) per file with a valid header."""
    column_cases = " ".join(
        f"WHEN '{table.name}' THEN array({', '.join(map(repr, table.columns))})"
        for table in tables
    )
    # array_intersect deduplicates, so its result is shorter if a name is unknown or duplicated.
    is_valid = f"size(array_intersect(fields, CASE table_name {column_cases} END)) = size(fields)"
    index_exprs = (
        f"int(array_position(fields, '{field.name}')) - 1 AS {field.name}_at"
        for field in _get_distinct_fields(tables)
    )
    return headers.filter(f"fields IS NOT NULL AND {is_valid}").selectExpr(
        "file_name", "size(fields) AS field_count", *index_exprs
    )


def _parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse and validate lines of several tables in one pass. Other tables' columns are null."""
    names = [field.name for field in fields]
    raw_values = lines.selectExpr(
        "*", *(f"nullif(get(fields, {name}_at), '') AS {name}_text" for name in names)
    )
    parsed = raw_values.withColumns(
        {
            field.name: parse_value(F.col(f"{field.name}_text"), field.data_type)
            for field in fields
        }
    )
    type_errors = [
        f"{field.name}_text IS NOT NULL AND {field.name} IS NULL"
        for field in fields
        if field.data_type != "string"
    ]
    width_errors = [
        f"length({field.name}) > {field.width}" for field in fields if field.width
    ]
    reason = f"""
        CASE WHEN line_no = 0 THEN 'file'
             WHEN field_count IS NULL THEN 'header'
             WHEN fields IS NULL OR size(fields) != field_count THEN 'shape'
             WHEN {" OR ".join(type_errors) or "false"} THEN 'type'
             WHEN {" OR ".join(width_errors) or "false"} THEN 'width' END"""
    validated = parsed.withColumn("reason", evaluate_once(F.expr(reason)))
    return validated.selectExpr("table_name", *_LINE_KEY, "reason", "line_text", *names)


def _reject_invalid_keys(
    validated: DataFrame, table: TableSchema, existing: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject null and duplicate primary keys, joining back by line to avoid skew on hot keys."""
    key = table.primary_key
    first_lines = (
        validated.filter("reason IS NULL")
        .groupBy(key)
        .agg(F.min(F.struct(*_LINE_KEY)).alias("line"))
    )
    if table.name in existing:
        first_lines = first_lines.join(existing[table.name], key, "left_anti")
    accepted = first_lines.selectExpr("line.*", f"{key} AS won_key")
    reason = F.expr("coalesce(reason, if(won_key IS NULL, 'key', NULL))")
    return (
        validated.join(accepted, _LINE_KEY, "left")
        .withColumn("reason", reason)
        .drop("won_key")
    )
