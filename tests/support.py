"""Helpers for building small test tables and comparing results."""

import datetime
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillbook import schemas
from tillbook.statements import with_dependency_ctes

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.TableSchema)
}

day = datetime.date.fromisoformat

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), lambda value: day(str(value))),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
    "decimal(5,4)": (pa.decimal128(5, 4), Decimal),
}


def append_parquet(folder: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to a table. Dates and amounts may be passed as strings."""
    columns = {}
    for index, column_ddl in enumerate(TABLES[table_name].stored_ddl.split(", ")):
        column_name, data_type = column_ddl.split()
        arrow_type, convert = _TYPES[data_type]
        values = [None if row[index] is None else convert(row[index]) for row in rows]
        columns[column_name] = pa.array(values, arrow_type)
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), path / f"part-{len(list(path.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every table to `folder` and return its path. Unspecified tables are empty."""
    for name in TABLES:
        append_parquet(folder, name, rows_by_table.get(name, []))
    return str(folder)


def export_lines(files: dict[str, Iterable[str]]) -> list[tuple]:
    """Convert a mapping of CSV file names to lines into `export_lines` rows."""
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_csv_files(
    folder: Path, files: dict[str, Iterable[str]], line_end: str = "\n"
) -> str:
    """Write CSV files to a landing directory and return its path."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against `data_dir`. It may reference the library's SQL statements."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(with_dependency_ctes(sql)).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as sorted tuples."""
    return _sort_rows(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls last."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_matches_reference(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the result matches the columns, types and rows of the named SQL statement."""
    assert_tables_equal(
        result, run_sql(data_dir, f"-- uses: {name}\nSELECT * FROM {name}")
    )


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a small tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in double_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop(double_columns).to_pylist()
        == expected.drop(double_columns).to_pylist()
    )
    for name in double_columns:
        assert actual[name].is_null() == expected[name].is_null()
        actual_values = actual[name].drop_null()
        expected_values = expected[name].drop_null()
        assert actual_values.to_pylist() == pytest.approx(
            expected_values.to_pylist(), rel=1e-9, abs=1e-9
        )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
