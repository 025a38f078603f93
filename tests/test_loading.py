"""Tests for CSV validation, recovery from interrupted loads, and both sinks."""

from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.messy import EXPORT_FILES, generate_messy_tables
from tests.support import (
    assert_matches_reference,
    day,
    export_lines,
    append_parquet,
    collect_sorted_rows,
    write_csv_files,
    write_tables,
)
from tillbook import Warehouse
from tillbook.operators.ingest import enforce_schema
from tillbook.plans.facts.sales import brand_summary
from tillbook.plans.loading import exports, incremental, loader
from tillbook.plans.loading.loader import append_exports
from tillbook.plans.reports.pnl import ordered_report
from tillbook.plans.steps import tables as table_jobs
from tillbook.plans.steps.tables import append_table, recreate_table
from tillbook.schemas import LEDGER_ENTRIES, SOURCE_TABLES
from tillbook.sources.csv_files import csv_table
from tillbook.sources.exports import read_export_lines

# Synthetic, deliberately malformed lines. Columns follow the header in `ledger_drop`.
REJECTION_REASONS = {
    'a"b,1,2024-01-01,1': "shape",
    '"a"b,1,2024-01-01,1': "shape",
    ' "a",1,2024-01-01,1': "shape",
    '"' + '""' * 50_000 + ",1,2024-01-01,1": "shape",
    "a,1,2024-01-01,1,": "shape",
    " ": "shape",
    "a,+1,2024-01-01,1": "type",
    "a, 1,2024-01-01,1": "type",
    "a,1.0,2024-01-01,1": "type",
    "a,١,2024-01-01,1": "type",
    "a,1,2024-1-01,1": "type",
    "a,1,2023-02-29,1": "type",
    "a,1,0000-01-01,1": "type",
    "a,1,2024-01-01T00,1": "type",
    "a,1,2024-01-01,.5": "type",
    "a,1,2024-01-01,5.": "type",
    "a,1,2024-01-01,1e3": "type",
    "a,1,2024-01-01,1\u2028": "type",
    "a,1,2024-01-01," + "9" * 60: "type",
    "a" * 21 + ",x,2024-01-01,1": "type",
    "a" * 21 + ",1,2024-01-01,1": "width",
    '"' + '""' * 50_000 + '",1,2024-01-01,1': "width",
}
VALUES = {
    '"a,""b""",-007,2024-02-29,2.345': (
        'a,"b"',
        -7,
        day("2024-02-29"),
        Decimal("2.35"),
    ),
    ' NULL ,"1","",-2.345': (" NULL ", 1, None, Decimal("-2.35")),
    '"""",,,0.' + "0" * 60 + "1": ('"', None, None, 0),
    '"",,,': (None, None, None, None),
}


@pytest.fixture(scope="module")
def ledger_drop(tmp_path_factory):
    lines = ["entry_id,account_code,posting_date,amount", *VALUES, *REJECTION_REASONS]
    return write_csv_files(
        tmp_path_factory.mktemp("ledger"), {"r365_gl_entries/a.csv": lines}
    )


@pytest.fixture(scope="module")
def csv_drop(tmp_path_factory):
    return write_csv_files(tmp_path_factory.mktemp("drop"), EXPORT_FILES, "\r\n")


def test_invalid_lines_report_first_rejection_reason(spark, ledger_drop):
    rejected_df = exports.rejected_export_lines(spark, ledger_drop)
    assert (
        dict(collect_sorted_rows(rejected_df, "line_text", "reason"))
        == REJECTION_REASONS
    )


def test_valid_lines_parse_to_expected_values(spark, ledger_drop):
    parsed_df = exports.csv_scan(spark, ledger_drop).orderBy("line_no")
    assert parsed_df.select(
        "entry_id", "account_code", "posting_date", "amount"
    ).collect() == [*VALUES.values()]


def test_lines_are_numbered_across_file_splits(spark, csv_drop):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "90")
    lines_df = read_export_lines(session, csv_drop, SOURCE_TABLES).drop("table_name")
    assert collect_sorted_rows(lines_df) == sorted(
        row for row in export_lines(EXPORT_FILES) if row[0][0] != "n"
    )


def test_load_raises_when_directory_has_no_exports(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="no exports"):
        exports.load_tables(spark, str(tmp_path), target)


def test_reports_run_on_tables_loaded_from_csv(spark, csv_drop, target, stop_at):
    with stop_at("qu_transactions"):
        exports.load_tables(spark, csv_drop, target)
    exports.load_tables(spark, csv_drop, target)
    assert collect_sorted_rows(brand_summary(spark, target)) == [
        (1, "Brand A", 4, Decimal("40.04")),
        (2, "Brand B", 2, 6),
        (3, None, 40, 800),
    ]


@pytest.mark.parametrize(
    ("job", "table", "load"),
    [
        (exports.strict_file_load, "staged_export_lines", 1),
        (exports.strict_file_load, "toast_transactions", 1),
        (exports.strict_file_load, "export_files", 1),
        (exports.append_new_exports, "qu_transactions", 2),
        (exports.full_refresh_from_exports, "fct_gl", 1),
        (incremental.upsert_ledger_entries, "current_ledger_entries", 2),
        (incremental.incremental_weekly_pnl, "incremental_weekly_pnl", 3),
        (append_table, "r365_gl_entries", 2),
    ],
)
def test_reruns_after_interruption_are_idempotent(
    spark, messy_dir, target, stop_at, job, table, load
):
    with stop_at(table, load):
        job(spark, messy_dir, target)
    job(spark, messy_dir, target)
    assert_matches_reference(job(spark, messy_dir, target), messy_dir, job.__name__)


def test_strict_load_excludes_rejected_files(spark, csv_drop, target):
    for _ in range(2):
        exports.strict_file_load(spark, csv_drop, target)
    loaded_df = Warehouse(spark, target)["toast_transactions"].read()
    assert collect_sorted_rows(loaded_df.groupBy("file_name").count()) == [
        ("toast_transactions/b +%20ü.csv", 40)
    ]


def test_strict_load_rejects_file_with_existing_location_key(spark, tmp_path, target):
    for files in ({"first": ["1", "2"]}, {"again": ["3", "2"], "new": ["4"]}):
        lines_by_path = {
            f"dim_locations/{name}.csv": ["location_key", *files[name]]
            for name in files
        }
        log_df = exports.strict_file_load(
            spark, write_csv_files(tmp_path / "drop", lines_by_path), target
        )
    assert collect_sorted_rows(
        log_df.filter("NOT accepted"), "file_name", "first_bad_line", "first_reason"
    ) == [("dim_locations/again.csv", 3, "key")]
    stored_df = Warehouse(spark, target)["dim_locations"].read()
    assert collect_sorted_rows(stored_df, "location_key") == [(1,), (2,), (4,)]


@pytest.mark.parametrize(
    "job", [incremental.upsert_ledger_entries, incremental.incremental_weekly_pnl]
)
def test_new_exports_are_loaded_regardless_of_batch_boundaries(
    spark, tmp_path, target, job
):
    tables = generate_messy_tables()
    feeds = {
        name: tables.pop(name) for name in ("toast_transactions", "r365_gl_entries")
    }
    data_dir = write_tables(tmp_path, **{**tables, "qu_transactions": []})
    for is_early, days_back in ((True, (30,)), (False, (400, 45))):
        for name, rows in feeds.items():
            append_parquet(
                data_dir,
                name,
                [row for row in rows if (str(row[-1]) < "2024-02") == is_early],
            )
        result_df = job(spark, data_dir, target, days_back)
    assert_matches_reference(result_df, data_dir, job.__name__)


def test_entries_without_an_id_are_quarantined(spark, messy_dir, target):
    incremental.upsert_ledger_entries(spark, messy_dir, target)
    null_id_count = sum(
        row[0] is None for row in generate_messy_tables()["r365_gl_entries"]
    )
    assert (
        Warehouse(spark, target)["ledger_entries_without_id"].read().count()
        == null_id_count
    )


def test_report_files_sorted_by_name_preserve_row_order(
    large_spark, sample_dir, target
):
    row_count = ordered_report(large_spark, sample_dir, target).count()
    (load,) = csv_table(
        Warehouse(large_spark, target), "ordered_report"
    ).current_loads()
    paths = sorted(Path(urlparse(load.path).path).glob("*.csv"))
    files = [path.read_text().splitlines() for path in paths]
    assert len(files) > 1
    assert all(lines[0].startswith("row_no,brand,") for lines in files)
    row_numbers = [int(line.split(",")[0]) for lines in files for line in lines[1:]]
    assert row_numbers == list(range(1, row_count + 1))


def test_interrupted_strict_load_stays_strict_when_resumed_by_append(
    spark, csv_drop, target, stop_at
):
    with stop_at("toast_transactions"):
        exports.strict_file_load(spark, csv_drop, target)
    warehouse = Warehouse(spark, target)
    append_exports(
        warehouse,
        read_export_lines(spark, csv_drop, [LEDGER_ENTRIES]),
        [LEDGER_ENTRIES],
    )
    assert warehouse["toast_transactions"].read().count() == 40


@pytest.mark.parametrize(
    "job",
    [
        incremental.upsert_ledger_entries,
        incremental.incremental_weekly_pnl,
        append_table,
    ],
)
def test_late_arriving_rows_are_loaded_exactly_once(spark, tmp_path, target, job):
    tables = generate_messy_tables()
    feeds = {
        name: tables.pop(name) for name in ("toast_transactions", "r365_gl_entries")
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    for offset in (0, 1):
        for name, rows in feeds.items():
            append_parquet(data_dir, name, rows[offset::2])
        job(spark, data_dir, target, days_back=())
    assert_matches_reference(job(spark, data_dir, target), data_dir, job.__name__)


@pytest.mark.parametrize("table", SOURCE_TABLES, ids=lambda table: table.name)
def test_append_to_populated_table_matches_columns_by_name(
    spark, messy_dir, tmp_path, target, table
):
    existing_rows = collect_sorted_rows(
        recreate_table(spark, messy_dir, target, table.name)
    )
    batch = pq.read_table(f"{messy_dir}/{table.name}.parquet").slice(0, 2)
    if table.primary_key:
        batch = batch.set_column(0, table.primary_key, [[1, 77]])
    pq.write_table(
        batch.select(batch.column_names[::-1]), tmp_path / f"{table.name}.parquet"
    )
    for source_dir in (tmp_path, tmp_path, messy_dir):
        result_df = append_table(
            spark, str(source_dir), target, table.name, days_back=()
        )
    new_rows = [tuple(row.values()) for row in batch.to_pylist()][
        bool(table.primary_key) :
    ]
    assert Counter(collect_sorted_rows(result_df)) == Counter(existing_rows + new_rows)


def test_string_columns_are_cast_and_invalid_rows_quarantined(spark, tmp_path, target):
    # The invalid date is synthetic test data.
    raw_table = pa.table(
        {"amount": ["1.5", "2"], "posting_date": ["2024-01-02", "2024-02-30"]}
    )
    pq.write_table(raw_table, tmp_path / "r365_gl_entries.parquet")
    typed_df = table_jobs.enforce_schema(spark, str(tmp_path), target)
    assert collect_sorted_rows(typed_df) == [
        (None, None, None, None, day("2024-01-02"), Decimal("1.50"))
    ]
    assert collect_sorted_rows(
        Warehouse(spark, target).read("r365_gl_entries_misfits")
    ) == [("2", "2024-02-30", "r365_gl_entries.posting_date cannot hold 2024-02-30")]


def test_every_export_file_is_loaded_or_reported(spark, tmp_path, target):
    names = ("a.csv", "2025/b.csv", "c.Csv", "_d.csv", "f.txt")
    files = dict.fromkeys(names, ["covers", "1"]) | {"e.csv": [], "_SUCCESS": []}
    files = {f"toast_transactions/{name}": lines for name, lines in files.items()}
    counts_df = exports.load_tables(
        spark, write_csv_files(tmp_path / "a drop", files), target
    )
    assert collect_sorted_rows(counts_df.filter("files > 0")) == [
        ("toast_transactions", 6, 3, 2)
    ]
    assert collect_sorted_rows(
        Warehouse(spark, target).read("quarantined_lines"), "file_name", "reason"
    ) == [
        ("toast_transactions/_d.csv", "file"),
        ("toast_transactions/f.txt", "file"),
    ]


def test_reload_on_later_day_preserves_export_dates(
    spark, tmp_path, target, monkeypatch
):
    landing_dir = write_csv_files(
        tmp_path / "drop", {"toast_transactions/a.csv": ["covers", "1"]}
    )
    for today in ("2025-01-01", "2025-01-02"):
        monkeypatch.setattr(
            loader, "datetime", Mock(**{"date.today.return_value": day(today)})
        )
        exports.load_tables(spark, landing_dir, target)
    dates_df = Warehouse(spark, target).sql(
        "SELECT export_date FROM toast_transactions"
    )
    assert collect_sorted_rows(dates_df) == [(day("2025-01-01"),)]


def test_strict_load_accepts_corrected_file_and_rejects_file_modified_after_load(
    spark, tmp_path, target
):
    for failed_lines, loaded_lines in ((["1", "x"], ["7"]), (["1", "2"], ["7", "8"])):
        files = {"failed": failed_lines, "loaded": loaded_lines}
        lines_by_path = {
            f"toast_transactions/{name}.csv": ["covers", *files[name]] for name in files
        }
        log_df = exports.strict_file_load(
            spark, write_csv_files(tmp_path / "drop", lines_by_path), target
        )
    assert collect_sorted_rows(
        log_df, "file_name", "accepted", "first_reason", "loaded_rows"
    ) == [
        ("toast_transactions/failed.csv", True, None, 2),
        ("toast_transactions/loaded.csv", False, "file", 1),
    ]
    stored_df = Warehouse(spark, target).read("toast_transactions")
    assert collect_sorted_rows(stored_df, "covers") == [(1,), (2,), (7,)]


def test_append_after_recreate_loads_only_new_files(spark, tmp_path, target):
    def make_entries(*export_dates):
        return [("G", "A", 5100, "Food", None, 1, date) for date in export_dates]

    data_dir = write_tables(
        tmp_path, r365_gl_entries=make_entries("2024-01-01", "2024-01-02")
    )
    recreate_table(spark, data_dir, target, strict=True)
    append_parquet(
        data_dir, "r365_gl_entries", make_entries("2024-01-03", "2024-01-03")
    )
    assert [append_table(spark, data_dir, target).count() for _ in range(2)] == [4, 4]


def test_schema_is_enforced_by_name(spark):
    df = spark.sql("SELECT '1.5' AS amount, 'x' AS note, '2024-01-02' AS posting_date")
    assert collect_sorted_rows(enforce_schema(df, LEDGER_ENTRIES)) == [
        (None, None, None, None, day("2024-01-02"), Decimal("1.50"), "x")
    ]


@pytest.mark.parametrize(
    "value", ["'2024-13-01' posting_date", "1e10 amount", "repeat('x', 21) entry_id"]
)
def test_enforce_schema_raises_on_invalid_value(spark, value):
    with pytest.raises(Exception, match="cannot hold"):
        enforce_schema(spark.sql(f"SELECT {value}"), LEDGER_ENTRIES).collect()
