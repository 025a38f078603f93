"""Streams reach the batch result whatever the arrival order, batch sizes and stops."""

import random

import pytest

from tests.messy import EXPORT_FILES, generate_messy_tables
from tests.support import (
    assert_matches_reference,
    append_parquet,
    collect_sorted_rows,
    sql_rows,
    write_csv_files,
    write_tables,
)
from tillbook import Warehouse
from tillbook.feeds import FEED_TABLES
from tillbook.streaming import ingest, monitors, reports
from tillbook.streaming.runner import Pace


@pytest.fixture
def run_in_pieces(spark, tmp_path, target, stop_at):
    """Deliver the shuffled feeds in three parts, and stop the job within its second batch."""

    def run(job, stopping_table):
        tables = generate_messy_tables()
        feeds = {table.name: tables.pop(table.name) for table in FEED_TABLES}
        for rows in feeds.values():
            random.Random(5).shuffle(rows)

        def deliver(part):
            for name, rows in feeds.items():
                append_parquet(tmp_path, name, rows[part::3])

        data_dir = write_tables(
            tmp_path, **tables, **{n: rows[::3] for n, rows in feeds.items()}
        )
        deliver(1)
        with stop_at(stopping_table, 2):
            job(spark, data_dir, target, Pace(files_per_batch=1))
        deliver(2)
        assert_matches_reference(job(spark, data_dir, target), data_dir, job.__name__)
        return data_dir

    return run


def test_unplaced_sales_are_quarantined_once(spark, run_in_pieces, target):
    data_dir = run_in_pieces(ingest.stream_conformed_sales, "live_sales")
    orphans = "-- uses: matched_sales\nSELECT feed, source_id FROM matched_sales WHERE matches = 0"
    quarantine = Warehouse(spark, target)["unplaced_sales"].read()
    assert collect_sorted_rows(quarantine, "feed", "source_id") == sql_rows(
        data_dir, orphans
    )


def test_each_unmapped_code_raises_one_alert(spark, run_in_pieces, target):
    data_dir = run_in_pieces(monitors.stream_unmapped_codes, "live_unmapped_codes")
    codes = (
        "-- uses: stream_unmapped_codes\nSELECT feed, code FROM stream_unmapped_codes"
    )
    alerts = Warehouse(spark, target)["unmapped_code_alerts"].read()
    assert collect_sorted_rows(alerts, "feed", "code") == sql_rows(data_dir, codes)


def test_tiles_move_on_with_any_newer_date_and_never_back(spark, tmp_path, target):
    data_dir = write_tables(tmp_path, dim_locations=[(1, None, None, None, "A")])

    def tiles_after(code, date):
        append_parquet(
            data_dir, "toast_transactions", [(None, code, date, 70, 0, 1, "2024-06-01")]
        )
        tiles = reports.stream_week_measures(spark, data_dir, target)
        return collect_sorted_rows(tiles, "current_week_sales", "rolling_4_week_avg")

    assert tiles_after("A", "2024-04-01") == [(70, 70)]
    assert tiles_after("unknown", "2024-04-28") == [(None, 70)]
    assert tiles_after(None, "2024-04-29") == []
    assert tiles_after("A", "2024-04-01") == []


def test_csv_files_are_ingested_as_they_land(
    spark, messy_dir, tmp_path, target, stop_at
):
    files = list(EXPORT_FILES.items())
    drop = write_csv_files(tmp_path / "drop", dict(files[::2]))
    with stop_at("export_files"):
        ingest.stream_export_ingest(spark, drop, target)
    write_csv_files(tmp_path / "drop", dict(files[1::2]))
    loaded = ingest.stream_export_ingest(spark, drop, target)
    assert_matches_reference(loaded, messy_dir, "stream_export_ingest")
    assert Warehouse(spark, target)["quarantined_lines"].read().count() == 9


def test_a_stream_can_start_before_anything_has_landed(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError):
        monitors.stream_latest_transactions(spark, str(tmp_path), target)
    (tmp_path / "toast_transactions.parquet").mkdir()
    assert monitors.stream_latest_transactions(spark, str(tmp_path), target).isEmpty()
    append_parquet(
        tmp_path, "toast_transactions", [("T1", "A", None, 5, 0, 1, "2024-01-01")]
    )
    totals = monitors.stream_latest_transactions(spark, str(tmp_path), target)
    assert collect_sorted_rows(totals) == [("A", None, 1, 5)]
