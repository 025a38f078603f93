"""Tests for overwrite, append and upsert, including recovery from interrupted writes."""

import pytest

from tests.support import collect_sorted_rows
from tillbook import Warehouse
from tillbook.functions.money import tallies
from tillbook.sources import stored_table
from tillbook.sources.keyed_table import KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "odd [root] {x}"))["numbers"]


def test_interrupted_replace_preserves_existing_rows(spark, table, stop_at):
    table.replace(spark.range(2))
    with stop_at("numbers", 2):
        table.replace(spark.range(5))
    assert table.read().count() == 2
    assert table.obsolete_folders() == []

    table.replace(table.read().filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1,)]
    assert [path[-11:] for path in table.obsolete_folders()] == [
        "000001-full",
        "000002-full",
    ]


def test_append_is_idempotent_per_batch(spark, table):
    for batch in ("a", "b", "a"):
        table.append(spark.range(3), batch)
    assert table.read().count() == 6
    assert table.read_batch("b").count() == 3


def test_rejects_path_traversal_in_batch_name(spark, table):
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_partitioned_table_preserves_schema(spark, target):
    empty_df = spark.range(0).selectExpr("id", "id AS part")
    Warehouse(spark, target)["empty"].replace(empty_df, partition_by="part")
    assert Warehouse(spark, target)["empty"].read().columns == ["id", "part"]


def test_accumulate_writes_only_updated_keys_and_survives_compaction(spark, table):
    counts = KeyedTable(table, ["key"], fan_in=2)
    for batch in (0, 1, 1, 2, 3, 0, 4):
        batch_df = spark.sql(
            f"VALUES (NULL, 1L), ({batch}, 1L), ({batch + 1}, 1L) AS rows (key, n)"
        )
        counts.accumulate(batch_df, tallies("n"), f"batch-{batch}")
    assert collect_sorted_rows(counts.read()) == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 1),
        (None, 5),
    ]
    assert collect_sorted_rows(table.read_batch("batch-4")) == [
        (4, 2),
        (5, 1),
        (None, 5),
    ]
    assert [load.level for load in table.current_loads()] == [0, 1, 0, 0]

    # The deltas are now larger than the base load, so the next compaction rewrites the base.
    counts.upsert(spark.sql("SELECT 0 AS key, 9L AS n"), "batch-5")
    assert [load.is_full for load in table.current_loads()] == [True, False]
    assert collect_sorted_rows(counts.read()) == [
        (0, 9),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 1),
        (None, 5),
    ]


def test_small_batches_do_not_shuffle_or_rewrite_large_base(
    large_spark, tmp_path, monkeypatch
):
    root = str(tmp_path / "it's [odd] {x} 100%")
    table = Warehouse(large_spark, root, sole_writer=True)["versions"]
    versions = KeyedTable(table, ["id"], bucketed=True, fan_in=4)
    versions.upsert(large_spark.range(100_000).selectExpr("id", "-1 AS batch"), "base")
    with monkeypatch.context() as patch:
        patch.setattr(
            stored_table, "glob", lambda *_: pytest.fail("listed the loads again")
        )
        for batch in range(20):
            batch_df = large_spark.range(batch, batch + 2, 1, 1).selectExpr(
                "id", f"{batch} AS batch"
            )
            versions.upsert(batch_df, f"batch-{batch}")
    assert [load.level for load in table.current_loads()] == [0, 2, 0, 0, 0, 0]
    assert table.current_loads()[0].batch == "base"

    matched_df = versions.rows_for(large_spark.range(0, 30, 10))
    assert collect_sorted_rows(matched_df) == [(0, 0), (10, 10), (20, 19)]
    plan_lines = matched_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_indices = [i for i, line in enumerate(plan_lines) if "Bucketed: true" in line]
    assert len(scan_indices) == 2
    assert not any(
        "Exchange" in line for i in scan_indices for line in plan_lines[i - 3 : i]
    )
    assert (
        Warehouse(large_spark, root).read("versions").filter("batch = -1").count()
        == 100_000 - 21
    )
