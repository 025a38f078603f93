"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_reference
from tillbook import Warehouse
from tillbook.catalog import all_jobs
from tillbook.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, messy_dir, capsys):
    options = [
        "--measures",
        "transactions",
        "--by",
        "brand",
        "--locations",
        "brand = 'Brand C'",
    ]
    main(["evaluate_measures", messy_dir, *options])
    assert "|Brand C|0 " in capsys.readouterr().out


def test_writes_output_and_lists_obsolete_loads(spark, messy_dir, target, capsys):
    main(["date_dimension", messy_dir, "--target", target])
    main(
        [
            "date_dimension",
            messy_dir,
            "--target",
            target,
            "--output",
            f"{target}-result",
        ]
    )
    assert_matches_reference(
        spark.read.parquet(f"{target}-result"), messy_dir, "date_dimension"
    )
    capsys.readouterr()
    main(["obsolete", target])
    assert capsys.readouterr().out.split() == [f"file:{target}/dim_date/000001-full"]


def test_compaction_preserves_upserted_table_contents(spark, messy_dir, target):
    name = "incremental_weekly_pnl"
    job_args = [name, messy_dir, "--target", target, "--days-back", "60"]
    for command in (job_args, ["compact", target], job_args):
        main(command)
        assert_matches_reference(Warehouse(spark, target).read(name), messy_dir, name)
    assert len(Warehouse(spark, target)[name].current_loads()) == 1


def test_sql_command_queries_warehouse_tables_by_name(spark, target, capsys):
    Warehouse(spark, target)["numbers"].replace(spark.range(4))
    main(["sql", target, "SELECT sum(id) AS total FROM numbers"])
    assert "|6 " in capsys.readouterr().out
