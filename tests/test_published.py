"""Tests for reports that read the published star model and loaded warehouse tables."""

import pytest

from tests.support import (
    assert_matches_reference,
    append_parquet,
    collect_sorted_rows,
    write_tables,
)
from tillbook import Warehouse
from tillbook.catalog import all_jobs
from tillbook.plans.facts import publish
from tillbook.plans.loading.exports import (
    full_refresh_from_exports,
    query_loaded_tables,
)
from tillbook.plans.reports.pnl import evaluate_measures, fiscal_period_pnl
from tillbook.plans.reports.weeks import current_week_sales, rolling_4_week_avg
from tillbook.sources.tables import KEPT_TABLES_SETTING


@pytest.fixture(scope="module")
def published(spark, messy_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("published"))
    publish.publish_star_model(spark, messy_dir, target)
    return target


@pytest.fixture(scope="module")
def loaded(spark, messy_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    query_loaded_tables(spark, messy_dir, target)
    return target


@pytest.mark.parametrize(
    "job", [current_week_sales, rolling_4_week_avg, evaluate_measures]
)
def test_measures_on_published_model_match_source_feeds(
    spark, messy_dir, published, job
):
    assert_matches_reference(job(spark, published), messy_dir, job.__name__)


@pytest.mark.parametrize(
    ("job", "month"), [(current_week_sales, 3), (rolling_4_week_avg, 2)]
)
def test_recent_measures_prune_older_month_partitions(
    spark, published, capsys, job, month
):
    job(spark, published).explain("formatted")
    (partition_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PartitionFilt" in line
    )
    assert f">= 2025-0{month}-01" in partition_filters


def test_source_changes_are_visible_only_after_republishing(spark, tmp_path, target):
    def run_report():
        return collect_sorted_rows(
            evaluate_measures(spark, target, ("net_sales",), ("location_key",))
        )

    sales = [(None, code, "2024-01-01", 5, 0, 1, "2024-01-02") for code in "AB"]
    tables = {
        "dim_locations": [(1, None, None, None, "A")],
        "toast_transactions": sales,
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    publish.publish_star_model(spark, data_dir, target)
    append_parquet(data_dir, "dim_locations", [(2, None, None, None, "B")])
    assert run_report() == [(1, 5)]
    publish.publish_star_model(spark, data_dir, target)
    assert run_report() == [(1, 5), (2, 5)]


def test_measures_by_fiscal_period(spark, messy_dir):
    group_cols = ("location_key", "fiscal_year", "fiscal_period")
    result_df = evaluate_measures(
        spark, messy_dir, ("net_sales",), group_cols, fiscal=True
    ).dropna()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        fiscal_period_pnl(spark, messy_dir)[result_df.columns].dropna()
    )


@pytest.mark.parametrize(("share", "passed"), [(1, True), (0.01, False)])
def test_full_refresh_reconciles_stored_fact_with_source(
    spark, tmp_path, monkeypatch, share, passed
):
    original_sales_fact = publish.sales_fact

    def build_scaled_fact(*args):
        fact_df = original_sales_fact(*args)
        return fact_df.withColumn(
            "net_sales", (fact_df.net_sales * share).cast("decimal(13,2)")
        )

    monkeypatch.setattr(publish, "sales_fact", build_scaled_fact)
    lines = [
        ("dim_locations/a.csv", 1, "location_key,toast_loc_id"),
        ("dim_locations/a.csv", 2, "1,A"),
        ("toast_transactions/a.csv", 1, "location_id,net_sales"),
        ("toast_transactions/a.csv", 2, "A,100"),
    ]
    warehouse = Warehouse(spark)
    full_refresh_from_exports(
        spark, write_tables(tmp_path, export_lines=lines), warehouse.root
    )
    control_totals = collect_sorted_rows(
        warehouse.read("sales_controls"), "toast_net", "conformed_net", "passed"
    )
    assert control_totals == [(100, 100 * share, passed)]


def test_catalog_view_includes_all_table_loads(spark, messy_dir, loaded):
    rerun_df = query_loaded_tables(spark, messy_dir, loaded)
    assert_matches_reference(rerun_df, messy_dir, "query_loaded_tables")
    spark.sql("CREATE DATABASE IF NOT EXISTS loaded")
    Warehouse(spark, loaded).create_view("dim_locations", "loaded")
    query = (
        "SELECT location_key FROM loaded.dim_locations WHERE location_key IN (1, 50)"
    )
    assert collect_sorted_rows(spark.sql(query)) == [(1,), (50,)]


@pytest.mark.parametrize(
    "name", ["fiscal_period_pnl", "slice_measures", "accrue_costs", "add_ledger_key"]
)
def test_jobs_on_loaded_warehouse_resolve_manually_maintained_tables(
    spark, messy_dir, loaded, name
):
    session = spark.newSession()
    session.conf.set(KEPT_TABLES_SETTING, messy_dir)
    assert not all_jobs()[name](session, loaded).isEmpty()
