"""Publish the star model for SQL and reporting consumers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import prime_cost, total
from tillbook.measures.evaluation import Slicers, evaluate
from tillbook.model import StarModel
from tillbook.operators.joins import union_all
from tillbook.operators.quality import require_empty
from tillbook.plans.facts.calendar import store_calendar
from tillbook.plans.facts.ledger import store_cost_fact
from tillbook.plans.facts.sales import LOCATION_ATTRIBUTES, sales_fact
from tillbook.plans.reports.pnl import SCORECARD_MEASURES
from tillbook.published import PUBLISHED_TABLES, open_for_measures
from tillbook.schemas import LOCATIONS
from tillbook.session import run_concurrently
from tillbook.sources.stored_table import Audit
from tillbook.sources.tables import read_repaired_locations
from tillbook.sources.warehouse import Warehouse

_PUBLISHED_BATCH = "published"


def write_facts(
    model: StarModel,
    warehouse: Warehouse,
    audit_sales: Audit | None = None,
    audit_costs: Audit | None = None,
) -> list[DataFrame]:
    """Overwrite `fct_sales` and `fct_gl`. They store amounts; ratios are computed at query time."""

    def write_sales() -> DataFrame:
        fact = sales_fact(model, *LOCATION_ATTRIBUTES, "month_start")
        return warehouse["fct_sales"].replace_by_month(fact, audit_sales)

    write_costs = partial(store_cost_fact, model, warehouse, audit_costs)
    return run_concurrently(model.spark, write_sales, write_costs)


def publish_star_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write both dimensions and both facts, register them as SQL views and return control totals.

    A fact is only published if all its locations and dates exist in the stored dimensions. Views
    are session-scoped unless `database` names a catalog database to persist them in. A location
    dimension maintained in the target by the repair jobs is published unchanged.
    """
    model = StarModel.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    locations, days = run_concurrently(
        spark,
        partial(_write_locations, model, warehouse),
        partial(store_calendar, model, warehouse),
    )
    sales, costs = write_facts(
        model.with_locations(locations),
        warehouse,
        partial(_require_referential_integrity, locations, days, "transaction_date"),
        partial(_require_referential_integrity, locations, days, "posting_date"),
    )
    for name in PUBLISHED_TABLES:
        warehouse.create_view(name, database)

    cost = prime_cost("cogs_amount", "labor_amount")
    return union_all(
        [
            _control_totals("dim_locations", locations),
            _control_totals("dim_date", days, "calendar_date"),
            _control_totals("fct_sales", sales, "transaction_date", F.col("net_sales")),
            _control_totals("fct_gl", costs, "posting_date", cost),
        ]
    )


def published_model_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the model and report all six measures by location and month from its tables alone.

    Each month is anchored on its last day in `dim_date`. For other measures, groups or slicers, or
    to report without republishing, run `evaluate_measures` on the target.
    """
    root = Warehouse(spark, target).root
    publish_star_model(spark, data_dir, root)
    return evaluate(
        open_for_measures(spark, root, published=True),
        ["anchor_date", *SCORECARD_MEASURES],
        ["location_key", "month_start"],
        Slicers(dates="calendar_date IS NOT NULL"),
        keep_empty=True,
    )


def _write_locations(model: StarModel, warehouse: Warehouse) -> DataFrame:
    """Write the location dimension, overwriting only an unrepaired or previously published copy."""
    table = warehouse[LOCATIONS.name]
    repaired = read_repaired_locations(model.spark, warehouse.root)
    if repaired is not None and table.loads()[-1].batch != _PUBLISHED_BATCH:
        return repaired
    return table.replace(model.locations, batch=_PUBLISHED_BATCH)


def _control_totals(
    name: str,
    df: DataFrame,
    date_column: str | None = None,
    amount: Column | None = None,
) -> DataFrame:
    aggs = [F.lit(name).alias("table_name"), F.count("*").alias("row_count")]
    if "location_key" in df.columns:
        aggs.append(F.count_distinct("location_key").alias("locations"))
    if date_column is not None:
        aggs += [
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        ]
    if amount is not None:
        aggs.append(total(amount).alias("amount"))
    return df.agg(*aggs)


def _require_referential_integrity(
    locations: DataFrame, days: DataFrame, date_column: str, fact: DataFrame
) -> None:
    keys = fact.select("location_key").distinct()
    dates = fact.select(F.col(date_column).alias("calendar_date")).dropna().distinct()
    orphans = [
        keys.join(locations, "location_key", "left_anti"),
        dates.join(days, "calendar_date", "left_anti"),
    ]
    require_empty(union_all(orphans), "a fact points outside its dimensions")
