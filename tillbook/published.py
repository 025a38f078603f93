"""Read the published star model, so reports can run without the source feeds."""

from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import week_start
from tillbook.model import StarModel
from tillbook.operators.calendar import DateSpan, date_span
from tillbook.schemas import LEDGER_ENTRIES
from tillbook.sources.tables import has_table, read_table
from tillbook.sources.warehouse import Warehouse

PUBLISHED_TABLES = ("dim_locations", "dim_date", "fct_sales", "fct_gl")

# Treat a published fact table as a feed whose store code is the location key.
_FEED_COLUMN_EXPRS = ("'published' AS feed", "location_key AS code")


def open_for_measures(
    spark: SparkSession, data_dir: str, published: bool = False
) -> StarModel:
    """Open the published model if requested or if the feeds are absent; otherwise use the feeds."""
    if published or not has_table(spark, data_dir, LEDGER_ENTRIES):
        warehouse = Warehouse(spark, data_dir)
        if published or warehouse["fct_sales"].exists():
            read_source = cache(partial(read_table, spark, data_dir))
            locations = warehouse["dim_locations"].read()
            return PublishedModel(
                spark, read_source, dimension=locations, folder=data_dir
            )
    return StarModel.open(spark, data_dir)


@dataclass(frozen=True, eq=False)
class PublishedModel(StarModel):
    """A star model backed by the published fact tables and `dim_date`."""

    @cached_property
    def codes(self) -> DataFrame:
        """The location lookup, with each location key used as its store code."""
        return self.locations.selectExpr("*", *_FEED_COLUMN_EXPRS)

    @cached_property
    def sales(self) -> DataFrame:
        """The rows of `fct_sales`."""
        return self._fact(
            "fct_sales", "transaction_date", "net_sales", "1L AS transactions"
        )

    @cached_property
    def costs(self) -> DataFrame:
        """The rows of `fct_gl`."""
        return self._fact(
            "fct_gl", "posting_date", "cogs_amount AS cogs", "labor_amount AS labor"
        )

    @cached_property
    def span(self) -> DateSpan:
        """The date range of `dim_date`."""
        return date_span(
            Warehouse(self.spark, self.folder)["dim_date"].read(), "calendar_date"
        )

    def _fact(self, table_name: str, date_column: str, *amount_exprs: str) -> DataFrame:
        df = Warehouse(self.spark, self.folder)[table_name].read()
        # Use the stored month column so that filters on it benefit from partition pruning.
        month_expr = "cast(month_start AS date) AS month_start"
        df = df.selectExpr(
            *_FEED_COLUMN_EXPRS,
            f"{date_column} AS business_date",
            month_expr,
            *amount_exprs,
        )
        return df.withColumn("week_start_date", week_start("business_date"))
