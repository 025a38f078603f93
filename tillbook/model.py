"""The star schema: sales and cost facts with shared location and calendar dimensions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.feeds import LEDGER, SALES_FEEDS, Feed
from tillbook.functions.money import zero_if_null
from tillbook.operators.calendar import (
    DateSpan,
    attach_calendar,
    build_calendar,
    date_span,
)
from tillbook.operators.conform import (
    SOURCE_CODE_KEY,
    count_matches,
    unpivot_location_codes,
    normalize_ledger,
    normalize_sales,
    split_costs,
)
from tillbook.operators.dimension import backfill_dimension
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.sizing import fits_broadcast, fits_hash_join
from tillbook.schemas import LOCATIONS, QU_CROSSWALK, QU_KEY, TableSchema
from tillbook.sources.tables import (
    read_repaired_locations,
    read_table,
    span_from_footers,
    stream_table,
)

AMOUNT_COLUMNS = ("net_sales", "cogs", "labor")
LOCATION_DAY_KEY = ["location_key", "business_date"]
LOCATION_WEEK_KEY = ["location_key", "week_start_date"]


@dataclass(frozen=True, eq=False)
class StarModel:
    """Lazy views of the source tables, with methods to join and aggregate facts by location.

    `sales`, `ledger`, `costs` and `postings` are normalized feed rows that retain their raw store
    code. `place` joins each row to its locations; `totals` aggregates by location without shuffling
    unaggregated rows. `folder` is set if the sources are the unfiltered tables of a data directory.
    """

    spark: SparkSession
    source: Callable[[TableSchema], DataFrame]
    sales_feeds: Sequence[Feed] = SALES_FEEDS
    ledger_feed: Feed = LEDGER
    dimension: DataFrame | None = None
    folder: str | None = None
    _measured: dict[tuple, dict] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "StarModel":
        """Create a model from a data directory, reusing the repaired dimension if there is one."""
        source = cache(partial(read_table, spark, data_dir))
        dimension = read_repaired_locations(spark, data_dir)
        return cls(spark, source, dimension=dimension, folder=data_dir)

    @classmethod
    def open_streams(
        cls, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> "StarModel":
        """Create a model with streaming feeds and a static location dimension."""

        def read_source(table: TableSchema) -> DataFrame:
            if table.stamped:
                return stream_table(spark, data_dir, table, files_per_batch)
            return read_table(spark, data_dir, table)

        return cls(
            spark,
            cache(read_source),
            dimension=read_repaired_locations(spark, data_dir),
        )

    def with_locations(self, locations: DataFrame) -> "StarModel":
        """Return a copy with a different location dimension, such as a filtered or older one."""
        return replace(self, dimension=locations)

    def with_feeds(
        self, sales: Sequence[Feed] | None = None, ledger: Feed | None = None
    ) -> "StarModel":
        """Return a copy with different feed settings and the same dimension."""
        return replace(
            self,
            sales_feeds=sales or self.sales_feeds,
            ledger_feed=ledger or self.ledger_feed,
        )

    @cached_property
    def locations(self) -> DataFrame:
        """The location dimension: `dimension` if provided, otherwise the backfilled source table."""
        if self.dimension is not None:
            return self.dimension
        return backfill_dimension(
            self.source(LOCATIONS), self.source(QU_CROSSWALK), QU_KEY
        )

    @cached_property
    def codes(self) -> DataFrame:
        """The location dimension unpivoted to one row per feed and store code."""
        return unpivot_location_codes(
            self.locations, [*self.sales_feeds, self.ledger_feed]
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The union of all normalized sales feeds."""
        normalized_feeds = (
            normalize_sales(self.source(feed.table), feed) for feed in self.sales_feeds
        )
        return attach_calendar(union_all(normalized_feeds), "business_date")

    @cached_property
    def dated_sales(self) -> DataFrame:
        """Sales with a non-null date and amount, as required for trend calculations."""
        return self.sales.filter("business_date IS NOT NULL AND net_sales IS NOT NULL")

    @cached_property
    def ledger(self) -> DataFrame:
        """Normalized ledger entries for all accounts."""
        entries = normalize_ledger(
            self.source(self.ledger_feed.table), self.ledger_feed
        )
        return attach_calendar(entries, "business_date")

    @cached_property
    def costs(self) -> DataFrame:
        """COGS and labor ledger entries."""
        return split_costs(self.ledger)

    @cached_property
    def postings(self) -> DataFrame:
        """The union of sales and costs. Their grains differ, so a join would fan out amounts."""
        return union_all([self.sales, self.costs])

    @cached_property
    def dated_postings(self) -> DataFrame:
        """Sales and costs with a non-null business date."""
        return self.postings.filter("business_date IS NOT NULL")

    @cached_property
    def feed_rows(self) -> DataFrame:
        """The union of all feeds, with net sales or the signed ledger amount as `amount`."""
        return union_all(
            [self.sales.withColumnRenamed("net_sales", "amount"), self.ledger]
        )

    @cached_property
    def span(self) -> DateSpan:
        """The business date range across all feeds, including rows with no matching location."""
        feeds = [*self.sales_feeds, self.ledger_feed]
        footer_span = self.folder and span_from_footers(self.spark, self.folder, feeds)
        return footer_span or date_span(self.feed_rows, "business_date")

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar dimension, with one row per date in `span`."""
        return build_calendar(self.spark, self.span)

    def place(
        self,
        facts: DataFrame,
        *location_cols: str,
        feeds: Sequence[Feed] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join `location_key` and `location_cols` onto facts, giving one row per matching location.

        Pass the facts' source `feeds` to restrict the lookup table to those feeds' store codes.
        """
        codes = unpivot_location_codes(self.locations, feeds) if feeds else self.codes
        lookup = codes.select(*SOURCE_CODE_KEY, "location_key", *location_cols)
        return lookup_join(
            facts, lookup, SOURCE_CODE_KEY, how, **self._size_of(lookup, *feeds)
        )

    def totals(
        self,
        facts: DataFrame,
        group_cols: Sequence[str],
        *aggregates: Column,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Aggregate facts by any combination of fact columns and location attributes.

        The aggregates may be applied twice, so they must be sums, minima or maxima aliased to their
        input column name. With `how="left"`, unmatched rows are grouped under null attributes.
        `tasks`, if given, sets the number of partitions for per-location totals.
        """
        location_cols = [name for name in group_cols if name in self.locations.columns]
        lookup = self.codes.select(*SOURCE_CODE_KEY, *location_cols)
        return self._aggregate(facts, lookup, how, group_cols, aggregates, tasks)

    def totals_by_matches(
        self, facts: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by `group_cols` and `matches` (locations per code), counting each row once."""
        lookup = count_matches(self.codes)
        grouped = self._aggregate(
            facts, lookup, "left", [*group_cols, "matches"], aggregates
        )
        return grouped.withColumn("matches", zero_if_null("matches"))

    def _aggregate(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str,
        group_cols: Sequence[str],
        aggregates: Sequence[Column],
        tasks: int | None = None,
    ) -> DataFrame:
        # Pre-aggregate by store code to avoid join skew from high-volume stores. At daily grain
        # this removes few rows, so broadcast the lookup if it fits and skip the extra shuffle.
        if "business_date" in group_cols and self._size_of(lookup)["is_small"]:
            joined = lookup_join(facts, lookup, SOURCE_CODE_KEY, how, is_small=True)
        else:
            fact_cols = [name for name in group_cols if name not in lookup.columns]
            code_totals = facts.groupBy(*SOURCE_CODE_KEY, *fact_cols).agg(*aggregates)
            joined = code_totals.join(lookup, SOURCE_CODE_KEY, how)
            if "location_key" in group_cols and how == "inner":
                # Few rows remain per location, and downstream per-location steps reuse this shuffle.
                repartition_args = (
                    (tasks, "location_key") if tasks else ("location_key",)
                )
                joined = joined.repartition(*repartition_args)
        return joined.groupBy(*group_cols).agg(*aggregates)

    def _size_of(self, lookup: DataFrame, *feeds: Feed) -> dict[str, bool]:
        cache_key = (*lookup.columns, *feeds)
        if cache_key not in self._measured:
            can_broadcast = fits_broadcast(lookup)
            can_hash_join = can_broadcast or fits_hash_join(lookup)
            self._measured[cache_key] = {
                "is_small": can_broadcast,
                "fits_tasks": can_hash_join,
            }
        return self._measured[cache_key]
