"""Merge-on-read upserts: each batch writes only its changed rows, and the latest version wins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.calendar import date_span
from tillbook.operators.joins import null_safe_join, union_all
from tillbook.scratch import checkpoint
from tillbook.sources.files import folder_bytes, glob, touch
from tillbook.sources.stored_table import Load, Table, get_loads_to_compact

_KEYS_MARKER = "_keys="


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. Null is a valid key value.

    The first load is the base and later loads are deltas. Deltas are compacted `fan_in` at a time,
    and the base is rewritten only once their total size reaches its own. To avoid shuffling all
    stored rows for each batch:

    - if one key is a date, set it as `period`, so a merge reads only the batch's date range;
    - if the keys are never null, set `bucketed`, so only the batch is shuffled.
    """

    table: Table
    keys: Sequence[str]
    period: str | None = None
    bucketed: bool = False
    fan_in: int = 8

    @classmethod
    def find(cls, table: Table) -> "KeyedTable | None":
        """Build a `KeyedTable` from the table's key marker file, or return None if it has none."""
        markers = glob(table.spark, table.path, f"{_KEYS_MARKER}*")
        if not markers:
            return None
        keys = markers[0].rpartition("=")[2].split(",")
        return cls(
            table, keys, bucketed=any(load.buckets for load in table.current_loads())
        )

    def read(self) -> DataFrame:
        """Read the current rows. Only deltas are sorted; the base is anti-joined on their keys."""
        base_load, *delta_loads = self.table.current_loads()
        if not delta_loads:
            return self.table.read_loads([base_load])
        changed_df = self._newest(union_all(map(self._plain, delta_loads)))
        unchanged_df = self._filtered(
            self._joinable(base_load), changed_df, "left_anti"
        )
        return unchanged_df.drop("_load").unionByName(changed_df)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, or an empty `keys_df` before any write."""
        loads = self.table.current_loads()
        if not loads:
            return keys_df.limit(0)
        load_dfs = [self._joinable(load) for load in loads if load.buckets]
        if unbucketed_dfs := [self._plain(load) for load in loads if not load.buckets]:
            load_dfs.append(union_all(unbucketed_dfs))
        if self.period is not None:
            date_filter = date_span(keys_df, self.period).contains(
                self.period
            ) | F.isnull(self.period)
            load_dfs = [df.filter(date_filter) for df in load_dfs]
        matched_df = union_all(
            self._filtered(df, keys_df, "left_semi") for df in load_dfs
        )
        return self._newest(matched_df) if len(loads) > 1 else matched_df.drop("_load")

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert rows that are unique by key, unless the batch is already committed."""
        if not self.table.exists():
            touch(
                self.table.spark,
                f"{self.table.path}/{_KEYS_MARKER}{','.join(self.keys)}",
            )
            self.table.append(self._in_order(df), batch, bucket_by=self._bucket_by)
        elif batch not in self.table.batches():
            self._merge_changes()
            self.table.append(self._in_order(df), batch)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Combine rows that are unique by key with the matching stored rows and upsert the result.

        `combine` reduces the stored and new rows to one row per key.
        """
        if batch in self.table.batches():
            return
        if self.table.exists():
            df = checkpoint(df)
            df = combine(self.rows_for(df).unionByName(df))
        self.upsert(df, batch)

    def accumulate(
        self, totals_df: DataFrame, aggregates: Sequence[Column], batch: str
    ) -> None:
        """Merge a batch's totals into the stored totals by reapplying the same aggregates."""
        self.merge(totals_df, lambda df: df.groupBy(*self.keys).agg(*aggregates), batch)

    def rewrite(self) -> None:
        """Compact the current rows into a single load."""
        batch = self.table.current_loads()[-1].batch
        self.table.replace(
            self._in_order(self.read()), batch=batch, bucket_by=self._bucket_by
        )

    @property
    def _bucket_by(self) -> Sequence[str]:
        return self.keys if self.bucketed else ()

    def _merge_changes(self) -> None:
        while to_compact := get_loads_to_compact(
            (loads := self.table.current_loads())[1:], self.fan_in
        ):
            base_bytes, *delta_bytes = (
                folder_bytes(self.table.spark, load.path) for load in loads
            )
            if sum(delta_bytes) >= base_bytes:
                self.rewrite()
            else:
                compacted_df = self._in_order(
                    self._newest(union_all(map(self._plain, to_compact)))
                )
                self.table.fold(to_compact, compacted_df, bucket_by=self._bucket_by)

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df if self.period is None else df.sortWithinPartitions(self.period)

    def _plain(self, load: Load) -> DataFrame:
        return self.table.read_loads([load]).withColumn("_load", F.lit(load.number))

    def _joinable(self, load: Load) -> DataFrame:
        if not load.buckets:
            return self._plain(load)
        return self.table.read_bucketed(load, self.keys).withColumn(
            "_load", F.lit(load.number)
        )

    def _filtered(
        self, stored_df: DataFrame, other_df: DataFrame, how: str
    ) -> DataFrame:
        keys_df = other_df.select(*self.keys)
        if self.bucketed:
            # Spark only uses bucketing for plain equi-joins, not null-safe ones.
            return stored_df.join(keys_df, list(self.keys), how).select(
                *stored_df.columns
            )
        return null_safe_join(stored_df, keys_df, self.keys, how)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_load"))
        )
        return (
            versions_df.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_age", "_load")
        )
