"""Output tables with atomic writes.

Plain Parquet has no transactions, and Spark's overwrite mode deletes the old rows before the new
ones exist. Each write therefore goes to a new numbered folder, which is committed by adding a
`_SUCCESS` marker:

    <root>/fct_gl/000001-full           replaces all earlier loads
    <root>/fct_gl/000002-part-<batch>   appends, at most once per batch name
    <root>/fct_gl/000010-level1from2    compacts the loads from number 2 onward

A suffix such as `full.200` gives the number of buckets. Nothing is ever deleted;
`Table.obsolete_folders` lists what a retention job may remove. Concurrent writers to the same table
are not supported.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import with_settings
from tillbook.sources.bucketed import with_buckets, write_buckets
from tillbook.sources.files import escape_glob, glob, has_data, touch

log = logging.getLogger(__name__)

Audit = Callable[[DataFrame], None]

# A task with more month partitions than this sorts its remaining rows and opens one file at a time.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_LOAD_FOLDER = re.compile(
    r".*/(?P<number>\d+)-(?P<kind>full|part|level(?P<level>\d+)from(?P<first>\d+))"
    r"(?:\.(?P<buckets>\d+))?(?:-(?P<batch>[^/]+))?"
)


@dataclass(frozen=True, order=True)
class Load:
    """A single write to a table, covering load numbers `first` through `number`."""

    number: int
    path: str
    first: int
    level: int
    buckets: int
    batch: str | None

    @property
    def is_full(self) -> bool:
        """Whether the load replaces all earlier loads."""
        return self.first == 0


def get_loads_to_compact(loads: Sequence[Load], size: int) -> list[Load]:
    """Return the loads at the latest load's compaction level, or none if fewer than `size`."""
    candidates = [load for load in loads if load.level == loads[-1].level]
    return candidates if len(candidates) >= size else []


def _parse_load_paths(paths: Sequence[str]) -> list[Load]:
    def parse_load(match: re.Match) -> Load:
        first = match["number"] if match["kind"] == "part" else match["first"]
        int_fields = (
            int(text or 0) for text in (first, match["level"], match["buckets"])
        )
        return Load(int(match["number"]), match[0], *int_fields, match["batch"])

    return sorted(map(parse_load, filter(None, map(_LOAD_FOLDER.fullmatch, paths))))


class Table:
    """A table stored as a folder of loads, read and written with Spark's built-in file sources.

    With `sole_writer`, the folder listing is cached and this instance tracks its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        *,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = dict(options or {})
        self._schema: StructType | None = None
        self._sole_writer = sole_writer
        self._finished: list[Load] | None = None
        self._last_number: int | None = None

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        if self._finished is None or not self._sole_writer:
            markers = glob(self.spark, self.path, "*/_SUCCESS")
            self._finished = _parse_load_paths(
                [marker.removesuffix("/_SUCCESS") for marker in markers]
            )
        return list(self._finished)

    def current_loads(self) -> list[Load]:
        """Return the committed loads that have not been superseded, oldest first."""
        current = []
        for load in reversed(self.loads()):
            if not current or load.number < current[-1].first:
                current.append(load)
        return current[::-1]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self.loads())

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return {load.batch for load in self.loads() if load.batch}

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and aborted loads, never that of a write in progress."""
        current_numbers = {load.number for load in self.current_loads()}
        return [
            load.path
            for load in self._attempts()
            if load.number < max(current_numbers, default=0)
            and load.number not in current_numbers
        ]

    def read(self, schema: str | None = None) -> DataFrame:
        """Read a snapshot of the current loads. Later writes do not affect the result."""
        return self.read_loads(self.current_loads(), schema)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by the given batch."""
        batch_loads = (load for load in self.loads() if load.batch == batch)
        return self.read_loads(
            [load for load in batch_loads if load.first == load.number]
        )

    def read_loads(self, loads: Sequence[Load], schema: str | None = None) -> DataFrame:
        """Read the given loads, resolving columns by name."""
        if not loads:
            raise FileNotFoundError(f"no finished load in {self.path}")
        reader = self.spark.read.format(self._format).options(**self._options)
        paths = [escape_glob(load.path) for load in loads]
        return reader.load(paths, schema=schema or self._schema)

    def read_bucketed(self, load: Load, keys: Sequence[str]) -> DataFrame:
        """Read a load written with `bucket_by=keys`, so joins on those keys do not shuffle it."""
        return with_buckets(self.read_loads([load]), load.path, keys, load.buckets)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        audit: Audit | None = None,
        batch: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows, read back from storage.

        `audit` runs on the written rows before the commit. If it raises, the table is unchanged.
        """
        load = self._write(df, "full", batch, bucket_by, partition_by)
        written_df = self.read_loads([load])
        if audit is not None:
            audit(written_df)
        self._finish(load)
        return written_df

    def replace_by_month(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Overwrite a fact table, partitioned by `month_start`.

        Rebalancing prevents each task from writing to every partition, and splits skewed months.
        Concurrent writers keep one file open per month in a task, which avoids sorting by month.
        """
        rebalanced_df = with_settings(
            df.hint("rebalance", "month_start"), _CONCURRENT_WRITER_SETTINGS
        )
        return self.replace(rebalanced_df, partition_by="month_start", audit=audit)

    def append(
        self, df: DataFrame, batch: str, *, bucket_by: Sequence[str] = ()
    ) -> None:
        """Append rows idempotently, skipping the write if the batch is already committed."""
        if batch not in self.batches():
            self._finish(self._write(df, "part", batch, bucket_by))

    def fold(
        self, loads: Sequence[Load], df: DataFrame, *, bucket_by: Sequence[str]
    ) -> None:
        """Compact the most recent `loads` into one at the next level, given their merged rows."""
        kind = f"level{loads[0].level + 1}from{loads[0].first}"
        self._finish(self._write(df, kind, loads[-1].batch, bucket_by))

    def _attempts(self) -> list[Load]:
        return _parse_load_paths(glob(self.spark, self.path, "*"))

    def _next_number(self) -> int:
        if self._last_number is None or not self._sole_writer:
            self._last_number = max(
                (load.number for load in self._attempts()), default=0
            )
        self._last_number += 1
        return self._last_number

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: str | None,
        bucket_by: Sequence[str],
        partition_by: str | None = None,
    ) -> Load:
        if batch is not None and not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"batch name {batch!r} cannot be part of a folder name")
        if bucket_by:
            kind += f".{self.spark.conf.get('spark.sql.shuffle.partitions')}"
        path = f"{self.path}/{self._next_number():06d}-{kind}" + (
            f"-{batch}" if batch else ""
        )
        (load,) = _parse_load_paths([path])
        if bucket_by:
            writer = self._writer(df.repartition(load.buckets, *bucket_by))
            write_buckets(self.spark, writer, path, bucket_by, load.buckets)
        else:
            self._writer(df).save(path, partitionBy=partition_by)
        if (partition_by or bucket_by) and not has_data(self.spark, path):
            # An empty partitioned or bucketed write creates no files, so add one with the schema.
            self._writer(df.limit(0)).save(path, mode="append")
        self._schema = df.schema
        return load

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self._format).options(**self._options)
        return writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )

    def _finish(self, load: Load) -> None:
        touch(self.spark, f"{load.path}/_SUCCESS")
        if self._finished is not None:
            self._finished.append(load)
        log.info("wrote %s", load.path)
