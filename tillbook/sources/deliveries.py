"""Incremental ingestion that processes each source file exactly once, regardless of row dates.

A delivery is the set of files that have arrived since a job last ran. It is logged before any of it
is applied, and each batch gets a completion marker once processed. An interrupted run therefore
resumes with the same batch. Writes are idempotent because tables apply each batch name only once.
"""

import datetime
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.errors import IntegrityError
from tillbook.functions.expressions import array_literal, date_literal
from tillbook.operators.joins import union_all
from tillbook.schemas import TableSchema
from tillbook.scratch import checkpoint
from tillbook.sources.files import glob, qualify_path, touch
from tillbook.sources.stored_table import Table
from tillbook.sources.tables import read_table

# Spark pushes filters on this expression down to the file listing, so other files are not opened.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size)"


@dataclass(frozen=True)
class Batch:
    """Part of a delivery, readable per table. If `is_full`, it replaces all earlier data."""

    name: str
    is_full: bool
    read: Callable[[TableSchema], DataFrame]


class Deliveries:
    """Tracks which source files of `tables` in `data_dir` have been loaded into `target_table`."""

    def __init__(
        self, target_table: Table, data_dir: str, tables: Sequence[TableSchema]
    ):
        self._spark = target_table.spark
        self._log = Table(
            target_table.spark, f"{target_table.path}/_deliveries", sole_writer=True
        )
        self._folder = qualify_path(target_table.spark, data_dir)
        self._tables = tables

    def pending(self, days_back: Sequence[int] = ()) -> Iterator[Batch]:
        """Yield unfinished batches from an interrupted run, then batches for new files.

        A delivery is split by export date, with cutoffs `days_back` days before its latest export.
        A batch is marked complete when the next one is requested.
        """
        yield from self._unfinished(is_resumed=True)
        logged_files = (
            self._log.read().drop("cuts").collect() if self._log.exists() else []
        )
        new_files_df = checkpoint(
            self._files(self._folder, ~_file_id_filter(logged_files))
        )
        new_files = new_files_df.collect()
        if new_files or not self._log.exists():
            self._refuse_rewritten_source(logged_files, new_files)
            latest = max(
                filter(None, (file.last_export for file in new_files)), default=None
            )
            cutoffs = (
                sorted({latest - datetime.timedelta(n) for n in days_back})
                if latest
                else []
            )
            self._log.append(
                new_files_df.withColumn("cuts", array_literal(cutoffs, "date")),
                self._next_name(),
            )
            yield from self._unfinished()

    def from_scratch(self) -> Iterator[Batch]:
        """Reset the delivery log and yield all files as a single full-refresh batch."""
        files_df = self._files(self._folder, F.lit(True)).withColumn(
            "cuts", array_literal([], "date")
        )
        self._log.replace(files_df, batch=self._next_name())
        yield from self._unfinished()

    def _unfinished(self, is_resumed: bool = False) -> Iterator[Batch]:
        if not self._log.exists():
            return
        load = self._log.loads()[-1]
        files = (
            self._log.read_loads([load]).select("file_id", "folder", "cuts").collect()
        )
        data_dir, cutoffs = files[0][1:] if files else (self._folder, [])
        for index, (lower_bound, upper_bound) in enumerate(
            pairwise([None, *cutoffs, None])
        ):
            if glob(self._spark, load.path, f"_done-{index}"):
                continue
            condition = _file_id_filter(files)
            export_date = F.col("export_date")
            if is_resumed and self._files(data_dir, condition).count() < len(files):
                raise IntegrityError(
                    f"{data_dir} has lost files that a stopped run had yet to take"
                )
            if lower_bound:
                condition &= export_date > date_literal(lower_bound)
            if upper_bound:
                condition &= export_date.isNull() | (
                    export_date <= date_literal(upper_bound)
                )
            read_batch = partial(self._read, data_dir, condition)
            yield Batch(f"{load.batch}-{index}", load.is_full, read_batch)
            touch(self._spark, f"{load.path}/_done-{index}")

    def _next_name(self) -> str:
        return f"delivery-{1 + max((load.number for load in self._log.loads()), default=0)}"

    def _read(self, data_dir: str, condition: Column, table: TableSchema) -> DataFrame:
        return read_table(self._spark, data_dir, table).filter(condition)

    def _files(self, data_dir: str, condition: Column) -> DataFrame:
        metadata_df = union_all(
            self._read(data_dir, condition, table).selectExpr(
                f"{_FILE_ID} AS file_id",
                "_metadata.file_path AS path",
                "export_date" if table.stamped else "date(NULL) AS export_date",
            )
            for table in self._tables
        )
        return metadata_df.groupBy("file_id", "path").agg(
            F.lit(data_dir).alias("folder"),
            F.min("export_date").alias("first_export"),
            F.max("export_date").alias("last_export"),
        )

    def _refuse_rewritten_source(
        self, logged_files: list[Row], new_files: list[Row]
    ) -> None:
        """Raise `IntegrityError` if processed files appear to have been rewritten.

        Processed files may be deleted, but replacements for the same export dates could load
        duplicate rows.
        """
        sources = (
            read_table(self._spark, self._folder, table) for table in self._tables
        )
        unchanged_paths = {
            urlparse(path).path for source in sources for path in source.inputFiles()
        }
        unchanged_paths -= {urlparse(file.path).path for file in new_files}
        removed_end_dates = [
            file.last_export or datetime.date.max
            for file in logged_files
            if file.folder == self._folder
            and urlparse(file.path).path not in unchanged_paths
        ]
        new_start_dates = [file.first_export or datetime.date.min for file in new_files]
        if (
            removed_end_dates
            and new_start_dates
            and min(new_start_dates) <= max(removed_end_dates)
        ):
            raise IntegrityError(
                f"{self._folder} was rewritten after a run; start a new target"
            )


def _file_id_filter(files: Iterable[Row]) -> Column:
    ids = ", ".join(f"{file.file_id}L" for file in files)
    return F.expr(f"{_FILE_ID} IN ({ids})" if ids else "false")
