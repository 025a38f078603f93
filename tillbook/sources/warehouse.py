"""Access to the jobs' output tables under a common root folder."""

import re
import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.scratch import new_run_dir
from tillbook.session import run_concurrently
from tillbook.sources.files import escape_glob, glob
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.stored_table import Table

# Temp view names are shared by all threads of a session.
_TEMP_VIEW_LOCK = threading.RLock()


class Warehouse:
    """A catalog of tables by name. `root` defaults to a new folder in shared cluster storage.

    A job that writes many batches can set `sole_writer` to avoid repeated folder listings,
    provided no other job writes to the tables it uses.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, sole_writer: bool = False
    ):
        self.spark = spark
        self.root = str(root or new_run_dir(spark)).rstrip("/")
        self._sole_writer = sole_writer
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        table = Table(self.spark, f"{self.root}/{name}", sole_writer=self._sole_writer)
        return self._tables.setdefault(name, table)

    def table_names(self) -> list[str]:
        """Return the names of the tables that have been written to."""
        return [
            path.rpartition("/")[2] for path in glob(self.spark, self.root, "[!_.]*")
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, whether it is written by overwrite, append or upsert."""
        return (KeyedTable.find(self[name]) or self[name]).read()

    def replace_all(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return each one, read back from storage."""
        writes = [partial(self[name].replace, df) for name, df in dfs_by_table.items()]
        return dict(zip(dfs_by_table, run_concurrently(self.spark, *writes)))

    def compact(self, name: str) -> None:
        """Compact a table into a single load. The job that writes it must not be running."""
        loads = self[name].current_loads()
        if len(loads) < 2:
            return
        if keyed_table := KeyedTable.find(self[name]):
            keyed_table.rewrite()
        else:
            self[name].replace(self[name].read(), batch=loads[-1].batch)

    def create_view(self, name: str, database: str | None = None) -> None:
        """Create a view over a table's current loads: in `database` if given, else a temp view."""
        df = self.read(name)
        if database is None:
            with _TEMP_VIEW_LOCK:
                df.createOrReplaceTempView(name)
            return
        if KeyedTable.find(self[name]):
            raise ValueError(
                f"{name} takes upserts, so it can only be a view of the session"
            )
        folders = (
            escape_glob(load.path).replace("`", "``")
            for load in self[name].current_loads()
        )
        queries = (
            f"SELECT {', '.join(df.columns)} FROM parquet.`{path}`" for path in folders
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {' UNION ALL '.join(queries)}"
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, registering the warehouse tables it mentions as temp views."""
        with _TEMP_VIEW_LOCK:
            for name in set(self.table_names()) & set(
                re.findall(r"\w+", query.lower())
            ):
                self.create_view(name)
            return self.spark.sql(query)
