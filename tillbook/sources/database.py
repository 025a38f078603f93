"""Read and write typed tables in a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import IntegrityError
from tillbook.schemas import TableSchema
from tillbook.scratch import is_local

URL_SETTING = "spark.tillbook.jdbc.url"
CONNECTIONS_SETTING = "spark.tillbook.jdbc.connections"

_LOAD_ATTEMPTS = 3
_DERBY_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A database with ANSI identifier quoting. `options` are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def recreate_table(self, table: TableSchema, df: DataFrame) -> None:
        """Drop the table, create it with its declared types and insert the rows by column name.

        If an executor is lost just after a task commits, the retried task inserts duplicates. The
        load is therefore repeated until the row counts match, for up to `_LOAD_ATTEMPTS` attempts.
        """
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._overwrite(table, df)
            actual_count = self.query(
                f"SELECT count(*) AS row_count FROM {table.name}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise IntegrityError(
            f"{table.name} holds {actual_count} rows in the database, not {expected_count}"
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self.options
        )

    def _overwrite(self, table: TableSchema, df: DataFrame) -> None:
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=table.name, **self.options
        )
        column_types = [
            f"{col.name} varchar({col.width})" for col in table.fields if col.width
        ]
        # Spark binds null strings as CLOBs for Derby, which rejects them in VARCHAR columns.
        if column_types and not self.url.startswith("jdbc:derby:"):
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.save(mode="overwrite")


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Open the database at `url`, defaulting to the session's `spark.tillbook.jdbc.url`.

    If neither is set, a local session gets a temporary in-memory Derby database that is private to
    the process and dropped on exit.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url is not None:
        yield Database(
            spark, url, {"numPartitions": spark.conf.get(CONNECTIONS_SETTING, "8")}
        )
        return
    if not is_local(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )

    java = spark.sparkContext._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:tillbook_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Embedded Derby is several times slower when concurrent writers contend for one table.
        yield Database(
            spark, url, {"numPartitions": spark.conf.get(CONNECTIONS_SETTING, "1")}
        )
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise
