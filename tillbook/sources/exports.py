"""Read CSV exports as numbered lines: `table_name, file_name, line_no, line_text`.

The input folder holds either one subfolder of CSV files per table, or the same files already
unpacked into an `export_lines` table. A file that yields no lines gets a placeholder line 0, so no
file is silently skipped. Its text is empty for an empty file, and otherwise holds the skip reason.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.expressions import array_literal
from tillbook.operators.ingest import with_table_name
from tillbook.operators.joins import lookup_join
from tillbook.schemas import EXPORT_LINES, TableSchema
from tillbook.scratch import checkpoint
from tillbook.sources.files import escape_glob, glob, qualify_path, walk_files
from tillbook.sources.tables import has_parquet, read_table, stream_reader

_CSV_FILE_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz}",
    "recursiveFileLookup": "true",
}
_INVALID_FILE_NAME_REASON = "not read: a file needs the ending .csv or .csv.gz, and no name that begins with _ or ."


def read_export_lines(
    spark: SparkSession, folder: str, tables: Sequence[TableSchema]
) -> DataFrame:
    """Recursively read the lines of the files in each table's subfolder, ignoring other folders."""
    if has_parquet(spark, folder, EXPORT_LINES):
        return with_table_name(read_table(spark, folder, EXPORT_LINES), tables)
    root = qualify_path(spark, folder)
    subfolders = glob(spark, root, _subfolder_glob(tables))
    if not subfolders:
        raise FileNotFoundError(f"{folder} has no exports in {_subfolder_glob(tables)}")
    files_df = _list_export_files(spark, root, subfolders)
    text_df = spark.read.options(**_CSV_FILE_OPTIONS).text(
        [*map(escape_glob, subfolders)]
    )
    lines_df = number_lines(_with_file_metadata(text_df, root))
    placeholders_df = checkpoint(
        files_df.join(lines_df.filter("line_no = 1"), "file_name", "left_anti")
    )
    return with_table_name(lines_df.unionByName(placeholders_df), tables)


def stream_csv_text(
    spark: SparkSession,
    folder: str,
    tables: Sequence[TableSchema],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the lines of the tables' CSV files. Apply `number_lines` to each micro-batch.

    Files with any other name are assumed to be still uploading and are skipped until renamed.
    """
    root = qualify_path(spark, folder)
    reader = stream_reader(spark, files_per_batch)
    text_df = reader.options(**_CSV_FILE_OPTIONS).text(
        f"{escape_glob(root)}/{_subfolder_glob(tables)}"
    )
    return _with_file_metadata(text_df, root)


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, regardless of how the file is split.

    A line's number is its position in its split plus the line counts of the earlier splits, so a
    large file can still be read in parallel.
    """
    split_key = ["file_name", "split_start"]
    lines_df = checkpoint(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *split_key, (last_line_no - F.col("last")).alias("shift")
    )
    return lookup_join(lines_df, checkpoint(offsets_df), split_key).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def _subfolder_glob(tables: Sequence[TableSchema]) -> str:
    return "{" + ",".join(table.name for table in tables) + "}"


def _list_export_files(
    spark: SparkSession, root: str, subfolders: Sequence[str]
) -> DataFrame:
    """Return a placeholder line 0 for every file except empty markers such as `_SUCCESS`."""
    reasons_by_file = {
        path.removeprefix(root).lstrip("/"): _INVALID_FILE_NAME_REASON if size else ""
        for subfolder in subfolders
        for path, size in walk_files(spark, subfolder)
        if size or not re.search(r"/[_.][^/]*$", path)
    }
    file_names = F.posexplode(array_literal(reasons_by_file, "string")).alias(
        "place", "file_name"
    )
    reason = array_literal(reasons_by_file.values(), "string")[F.col("place")].alias(
        "line_text"
    )
    files_df = spark.range(1, numPartitions=1).select(file_names)
    return files_df.select(
        "file_name", F.lit(0).cast("bigint").alias("line_no"), reason
    )


def _with_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Return each line with its file path relative to `root` and the byte offset of its split."""
    scheme_pattern = "^[^:]+:(?://[^/]*)?"
    depth = re.sub(scheme_pattern, "", root).rstrip("/").count("/")
    relative_path = f"regexp_replace(_metadata.file_path, '{scheme_pattern}(?:/[^/]+){{{depth}}}/', '')"
    return text_df.selectExpr(
        f"url_decode(replace({relative_path}, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
