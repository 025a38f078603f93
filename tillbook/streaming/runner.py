"""Run a streaming query into warehouse tables with exactly-once semantics.

Spark replays an unfinished micro-batch with the same ID and rows. Writes are idempotent: handlers
use a batch name derived from that ID, and a table applies each batch name only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.sources.files import glob
from tillbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings: the maximum files per source per micro-batch, and the trigger interval.

    Without an `interval` (such as "5 minutes"), the stream processes all available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch(df, batch_name)` for each micro-batch, checkpointing in the warehouse."""
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not glob(spark, checkpoint_dir, "commits/[0-9]*"):
        # No data has arrived yet, so process an empty batch to create the tables for readers.
        columns = (
            f"cast(NULL AS {data_type}) AS {column}"
            for column, data_type in stream_df.dtypes
        )
        process_batch(spark.range(0).selectExpr(*columns), f"{name}-empty")
