"""Shared streaming utilities: file sources and a ``foreachBatch`` runner.

Events can arrive weeks late and must still be processed, so no stream uses a watermark. Spark replays
an interrupted micro-batch on restart, so every batch handler must be idempotent.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart.schemas import STAGING_EVENTS
from playmart.sources.lines import (
    LINES,
    is_archive,
    add_file_metadata,
    add_line_numbers,
    check_no_skipped_files,
    ensure_parallelism,
)
from playmart.specs import TableSpec
from playmart.storage import folders
from playmart.storage.database import Database
from playmart.storage.scratch import scratch_scope

_FILES_PER_CORE = 4


class StreamConfig(NamedTuple):
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available files and stops.
    """

    checkpoint: str
    interval: str | None = None


def stream_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed events from a Parquet table as its files arrive."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(STAGING_EVENTS.schema)
        .parquet(_to_stream_source_path(spark, path))
    )


def stream_lines(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the files at ``root``. Pass each batch through :func:`add_batch_line_numbers`."""
    reader = _create_stream_reader(spark, files_per_batch)
    if is_archive(root):
        return reader.schema(LINES.schema).parquet(_to_stream_source_path(spark, root))
    check_no_skipped_files(spark, root)
    return add_file_metadata(
        reader.option("recursiveFileLookup", True).text(root), root
    )


def add_batch_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add line numbers to a :func:`stream_lines` batch if missing. Text sources can only be numbered per batch."""
    return (
        ensure_parallelism(batch_df)
        if "line_no" in batch_df.columns
        else add_line_numbers(batch_df)
    )


def for_each_batch(
    stream_df: DataFrame,
    schedule: StreamConfig,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the query, calling ``handler`` with each batch and a unique name that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", schedule.checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def is_batch_applied(db: Database, spec: TableSpec, batch_name: str) -> bool:
    """Return whether a batch has already been applied to a table of running totals.

    Each row records the ``batch`` that last updated it. Upserts are atomic, so one matching row
    means the entire batch was applied.
    """
    return (
        db.exists(spec.name)
        and not db.table(spec.name).filter(col("batch") == batch_name).isEmpty()
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    max_files = (
        files_per_batch or _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The default maxFileAge skips files modified more than a week before the newest file.
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since streaming file sources require a folder or a glob."""
    folder, _, name = folders.qualified(spark, path).rpartition("/")
    return f"{folder}/{{{name}}}" if folders.is_file(spark, path) else path
