"""Streaming ingestion of raw log lines into staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import from_epoch_millis
from playmart.operators.frames import union_labelled
from playmart.schemas import EVENT_FIELDS, STAGING_EVENTS
from playmart.session import run_concurrently
from playmart.sources.json_records import parse_json
from playmart.sources.records import is_valid, filter_valid_records
from playmart.specs import Layout, TableSpec
from playmart.star.events import is_play
from playmart.storage.database import Database
from playmart.storage.scratch import materialize
from playmart.streaming.batches import (
    StreamConfig,
    for_each_batch,
    add_batch_line_numbers,
)

STREAMED_EVENTS = TableSpec(
    "streamed_events",
    {
        **STAGING_EVENTS.columns,
        "file_path": "string",
        "line_no": "bigint",
        "batch": "string",
    },
    layout=Layout(partition_by=("batch",)),
)
QUARANTINE = TableSpec(
    "quarantine",
    {
        "file_path": "string",
        "line_no": "bigint",
        "problems": "array<struct<field_name:string,field_type:string,raw_value:string,reason:string>>",
        "raw_line": "string",
        "batch": "string",
    },
    layout=Layout(partition_by=("batch",)),
)


def start_event_staging(
    db: Database, lines: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Append valid log records to ``streamed_events`` and invalid ones to ``quarantine``.

    Each micro-batch overwrites its own partition in both tables, so replays are idempotent.
    """

    def stage_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = materialize(
            parse_json(add_batch_line_numbers(batch_df), EVENT_FIELDS)
        )
        run_concurrently(
            db.spark,
            lambda: db.replace_partition(
                STREAMED_EVENTS, batch_name, filter_valid_records(parsed_df)
            ),
            lambda: quarantine_invalid_records(db, batch_name, parsed_df),
        )

    db.create_missing(STREAMED_EVENTS, QUARANTINE)
    return for_each_batch(lines, schedule, stage_batch)


def quarantine_invalid_records(
    db: Database, batch_name: str, parsed_df: DataFrame
) -> None:
    """Write a batch's invalid records to ``quarantine`` with their file path, line number and validation errors."""
    db.replace_partition(QUARANTINE, batch_name, parsed_df.filter(~is_valid()))


def get_file_load_stats(db: Database) -> DataFrame:
    """Return the staged, play and rejected row counts and the latest event time for each file that has records."""
    records = union_labelled(
        "fate",
        {
            "staged": db.table(STREAMED_EVENTS.name),
            "rejected": db.table(QUARANTINE.name),
        },
    )
    return records.groupBy("file_path").agg(
        count_if(col("fate") == "staged").alias("rows_staged"),
        count_if(is_play()).alias("plays"),
        count_if(col("fate") == "rejected").alias("rows_rejected"),
        from_epoch_millis(F.max("ts")).alias("latest_event"),
    )
