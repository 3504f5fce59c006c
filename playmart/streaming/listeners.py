"""Streaming upserts from CSV lines into the listeners-by-title lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.plans.lookup_tables import LISTENERS_BY_TITLE, get_latest_records
from playmart.schemas import EVENT_CSV_FIELDS
from playmart.session import run_concurrently
from playmart.sources.csv_records import parse_csv
from playmart.sources.lines import POSITION_COLUMNS
from playmart.sources.records import filter_valid_records
from playmart.storage.database import Database
from playmart.storage.scratch import materialize
from playmart.streaming.batches import (
    StreamConfig,
    for_each_batch,
    add_batch_line_numbers,
)
from playmart.streaming.staging import QUARANTINE, quarantine_invalid_records

TRACKED_LISTENERS = LISTENERS_BY_TITLE.with_columns(
    file_path="string", line_no="bigint"
)


def start_title_listeners(
    db: Database, lines_df: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that upserts each batch into ``listeners_by_title`` and quarantines invalid lines.

    Each row stores its source file and line number, and the row with the latest position is kept per key.
    The result is therefore independent of file arrival order and batch replays.
    """

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = materialize(
            parse_csv(add_batch_line_numbers(batch_df), EVENT_CSV_FIELDS)
        )
        incoming_df = get_latest_records(
            filter_valid_records(parsed_df), LISTENERS_BY_TITLE
        )
        run_concurrently(
            db.spark,
            lambda: db.upsert(
                TRACKED_LISTENERS, incoming_df, newest_by=POSITION_COLUMNS
            ),
            lambda: quarantine_invalid_records(db, batch_name, parsed_df),
        )

    db.create_missing(TRACKED_LISTENERS, QUARANTINE)
    db.add_missing_columns(TRACKED_LISTENERS)
    return for_each_batch(lines_df, schedule, upsert_batch)
