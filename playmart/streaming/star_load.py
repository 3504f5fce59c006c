"""Incremental load that merges log files into the star schema as they arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from playmart.operators import merge
from playmart.operators.frames import empty_frame
from playmart.operators.joins import lookup_join
from playmart.plans.upsert_load import (
    insert_plays,
    insert_times,
    build_play_date_filter,
    read_song_catalog,
)
from playmart.schemas import (
    ARTISTS,
    EVENT_FIELDS,
    PLAY_KEY,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
)
from playmart.session import run_concurrently
from playmart.sources.json_records import parse_json
from playmart.sources.lines import POSITION_COLUMNS
from playmart.sources.records import filter_valid_records
from playmart.specs import TableSpec
from playmart.star.dimensions import PERSONAL_COLUMNS, dim_users_with_ranks
from playmart.star.fact import deduplicated_fact_rows
from playmart.storage.database import Database
from playmart.storage.scratch import materialize
from playmart.streaming.batches import (
    StreamConfig,
    for_each_batch,
    add_batch_line_numbers,
    stream_lines,
)
from playmart.streaming.staging import QUARANTINE, quarantine_invalid_records

TRACKED_SONGPLAYS = SONGPLAYS.with_columns(file_path="string", line_no="bigint")


def run_incremental_load(
    db: Database,
    log_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Load the log files not yet recorded in the checkpoint, committing after each batch."""
    start_incremental_load(
        db, log_root, StreamConfig(checkpoint, interval), files_per_batch
    ).awaitTermination()


def start_incremental_load(
    db: Database,
    log_root: str,
    schedule: StreamConfig,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Insert new times and plays, upsert users, and quarantine invalid lines for each batch of log files.

    Plays are matched to the songs stored when the batch runs, so merge the catalog first. Files may
    arrive out of order: the fact table tracks each play's source file and line, and the users table
    tracks the ranks of the events that supplied each user's names and level. Apart from the surrogate
    keys, the result therefore matches a single upsert load of all the files.
    """
    users_spec = USERS.with_columns(
        **dict(
            dim_users_with_ranks(empty_frame(db.spark, STAGING_EVENTS.columns)).dtypes
        )
    )

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        db.refresh(SONGS.name, ARTISTS.name)
        parsed_df = materialize(
            parse_json(add_batch_line_numbers(batch_df), EVENT_FIELDS)
        )
        events = filter_valid_records(parsed_df)
        date_filter = build_play_date_filter(events)
        run_concurrently(
            db.spark,
            lambda: _merge_plays(db, events, date_filter),
            lambda: _merge_users(db, users_spec, dim_users_with_ranks(events)),
            lambda: insert_times(db, events, date_filter),
            lambda: quarantine_invalid_records(db, batch_name, parsed_df),
        )

    db.create_missing(TRACKED_SONGPLAYS, users_spec, SONGS, ARTISTS, TIME, QUARANTINE)
    db.add_missing_columns(TRACKED_SONGPLAYS)
    db.add_missing_columns(users_spec)
    return for_each_batch(
        stream_lines(db.spark, log_root, files_per_batch), schedule, load_batch
    )


def _merge_plays(db: Database, events: DataFrame, date_filter: Column) -> None:
    """Append new plays, and update an existing play when a duplicate has an earlier file and line position."""
    plays = materialize(deduplicated_fact_rows(events, read_song_catalog(db)))
    existing_df = db.table(SONGPLAYS.name).filter(date_filter)
    existing_positions = existing_df.select(
        *PLAY_KEY, "songplay_id", struct(*POSITION_COLUMNS).alias("stored_at")
    )
    duplicates = materialize(
        lookup_join(existing_positions, plays, PLAY_KEY, nulls_match=True)
    )
    earlier_duplicates = duplicates.filter(struct(*POSITION_COLUMNS) < col("stored_at"))
    if not earlier_duplicates.isEmpty():
        db.upsert(TRACKED_SONGPLAYS, earlier_duplicates)
    insert_plays(db, plays, duplicates, TRACKED_SONGPLAYS)


def _merge_users(db: Database, spec: TableSpec, incoming_df: DataFrame) -> None:
    """Upsert users, taking personal details from the earlier play and the level from the later one.

    Users written by another load have no ranks, so they keep their details and take the incoming level.
    """
    existing_df = db.table(spec.name)
    joined_df = lookup_join(
        existing_df, incoming_df.select("user_id", struct("*").alias("new")), USERS.key
    )
    is_earlier = col("new.names_rank") < col("names_rank")
    is_later = coalesce(col("new.level_rank") < col("level_rank"), lit(True))
    update_conditions = dict.fromkeys(
        (*PERSONAL_COLUMNS, "names_rank"), is_earlier
    ) | dict.fromkeys(("level", "level_rank"), is_later)
    updated_df = joined_df.withColumns(
        {
            column: when(condition, col("new")[column]).otherwise(col(column))
            for column, condition in update_conditions.items()
        }
    )
    db.upsert(
        spec,
        updated_df.drop("new").unionByName(
            merge.filter_new_rows(existing_df, incoming_df, USERS.key)
        ),
    )
