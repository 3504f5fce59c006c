"""Upsert load: merge song and log files into an existing star schema."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from playmart.functions.times import (
    DAY_MILLIS,
    MAX_MILLIS,
    floor_millis,
    from_epoch_millis,
)
from playmart.operators.merge import filter_new_rows
from playmart.operators.numbering import with_surrogate_id
from playmart.plans.staging import filter_valid_and_store_errors
from playmart.plans.table_loads import next_songplay_id
from playmart.schemas import (
    ARTISTS,
    EVENT_FIELDS,
    PLAY_KEY,
    SONG_FIELDS,
    SONGPLAYS,
    SONGS,
    STAR,
    TIME,
    USERS,
)
from playmart.session import run_concurrently
from playmart.sources.json_records import parse_json
from playmart.sources.lines import POSITION_COLUMNS, read_json_lines
from playmart.specs import TableSpec
from playmart.star.dimensions import dim_artists, dim_songs, dim_time, dim_users
from playmart.star.events import filter_plays
from playmart.star.fact import deduplicated_fact_rows
from playmart.star.matching import build_song_catalog
from playmart.storage.changes import insert_ignore, upsert_columns
from playmart.storage.database import Database
from playmart.storage.scratch import materialize, scratch_scope

_NEXT_ID = "next_id"


@scratch_scope()
def run_upsert_load(db: Database, song_root: str, log_root: str) -> None:
    """Merge the song and log JSON files into the star schema, creating any missing tables.

    Existing songs, artists, times and plays are unchanged; for existing users, only ``level`` is updated.
    The load is idempotent: every step checks the stored data first, so a rerun, or a restart after
    an interruption at any point, inserts no duplicates.
    """
    db.create_missing(*STAR)
    _, events = run_concurrently(
        db.spark,
        lambda: merge_catalogue(db, song_root),
        lambda: filter_valid_and_store_errors(
            db, "events", parse_json(read_json_lines(db.spark, log_root), EVENT_FIELDS)
        ),
    )
    date_filter = build_play_date_filter(events)
    existing_plays = db.table(SONGPLAYS.name).filter(date_filter)
    run_concurrently(
        db.spark,
        lambda: insert_times(db, events, date_filter),
        lambda: upsert_columns(db, USERS, dim_users(events), ["level"]),
        lambda: insert_plays(
            db, deduplicated_fact_rows(events, read_song_catalog(db)), existing_plays
        ),
    )


@scratch_scope()
def merge_catalogue(db: Database, song_root: str) -> None:
    """Insert new songs and artists, using the first record in source order for each key."""
    records = filter_valid_and_store_errors(
        db, "songs", parse_json(read_json_lines(db.spark, song_root), SONG_FIELDS)
    )
    run_concurrently(
        db.spark,
        lambda: insert_ignore(
            db, SONGS, dim_songs(records, prefer=struct(*POSITION_COLUMNS))
        ),
        lambda: insert_ignore(
            db, ARTISTS, dim_artists(records, prefer=struct(*POSITION_COLUMNS))
        ),
    )


def read_song_catalog(db: Database) -> DataFrame:
    """Return the stored songs joined with their artist names."""
    return build_song_catalog(db.table(SONGS.name), db.table(ARTISTS.name))


def build_play_date_filter(events: DataFrame) -> Column:
    """Build a ``start_time`` predicate covering every stored row that the incoming plays could duplicate.

    Days with plays are expressed as simple ranges so the predicate is pushed down to the Parquet scan.
    Stored rows are sorted by time within each file, so row groups for all other days are skipped.
    """
    day_start = floor_millis(
        when(from_epoch_millis(col("ts")).isNotNull(), col("ts")), DAY_MILLIS
    )
    play_days = {
        start
        for (start,) in filter_plays(events, "ts")
        .select(day_start)
        .distinct()
        .collect()
    }
    start_time = col("start_time")
    conditions = [start_time.isNull() if None in play_days else lit(False)]
    for _, consecutive_days in groupby(
        enumerate(sorted(play_days - {None})),
        lambda item: item[1] - item[0] * DAY_MILLIS,
    ):
        starts = [start for _, start in consecutive_days]
        bounds = (
            max(starts[0], -MAX_MILLIS),
            min(starts[-1] + DAY_MILLIS - 1, MAX_MILLIS),
        )
        lower_bound, upper_bound = (
            from_epoch_millis(lit(millis).cast("bigint")) for millis in bounds
        )
        conditions.append((start_time >= lower_bound) & (start_time <= upper_bound))
    return _any_of(conditions)


def insert_times(db: Database, events: DataFrame, date_filter: Column) -> None:
    """Append a row to the time dimension for each new play timestamp."""
    new_times = filter_new_rows(
        db.table(TIME.name).filter(date_filter), dim_time(events), TIME.key
    )
    db.append(TIME, new_times.sortWithinPartitions(*TIME.key), new_keys=True)


def insert_plays(
    db: Database,
    plays: DataFrame,
    existing_plays: DataFrame,
    spec: TableSpec = SONGPLAYS,
) -> None:
    """Append the plays not in ``existing_plays``, assigning surrogate ids above the current maximum.

    The next id is cached with the table, which is rescanned for it only after another job has written to it.
    """
    start_id = db.recall(spec.name, _NEXT_ID) or next_songplay_id(db.table(spec.name))
    new_plays = with_surrogate_id(
        filter_new_rows(existing_plays, plays, PLAY_KEY), "songplay_id", start_id
    )
    observation = Observation()
    db.append(
        spec,
        materialize(new_plays.observe(observation, F.max("songplay_id").alias("last"))),
        new_keys=True,
    )
    db.remember(spec.name, _NEXT_ID, (observation.get["last"] or start_id - 1) + 1)


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR as a balanced tree, since Spark traverses expressions recursively."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
