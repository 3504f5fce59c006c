"""Scheduled load for a single execution date, as triggered by a workflow scheduler."""

from datetime import date

from pyspark.sql import DataFrame

from playmart.plans.staging import stage_prefix, read_staged_events
from playmart.plans.table_loads import DIMENSIONS, LoadMode, load_dimension, load_fact
from playmart.quality.checks import profile_nulls
from playmart.schemas import SONGPLAYS, STAGING_SONGS, STAR
from playmart.session import run_concurrently, map_concurrently
from playmart.storage.database import Database

# This load does not enforce key constraints and allows plays with a null song ID, so only these columns are required.
CHECKED_TABLES = (
    SONGPLAYS.requiring("songplay_id", "start_time", "user_id"),
    *(spec.requiring(*spec.key) for spec in STAR.dimensions),
)


def run_scheduled_load(
    db: Database,
    song_root: str,
    log_root: str,
    execution_date: date,
    start_date: date,
    mode: LoadMode = "append",
    song_prefix: str = "song_data",
    log_prefix: str = "log_data",
) -> DataFrame:
    """Stage songs and logs, load the fact and the dimensions, and count nulls in required columns.

    A run whose execution date precedes the start date is a backfill and stages only that day's log
    files. The fact table has to exist already. Nulls are reported, and do not fail the run.
    """
    run_concurrently(
        db.spark,
        lambda: stage_prefix(db, song_root, song_prefix, execution_date, start_date),
        lambda: stage_prefix(db, log_root, log_prefix, execution_date, start_date),
    )
    events_df = read_staged_events(db)
    songs_df = db.table(STAGING_SONGS.name)
    run_concurrently(
        db.spark,
        lambda: load_fact(db, events_df, songs_df, mode),
        lambda: map_concurrently(
            db.spark,
            lambda name: load_dimension(db, name, events_df, songs_df, mode),
            DIMENSIONS,
        ),
    )
    profile_df = profile_nulls(
        db.tables(spec.name for spec in CHECKED_TABLES), CHECKED_TABLES
    )
    return profile_df.selectExpr(
        "table_name", "column_name", "entries + null_count AS row_count", "null_count"
    )
