"""Queries that run each streaming job until all available input files are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.plans.lookup_tables import LISTENERS_BY_TITLE
from playmart.plans.upsert_load import merge_catalogue
from playmart.queries import sql_parts as sql
from playmart.queries.analytics import PLAYS_WITH_SONG_ID
from playmart.queries.dataset import APP_EVENTS, Dataset
from playmart.queries.loads import incoming_plays_sql
from playmart.queries.lookups import lookup_table_sql
from playmart.schemas import SONGPLAYS
from playmart.storage.database import Database
from playmart.storage.scratch import scratch_folder
from playmart.streaming import listeners, plays, staging, star_load, totals
from playmart.streaming.batches import StreamConfig, stream_events, stream_lines


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue into an empty star schema, stream in the log files and return the fact table."""
    dataset = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    merge_catalogue(db, dataset.song_files)
    star_load.run_incremental_load(
        db, dataset.log_files, checkpoint=scratch_folder(spark)
    )
    return db.table(SONGPLAYS.name).select(*SONGPLAYS.columns)


STREAMED_FACT_WITHOUT_IDS_SQL = incoming_plays_sql(
    "(FROM prior_songs LIMIT 0)", "(FROM prior_artists LIMIT 0)"
)


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log files into staging and report staged and quarantined row counts per file."""
    lines = stream_lines(spark, Dataset(spark, data_dir).log_files)
    return staging.get_file_load_stats(
        _run_stream(
            spark, lambda db, config: staging.start_event_staging(db, lines, config)
        )
    )


FILE_AUDIT_SQL = f"""
SELECT file_path, count(is_valid) AS rows_staged, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) - count(is_valid) AS rows_rejected, epoch_ms(max(ts)) AS latest_event
FROM {sql.json_lines("event_json_lines")}
LEFT JOIN (SELECT *, true AS is_valid FROM {sql.json_events()}) USING (file_path, line_no) GROUP BY file_path
"""


def stream_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current level and their first-seen and last-seen timestamps."""
    events = _read_event_stream(spark, data_dir)
    db = _run_stream(
        spark, lambda db, config: totals.start_user_levels(db, events, config)
    )
    return db.table(totals.USER_LEVELS.name)


CURRENT_LEVELS_SQL = f"""
SELECT user_id, first(level ORDER BY {sql.LATEST_FIRST}, level) AS level, epoch_ms(min(ts)) AS first_seen,
       epoch_ms(max(ts)) AS last_seen
FROM app_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY user_id
"""


def stream_dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed plays so that a redelivered play appears only once."""
    events = _read_event_stream(spark, data_dir)
    db = _run_stream(
        spark, lambda db, config: plays.start_unique_plays(db, events, config)
    )
    return db.table(plays.UNIQUE_PLAYS.name).drop("week")


UNIQUE_PLAYS_SQL = f"SELECT DISTINCT ts, user_id, session_id, item_in_session, artist, song FROM {sql.PLAYS}"


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event, play and error counts and listening seconds by hour and level."""
    events = _read_event_stream(spark, data_dir)
    db = _run_stream(
        spark, lambda db, config: totals.start_hourly_plays(db, events, config)
    )
    return db.table(totals.HOURLY_PLAYS.name)


HOURLY_PLAYS_SQL = """
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds
FROM app_events WHERE ts IS NOT NULL GROUP BY hour_start, level
"""


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays, starting a new session after a gap of more than 30 minutes."""
    events = _read_event_stream(spark, data_dir)
    db = _run_stream(
        spark, lambda db, config: plays.start_listening_sessions(db, events, config)
    )
    return plays.get_listening_sessions(db)


LISTENING_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM {sql.PLAYS}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play, count(*) AS plays
FROM (SELECT *, count(*) FILTER (gap > 30 * 60000) OVER (PARTITION BY user_id ORDER BY ts) AS spell FROM gaps)
GROUP BY user_id, spell
"""


def stream_title_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listeners-by-title table from streamed CSV lines."""
    lines = stream_lines(spark, Dataset(spark, data_dir).event_csv_files)
    db = _run_stream(
        spark, lambda db, config: listeners.start_title_listeners(db, lines, config)
    )
    return db.table(LISTENERS_BY_TITLE.name).select(*LISTENERS_BY_TITLE.columns)


TITLE_LISTENERS_SQL = f"FROM {lookup_table_sql(LISTENERS_BY_TITLE)}"


def stream_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running play totals for each catalogue song."""
    events = _read_event_stream(spark, data_dir)
    records = Dataset(spark, data_dir).records
    db = _run_stream(
        spark, lambda db, config: totals.start_song_totals(db, events, records, config)
    )
    return db.table(totals.SONG_TOTALS.name).drop("batch")


SONG_TOTALS_SQL = f"""
SELECT song_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays, epoch_ms(max(ts)) AS last_played
FROM {PLAYS_WITH_SONG_ID} GROUP BY song_id
"""


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events(spark, Dataset(spark, data_dir).path(APP_EVENTS.name))


def _run_stream(
    spark: SparkSession, start_query: Callable[[Database, StreamConfig], StreamingQuery]
) -> Database:
    """Run a streaming query into a scratch database until all available input is processed."""
    db = Database.scratch(spark)
    start_query(db, StreamConfig(scratch_folder(spark))).awaitTermination()
    return db
