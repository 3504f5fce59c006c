"""End-to-end loads, from source files to a persisted star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.backfill import DAILY_EVENTS, run_backfill
from playmart.plans.facts_job import run_facts_job
from playmart.plans.lake_load import read_lake_table, run_lake_load
from playmart.plans.run_log import get_latest_run
from playmart.plans.scheduled_load import run_scheduled_load
from playmart.plans.upsert_load import run_upsert_load
from playmart.plans.warehouse_load import run_warehouse_load
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset
from playmart.schemas import EVENT_FIELDS, SONGPLAYS, STAR
from playmart.storage.database import Database
from playmart.storage.scratch import scratch_folder

# The execution date precedes the schedule's start date, so the runs below that use it are backfills.
EXECUTION_DATE = date(2018, 11, 5)
START_DATE = date(2018, 11, 20)

_BACKFILLED_EVENTS = sql.blanks_to_null(
    sql.json_events(files=f"log_data/{EXECUTION_DATE:%Y/%m/%F}[^/]*"), EVENT_FIELDS
)


def upsert_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON source data into a copy of the prior star schema and return the fact table."""
    data = Dataset(spark, data_dir)
    db = data.working_copy(*STAR)
    run_upsert_load(db, data.song_files, data.log_files)
    return db.table(SONGPLAYS.name)


def incoming_plays_sql(songs_table: str, artists_table: str) -> str:
    """Build SQL for the fact rows, without IDs, produced by merging the JSON source data with a stored catalog."""
    return f"""
    WITH records AS {sql.json_songs()},
    songs AS (
        SELECT song_id, title, artist_id, duration FROM {songs_table} UNION ALL
        (SELECT song_id, title, artist_id, duration FROM records ANTI JOIN {songs_table} USING (song_id)
         WHERE title IS NOT NULL {sql.first_by("song_id", "file_path, line_no")})),
    artists AS (
        SELECT artist_id, name FROM {artists_table} UNION ALL
        (SELECT artist_id, artist_name FROM records ANTI JOIN {artists_table} USING (artist_id)
         WHERE artist_name IS NOT NULL {sql.first_by("artist_id", "file_path, line_no")})),
    matched AS (
        SELECT * FROM {sql.filter_plays(sql.json_events())} JOIN (FROM songs JOIN artists USING (artist_id))
            ON duration = length AND {sql.matches_pattern("title", "song")} AND {sql.matches_pattern("name", "artist")}
        WHERE ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL
        {sql.first_by("file_path, line_no", "song_id, artist_id")})
    SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM matched {sql.first_by("ts, user_id, session_id, song_id", "file_path, line_no")}
    """


MERGED_FACT_WITHOUT_IDS_SQL = f"""
SELECT * EXCLUDE (songplay_id) FROM prior_songplays UNION ALL
SELECT * FROM ({incoming_plays_sql("prior_songs", "prior_artists")}) AS added
WHERE NOT EXISTS (
    FROM prior_songplays WHERE start_time = added.start_time AND user_id = added.user_id
    AND session_id IS NOT DISTINCT FROM added.session_id AND song_id = added.song_id)
"""


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the JSON source data, build the star schema and return row counts per table."""
    data = Dataset(spark, data_dir)
    return run_warehouse_load(Database.scratch(spark), data.song_files, data.log_files)


WAREHOUSE_SIZES_SQL = f"""
WITH events AS {sql.STAGED_EVENTS}, records AS {sql.STAGED_SONGS}, {sql.dimension_ctes("events", "records")},
sizes(table_name, loaded, kept) AS (
    SELECT 'staging_events', count(*), count(*) FROM events UNION ALL
    SELECT 'staging_songs', count(*), count(*) FROM records UNION ALL
    SELECT 'songplays', count(*), count(*) FROM {sql.build_fact("events", "records")} UNION ALL
    SELECT 'time', count(*), count(*) FROM new_time UNION ALL
    SELECT 'users', count(*), count(DISTINCT new_users) FROM new_users UNION ALL
    SELECT 'songs', count(*), count(DISTINCT new_songs) FROM new_songs UNION ALL
    SELECT 'artists', count(*), count(DISTINCT new_artists) FROM new_artists)
SELECT table_name, loaded AS rows_loaded, loaded - kept AS rows_removed, kept AS row_count FROM sizes
"""


def step_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a warehouse load into an empty database and return its run log."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    run_warehouse_load(db, data.song_files, data.log_files)
    return get_latest_run(db)


def lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON source data into a data lake and read back the fact table."""
    data = Dataset(spark, data_dir)
    output_root = scratch_folder(spark)
    run_lake_load(spark, data.song_files, output_root, log_root=data.log_files)
    return read_lake_table(spark, output_root, SONGPLAYS.name)


_LAKE_FACT = sql.build_fact(
    sql.json_events(files=sql.LAKE_LOG_FILES), sql.json_songs(files=sql.LAKE_SONG_FILES)
)
LAKE_FACT_SQL = f"""
SELECT *, year(start_time)::INT AS year, month(start_time)::INT AS month FROM {sql.with_songplay_ids(_LAKE_FACT)}
"""


def scheduled_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that appends to a copy of the prior star schema and return the null counts."""
    data = Dataset(spark, data_dir)
    return run_scheduled_load(
        data.working_copy(*STAR),
        data.song_files,
        data.log_files,
        EXECUTION_DATE,
        START_DATE,
    )


SCHEDULED_NULL_COUNTS_SQL = f"""
WITH events AS {_BACKFILLED_EVENTS}, records AS {sql.STAGED_SONGS}, {sql.dimension_ctes("events", "records")},
fact AS (
    SELECT songplay_id, start_time, user_id FROM prior_songplays UNION ALL
    SELECT 0, start_time, user_id FROM {sql.build_fact("events", "records", "true")}),
counts(table_name, column_name, row_count, entries) AS (
    SELECT 'songplays', 'songplay_id', count(*), count(songplay_id) FROM fact UNION ALL
    SELECT 'songplays', 'start_time', count(*), count(start_time) FROM fact UNION ALL
    SELECT 'songplays', 'user_id', count(*), count(user_id) FROM fact UNION ALL
    SELECT 'users', 'user_id', count(*), count(user_id) FROM (FROM prior_users UNION ALL FROM new_users) UNION ALL
    SELECT 'songs', 'song_id', count(*), count(song_id) FROM (FROM prior_songs UNION ALL FROM new_songs) UNION ALL
    SELECT 'artists', 'artist_id', count(*), count(artist_id)
    FROM (FROM prior_artists UNION ALL FROM new_artists) UNION ALL
    SELECT 'time', 'start_time', count(*), count(start_time) FROM (FROM prior_time UNION ALL BY NAME FROM new_time))
SELECT table_name, column_name, row_count, row_count - entries AS null_count FROM counts
"""


def backfill_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the same day twice to show that the load is idempotent, and return the staged events."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    for _ in range(2):
        run_backfill(db, data.log_files, EXECUTION_DATE, START_DATE, prefix="log_data")
    return db.table(DAILY_EVENTS.name).drop("log_date")


BACKFILLED_EVENTS_SQL = (
    f"SELECT * EXCLUDE (file_path, line_no) FROM {_BACKFILLED_EVENTS}"
)


def trip_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the facts job and return the stored maximum, minimum and mean trip duration per bike."""
    db = Database.scratch(spark)
    run_facts_job(
        db,
        Dataset(spark, data_dir).trip_files,
        "bikeid",
        "tripduration",
        destination="trip_facts",
    )
    return db.table("trip_facts")


TRIP_FACTS_SQL = f"""
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(tripduration) AS average_tripduration
FROM {sql.TRIPS} GROUP BY bikeid
"""
