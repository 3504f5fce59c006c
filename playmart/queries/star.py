"""Queries that build the star schema tables from the typed event log and song catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.times import weekday_number
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset
from playmart.schemas import STAR
from playmart.star import dimensions, fact, wide

_USER_ATTRIBUTES = "first_name, last_name, gender, level"
_FACT = sql.build_fact("app_events", "song_records")
_DIMENSION_CTES = sql.dimension_ctes(sql.CLEAN_EVENTS, sql.CLEAN_RECORDS)
_CALENDAR_COLUMNS = """
    hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
    month(start_time)::INT AS month, year(start_time)::INT AS year"""


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension, with one row per song that has a title."""
    return dimensions.dim_songs(Dataset(spark, data_dir).records)


SONGS_SQL = f"""
SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL AND title IS NOT NULL
{sql.first_by("song_id", "title, artist_id, year, duration")}
"""


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension from the full catalogue, with one row per artist that has a name."""
    return dimensions.dim_artists(Dataset(spark, data_dir).records)


def artists_sql(prefer: str = "") -> str:
    """Build SQL that deduplicates named artists; ``prefer`` holds sort keys applied before the artist attributes."""
    return f"""
    SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
           artist_longitude AS longitude
    FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    {sql.first_by("artist_id", prefer + "artist_name, artist_location, artist_latitude, artist_longitude")}
    """


ARTISTS_SQL = artists_sql()


def dim_played_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with a song title that matches at least one play."""
    dataset = Dataset(spark, data_dir)
    return dimensions.dim_played_artists(dataset.clean_records, dataset.clean_events)


PLAYED_ARTISTS_SQL = f"WITH {_DIMENSION_CTES} SELECT DISTINCT * FROM new_artists"


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with plays, using their earliest name and gender and their latest level."""
    return dimensions.dim_users(Dataset(spark, data_dir).events)


def dim_visiting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build :func:`dim_users` from events on all pages, so level changes are captured before the next play."""
    return dimensions.dim_users(Dataset(spark, data_dir).events, plays_only=False)


def _users_sql(events: str) -> str:
    return f"""
    WITH complete AS (
        FROM {events} WHERE COLUMNS(['user_id', 'first_name', 'last_name', 'gender', 'level']) IS NOT NULL),
    earliest AS (FROM complete {sql.first_by("user_id", f"{sql.EARLIEST_FIRST}, {_USER_ATTRIBUTES}")}),
    latest AS (FROM complete {sql.first_by("user_id", f"{sql.LATEST_FIRST}, {_USER_ATTRIBUTES}")})
    SELECT user_id, earliest.first_name, earliest.last_name, earliest.gender, latest.level
    FROM earliest JOIN latest USING (user_id)
    """


USERS_SQL = _users_sql(sql.PLAYS)
VISITING_USERS_SQL = _users_sql("app_events")


def dim_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of name, gender and level in each user's plays."""
    return dimensions.dim_user_levels(Dataset(spark, data_dir).clean_events)


USER_LEVELS_SQL = f"WITH {_DIMENSION_CTES} SELECT DISTINCT * FROM new_users"


def dim_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with attributes from their latest event on any page."""
    return dimensions.dim_all_users(Dataset(spark, data_dir).events)


ALL_USERS_SQL = f"""
SELECT user_id, {_USER_ATTRIBUTES} FROM app_events WHERE user_id IS NOT NULL
{sql.first_by("user_id", f"{sql.LATEST_FIRST}, {_USER_ATTRIBUTES}")}
"""


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from play timestamps, numbering weekdays from both Monday = 0 and Sunday = 0."""
    time_df = dimensions.dim_time(Dataset(spark, data_dir).events)
    return time_df.withColumn(
        "weekday_sunday0", weekday_number(col("start_time"), "sunday0")
    )


TIME_SQL = f"""
SELECT start_time, {_CALENDAR_COLUMNS}, (isodow(start_time) - 1)::INT AS weekday, dayofweek(start_time)::INT AS weekday_sunday0
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM {sql.PLAYS} WHERE ts IS NOT NULL)
"""


def dim_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from events on all pages, numbering weekdays from Sunday = 1."""
    return dimensions.dim_time(
        Dataset(spark, data_dir).events, "sunday1", plays_only=False
    )


EVENT_TIME_SQL = f"""
SELECT start_time, {_CALENDAR_COLUMNS}, (dayofweek(start_time) + 1)::INT AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM app_events WHERE ts IS NOT NULL)
"""


def dim_time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from matched plays, numbering weekdays from Sunday = 1."""
    dataset = Dataset(spark, data_dir)
    return dimensions.dim_time_from_fact(
        fact.fact_rows(dataset.events, dataset.records), "sunday1"
    )


FACT_TIME_SQL = f"""
SELECT start_time, {_CALENDAR_COLUMNS}, (dayofweek(start_time) + 1)::INT AS weekday, count(*) AS fact_rows
FROM {_FACT} GROUP BY start_time
"""


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the catalogue on its title and artist patterns and assign IDs in chronological order."""
    dataset = Dataset(spark, data_dir)
    return fact.fact_songplays(dataset.events, dataset.records)


FACT_SQL = f"FROM {sql.with_songplay_ids(_FACT)}"


def fact_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct plays that match the catalogue exactly, each with a unique numeric ID and a stable string ID."""
    dataset = Dataset(spark, data_dir)
    return fact.fact_rows_with_ids(dataset.events, dataset.records)


LITERAL_PLAYS_WITHOUT_IDS_SQL = f"""
SELECT DISTINCT epoch_ms(ts) AS start_time, user_id, session_id, song_id
FROM {sql.PLAYS} JOIN song_records ON title = song AND artist_name = artist
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the previously loaded fact table to its user, song, artist and time dimensions."""
    dataset = Dataset(spark, data_dir)
    return wide.build_wide_plays(*(dataset.prior(spec.name) for spec in STAR))


WIDE_PLAYS_SQL = """
SELECT songplay_id, play.start_time, play.user_id, play.level, gender, users.level AS user_level, title,
       songs.year AS release_year, name AS artist_name, artists.location AS artist_location, hour, weekday
FROM prior_songplays AS play
JOIN prior_users AS users ON users.user_id = play.user_id
JOIN prior_songs AS songs ON songs.song_id = play.song_id
JOIN prior_artists AS artists ON artists.artist_id = play.artist_id
JOIN prior_time ON prior_time.start_time = play.start_time
"""
