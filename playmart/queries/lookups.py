"""The CSV event extract, the lookup tables and the three queries they serve."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import union_labelled
from playmart.plans import lookup_tables
from playmart.plans.lookup_tables import (
    LISTENERS_BY_TITLE,
    LOOKUP_TABLES,
    PLAYS_BY_SESSION,
    PLAYS_BY_USER_SESSION,
)
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset
from playmart.schemas import EXTRACT_FIELDS
from playmart.specs import TableSpec
from playmart.storage.database import Database
from playmart.storage.files import read_quoted_csv
from playmart.storage.folders import join_path

_ALL_COLUMNS = (
    "table_name",
    "session_id",
    "item_in_session",
    "user_id",
    "song_title",
    "artist",
    "song_length",
    "user_first",
    "user_last",
)


def lookup_table_sql(spec: TableSpec) -> str:
    """Build a SQL subquery that returns the rows of a lookup table."""
    key_columns = ", ".join(spec.key)
    return f"""(
        SELECT {", ".join(spec.columns)}
        FROM (SELECT *, song AS song_title, length AS song_length, first_name AS user_first, last_name AS user_last
              FROM {sql.CSV_EVENTS})
        WHERE COLUMNS({["artist", *spec.key]}) IS NOT NULL {sql.first_by(key_columns, "file_path DESC, line_no DESC")})"""


def event_extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the event CSV files into one extract and read it back."""
    db = Database.scratch(spark)
    path = join_path(db.location, "event_extract")
    lookup_tables.run_event_extract(db, Dataset(spark, data_dir).event_csv_files, path)
    return read_quoted_csv(spark, EXTRACT_FIELDS, path)


EVENT_EXTRACT_SQL = f"""
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location, session_id, song, user_id
FROM {sql.CSV_EVENTS} WHERE artist IS NOT NULL
"""


def query_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three lookup tables from the event CSV files and return their union."""
    db = Database.scratch(spark)
    lookup_tables.run_lookup_load(db, Dataset(spark, data_dir).event_csv_files)
    return union_labelled(
        "table_name", db.tables(spec.name for spec in LOOKUP_TABLES)
    ).select(*_ALL_COLUMNS)


_ALL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{spec.name}' AS table_name, * FROM {lookup_table_sql(spec)}"
    for spec in LOOKUP_TABLES
)
LOOKUP_ROWS_SQL = f"SELECT {', '.join(_ALL_COLUMNS)} FROM ({_ALL_ROWS})"


def song_at_position(
    spark: SparkSession, data_dir: str, session_id: int = 338, item_in_session: int = 4
) -> DataFrame:
    """Return the song played at the given position in a session."""
    return lookup_tables.get_song_at_position(
        _load_lookup_db(spark, data_dir, PLAYS_BY_SESSION), session_id, item_in_session
    )


SONG_AT_POSITION_SQL = f"""
SELECT artist, song_title, song_length FROM {lookup_table_sql(PLAYS_BY_SESSION)}
WHERE session_id = 338 AND item_in_session = 4
"""


def session_playlist(
    spark: SparkSession, data_dir: str, user_id: int = 10, session_id: int = 182
) -> DataFrame:
    """Return the songs a user played in a session, in playback order."""
    return lookup_tables.get_session_playlist(
        _load_lookup_db(spark, data_dir, PLAYS_BY_USER_SESSION), user_id, session_id
    )


SESSION_PLAYLIST_SQL = f"""
SELECT item_in_session, artist, song_title, user_first, user_last FROM {lookup_table_sql(PLAYS_BY_USER_SESSION)}
WHERE user_id = 10 AND session_id = 182 ORDER BY item_in_session
"""


def song_listeners(
    spark: SparkSession, data_dir: str, title: str = "Velmurao Skyline"
) -> DataFrame:
    """Return all users who played the given title."""
    return lookup_tables.get_song_listeners(
        _load_lookup_db(spark, data_dir, LISTENERS_BY_TITLE), title
    )


SONG_LISTENERS_SQL = f"""
SELECT user_id, user_first, user_last FROM {lookup_table_sql(LISTENERS_BY_TITLE)} WHERE song_title = 'Velmurao Skyline'
"""


def _load_lookup_db(spark: SparkSession, data_dir: str, spec: TableSpec) -> Database:
    db = Database.scratch(spark)
    lookup_tables.load_lookup_tables(db, Dataset(spark, data_dir).event_csv_files, spec)
    return db
