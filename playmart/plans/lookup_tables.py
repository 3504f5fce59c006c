"""Denormalized lookup tables, one per query pattern, loaded from the daily event CSV files.

Each table is bucketed by its query's filter columns and sorted by its full key, so a lookup
scans a single bucket and skips the row groups that cannot contain the key.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit, struct

from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import last_per_key
from playmart.plans.staging import filter_valid_and_store_errors
from playmart.schemas import EVENT_CSV_FIELDS, EXTRACT_FIELDS
from playmart.session import run_concurrently, map_concurrently
from playmart.sources.csv_records import parse_csv
from playmart.sources.lines import POSITION_COLUMNS, read_csv_lines
from playmart.specs import Layout, TableSpec
from playmart.storage.changes import upsert_rows
from playmart.storage.database import Database
from playmart.storage.files import write_quoted_csv
from playmart.storage.folders import join_path
from playmart.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

_COLUMN_RENAMES = {
    "song": "song_title",
    "length": "song_length",
    "first_name": "user_first",
    "last_name": "user_last",
}
_COLUMN_TYPES = {
    _COLUMN_RENAMES.get(field.column, field.column): field.type
    for field in EXTRACT_FIELDS
}


def _build_lookup_spec(
    name: str, asked_by: tuple[str, ...], ordered_by: str, values: tuple[str, ...]
) -> TableSpec:
    key = (*asked_by, ordered_by)
    columns = {column: _COLUMN_TYPES[column] for column in (*key, *values)}
    return TableSpec(
        name,
        columns,
        key=key,
        required=key,
        layout=Layout(bucket_by=asked_by, sort_by=key),
    )


PLAYS_BY_SESSION = _build_lookup_spec(
    "plays_by_session",
    asked_by=("session_id",),
    ordered_by="item_in_session",
    values=("artist", "song_title", "song_length"),
)
PLAYS_BY_USER_SESSION = _build_lookup_spec(
    "plays_by_user_session",
    asked_by=("session_id", "user_id"),
    ordered_by="item_in_session",
    values=("artist", "song_title", "user_first", "user_last"),
)
LISTENERS_BY_TITLE = _build_lookup_spec(
    "listeners_by_title",
    asked_by=("song_title",),
    ordered_by="user_id",
    values=(
        "session_id",
        "item_in_session",
        "artist",
        "song_length",
        "user_first",
        "user_last",
    ),
)
LOOKUP_TABLES = (PLAYS_BY_SESSION, PLAYS_BY_USER_SESSION, LISTENERS_BY_TITLE)


@scratch_scope()
def run_lookup_load(
    db: Database, csv_root: str, extract_path: str | None = None
) -> int:
    """Consolidate the CSV files into one extract, upsert the three lookup tables, and return the extract's row count.

    The extract is written to ``extract_path``, which defaults to ``event_extract`` under the database location.
    """
    events_df = _load_song_events(db, csv_root)
    row_count, _ = run_concurrently(
        db.spark,
        lambda: _write_extract(
            events_df, extract_path or join_path(db.location, "event_extract")
        ),
        lambda: _upsert_lookup_tables(db, events_df, LOOKUP_TABLES),
    )
    return row_count


@scratch_scope()
def run_event_extract(db: Database, csv_root: str, extract_path: str) -> int:
    """Overwrite the fully quoted 11-column CSV extract of events that have an artist, and return its row count."""
    events_df = _load_song_events(db, csv_root)
    return _write_extract(events_df, extract_path)


@scratch_scope()
def load_lookup_tables(db: Database, csv_root: str, *specs: TableSpec) -> None:
    """Upsert the given lookup tables from the CSV files, without writing the extract."""
    events_df = _load_song_events(db, csv_root)
    _upsert_lookup_tables(db, events_df, specs)


def get_latest_records(events_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the last event with an artist per lookup key, by source file order, including its position columns."""
    valid_df = drop_nulls(
        events_df.withColumnsRenamed(_COLUMN_RENAMES), "artist", *spec.key
    )
    return last_per_key(
        valid_df.select(*spec.columns, *POSITION_COLUMNS),
        spec.key,
        struct(*POSITION_COLUMNS),
    )


def get_song_at_position(
    db: Database, session_id: int, item_in_session: int
) -> DataFrame:
    """Return the artist, title and length of the song played at the given position in a session."""
    plays_df = lookup(
        db, PLAYS_BY_SESSION, session_id=session_id, item_in_session=item_in_session
    )
    return plays_df.select("artist", "song_title", "song_length")


def get_session_playlist(db: Database, user_id: int, session_id: int) -> DataFrame:
    """Return the songs a user played in a session, in play order, with the user's name."""
    plays_df = lookup(db, PLAYS_BY_USER_SESSION, session_id=session_id, user_id=user_id)
    return plays_df.drop("session_id", "user_id").orderBy("item_in_session")


def get_song_listeners(db: Database, title: str) -> DataFrame:
    """Return the ID and name of every user who played a song with this title, regardless of artist."""
    return lookup(db, LISTENERS_BY_TITLE, song_title=title).select(
        "user_id", "user_first", "user_last"
    )


def lookup(db: Database, spec: TableSpec, **filters: object) -> DataFrame:
    """Return the rows of a table that match the given equality filters."""
    df = db.table(spec.name)
    for column, value in filters.items():
        df = df.filter(col(column) == lit(value))
    return df


def _load_song_events(db: Database, csv_root: str) -> DataFrame:
    events_df = filter_valid_and_store_errors(
        db, "event_csv", parse_csv(read_csv_lines(db.spark, csv_root), EVENT_CSV_FIELDS)
    )
    return drop_nulls(events_df, "artist")


def _write_extract(events_df: DataFrame, path: str) -> int:
    observation = Observation()
    write_quoted_csv(
        events_df.observe(observation, count("*").alias("rows")), EXTRACT_FIELDS, path
    )
    logger.info("the extract has %d rows", observation.get["rows"])
    return observation.get["rows"]


def _upsert_lookup_tables(
    db: Database, events_df: DataFrame, specs: Iterable[TableSpec]
) -> None:
    map_concurrently(
        db.spark,
        lambda spec: upsert_rows(db, spec, get_latest_records(events_df, spec)),
        specs,
    )
