"""Schemas for source records and for tables shared across jobs."""

from collections.abc import Iterable

from playmart.specs import Field, Layout, Star, TableSpec

# Log event fields, in the order they appear in the JSON and CSV source files.
EVENT_FIELDS = (
    Field("artist", "artist"),
    Field("auth", "auth"),
    Field("firstName", "first_name"),
    Field("gender", "gender"),
    Field("itemInSession", "item_in_session", "int"),
    Field("lastName", "last_name"),
    Field("length", "length", "double"),
    Field("level", "level"),
    Field("location", "location"),
    Field("method", "method"),
    Field("page", "page"),
    Field("registration", "registration", "double"),
    Field("sessionId", "session_id", "bigint"),
    Field("song", "song"),
    Field("status", "status", "int"),
    Field("ts", "ts", "bigint"),
    Field("userAgent", "user_agent"),
    Field("userId", "user_id", "bigint"),
)
EVENT_CSV_FIELDS = tuple(
    field for field in EVENT_FIELDS if field.column != "user_agent"
)

# Source CSV fields included in the consolidated extract, selected by position.
EXTRACT_FIELDS = tuple(
    EVENT_CSV_FIELDS[position] for position in (0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16)
)

# Song catalogue record fields.
SONG_FIELDS = (
    Field("num_songs", "num_songs", "int"),
    Field("artist_id", "artist_id"),
    Field("artist_latitude", "artist_latitude", "double"),
    Field("artist_longitude", "artist_longitude", "double"),
    Field("artist_location", "artist_location"),
    Field("artist_name", "artist_name"),
    Field("song_id", "song_id"),
    Field("title", "title"),
    Field("duration", "duration", "double"),
    Field("year", "year", "int"),
)

TRIP_FIELDS = (
    Field("trip_id", "trip_id", "bigint"),
    Field("start_time", "start_time"),
    Field("bikeid", "bikeid", "bigint"),
    Field("tripduration", "tripduration", "double"),
    Field("usertype", "usertype"),
)


def get_column_types(fields: Iterable[Field]) -> dict[str, str]:
    """Map each field's column name to its data type."""
    return {field.column: field.type for field in fields}


STAGING_EVENTS = TableSpec("staging_events", get_column_types(EVENT_FIELDS))
STAGING_SONGS = TableSpec("staging_songs", get_column_types(SONG_FIELDS))

LOAD_ERRORS = TableSpec(
    "load_errors",
    {
        "file_path": "string",
        "line_no": "bigint",
        "field_name": "string",
        "field_type": "string",
        "raw_value": "string",
        "reason": "string",
        "raw_line": "string",
        "source": "string",
    },
    layout=Layout(partition_by=("source",)),
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
    foreign_keys={
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
        "start_time": "time",
    },
)

# Natural key of a play: identifies duplicate fact rows regardless of their surrogate IDs.
PLAY_KEY = ("start_time", "user_id", "session_id", "song_id")

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
    required=("user_id",),
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=("song_id",),
    required=("song_id", "title"),
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
    required=("artist_id", "name"),
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("start_time",),
    required=("start_time",),
)

STAR = Star(SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
