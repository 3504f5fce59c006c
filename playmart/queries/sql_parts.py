"""Shared DuckDB SQL fragments for the reference statements defined alongside the queries.

They express the expected results as directly as possible and are not optimized for scale.
"""

from collections.abc import Sequence

from playmart.schemas import EVENT_CSV_FIELDS, EVENT_FIELDS, SONG_FIELDS, TRIP_FIELDS
from playmart.specs import Field

_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_CSV_CELL_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_IS_VISIBLE_FILE = r"NOT regexp_matches(file_path, '(^|/)\.')"


def is_not_blank(expr: str) -> str:
    """Build a predicate that checks that ``expr`` is neither null nor blank."""
    return f"coalesce(regexp_matches({expr}, '[^[:space:]]'), false)"


def matches_pattern(value: str, pattern: str) -> str:
    """Build a predicate that matches ``value`` against a LIKE pattern."""
    return (
        rf"{value} LIKE regexp_replace({pattern}, '(\\.)|\\$', '\1', 'gs') ESCAPE '\'"
    )


def normalize_text(expr: str) -> str:
    """Build an expression that trims surrounding spaces and lowercases ASCII letters."""
    return f"translate(trim({expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def first_by(key: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key; nulls sort last in either direction."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def blanks_to_null(relation: str, fields: Sequence[Field]) -> str:
    """Build a subquery that replaces blank strings with null."""
    string_columns = (field.column for field in fields if field.type == "string")
    return f"(SELECT * REPLACE ({', '.join(f'if({is_not_blank(c)}, {c}, NULL) AS {c}' for c in string_columns)}) FROM {relation})"


def filter_plays(events: str) -> str:
    """Build a subquery that filters events to song plays."""
    return f"(SELECT * FROM {events} WHERE page = 'NextSong')"


def build_fact(
    events: str, records: str, condition: str = "song_id IS NOT NULL"
) -> str:
    """Build a subquery joining plays that have a timestamp and user to song records on title and artist patterns."""
    return f"""(
        SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
               item_in_session
        FROM {filter_plays(events)} JOIN {records} ON {matches_pattern("song", "title")} AND {matches_pattern("artist", "artist_name")}
        WHERE ts IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL AND {condition})"""


def with_songplay_ids(fact: str) -> str:
    """Build a subquery that assigns each fact row a ``songplay_id`` in chronological order."""
    order_by = "start_time, user_id, session_id, item_in_session, song_id, artist_id, level, location, user_agent"
    return f"(SELECT row_number() OVER (ORDER BY {order_by}) AS songplay_id, * EXCLUDE (item_in_session) FROM {fact})"


def dimension_ctes(events: str, records: str) -> str:
    """Build the CTEs ``new_users``, ``new_songs``, ``new_artists`` and ``new_time``; only the last is deduplicated."""
    return f"""
    new_users AS (
        SELECT user_id, first_name, last_name, gender, level FROM {filter_plays(events)}
        WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL),
    new_songs AS (
        SELECT song_id, title, artist_id, year, duration FROM {records}
        WHERE song_id IS NOT NULL AND title IS NOT NULL),
    new_artists AS (
        SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
               artist_longitude AS longitude
        FROM {records} SEMI JOIN (SELECT DISTINCT song FROM {filter_plays(events)}) ON {matches_pattern("title", "song")}
        WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
    new_time AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM {filter_plays(events)} WHERE ts IS NOT NULL)"""


def try_cast_number(field: Field) -> str:
    """Build an expression that casts a raw numeric field to its declared type, or null if the cast fails."""
    raw_column = f"raw.{field.column}"
    if field.type == "double":
        value = f"try_cast({raw_column} AS DOUBLE)"
        return f"if(regexp_full_match({raw_column}, {_NUMBER_PATTERN}) AND isfinite({value}), {value}, NULL)"
    value = f"try_cast({raw_column} AS DECIMAL(38, 18))"
    return f"if(regexp_full_match({raw_column}, {_NUMBER_PATTERN}) AND {value} % 1 = 0, try_cast({value} AS {field.type}), NULL)"


def bad_number(field: Field) -> str:
    """Build a predicate that is true when a non-blank numeric field cannot be cast to its type."""
    return (
        f"({is_not_blank(f'raw.{field.column}')} AND {try_cast_number(field)} IS NULL)"
    )


def extract_json_fields(
    lines: str, fields: Sequence[Field], any_case: bool = False, files: str = ".*"
) -> str:
    """Build a subquery of ``well_formed`` and raw string fields from JSON data files whose path matches ``files``."""
    case_function = "lower" if any_case else ""
    field_exprs = ", ".join(
        f"last(value ->> '$' ORDER BY id) FILTER ({case_function}(key) = {case_function}('{field.key}')) AS {field.column}"
        for field in fields
    )
    return f"""(
        SELECT file_path, line_no, line_text, well_formed, {field_exprs}
        FROM {json_lines(lines, files)} LEFT JOIN json_each(if(well_formed, line_text, NULL)) ON true
        GROUP BY file_path, line_no, line_text, well_formed)"""


def json_lines(lines: str, files: str = ".*") -> str:
    """Build a subquery of non-blank lines, with ``well_formed``, from JSON data files whose path matches ``files``."""
    return rf"""(
        SELECT *, json_valid(line_text) AND regexp_matches(line_text, '^\s*\{{') AS well_formed FROM {lines}
        WHERE {IS_JSON_FILE} AND regexp_full_match(file_path, '{files}') AND {is_not_blank("line_text")})"""


def extract_csv_fields(lines: str, fields: Sequence[Field]) -> str:
    """Build a subquery of ``well_formed`` and raw string fields from CSV data files."""
    line_pattern = "(?s)^" + ",".join([f"({_CSV_CELL_PATTERN})"] * len(fields)) + "$"
    cells = ((f"cell.{field.column}", field.column) for field in fields)
    field_exprs = (
        f"""nullif(if({c} LIKE '"%', replace({c}[2:-2], '""', '"'), {c}), '') AS {name}"""
        for c, name in cells
    )
    return f"""(
        SELECT file_path, line_no, regexp_matches(line_text, '{line_pattern}') AS well_formed, {", ".join(field_exprs)}
        FROM (SELECT *, regexp_extract(line_text, '{line_pattern}', {[field.column for field in fields]}) AS cell FROM {lines})
        WHERE {IS_CSV_FILE} AND line_no <> 1 AND {is_not_blank("line_text")})"""


def select_valid_records(raw_records: str, fields: Sequence[Field]) -> str:
    """Build a subquery of valid, typed records from :func:`extract_json_fields` or :func:`extract_csv_fields`."""
    columns = (
        (
            field.column
            if field.type == "string"
            else f"{try_cast_number(field)} AS {field.column}"
        )
        for field in fields
    )
    cast_failed = " OR ".join(
        bad_number(field) for field in fields if field.type != "string"
    )
    return f"(SELECT file_path, line_no, {', '.join(columns)} FROM {raw_records} AS raw WHERE well_formed AND NOT ({cast_failed}))"


def json_events(any_case: bool = False, files: str = ".*") -> str:
    """Build a subquery of valid records from the JSON event log."""
    return select_valid_records(
        extract_json_fields("event_json_lines", EVENT_FIELDS, any_case, files),
        EVENT_FIELDS,
    )


def json_songs(any_case: bool = False, files: str = ".*") -> str:
    """Build a subquery of valid records from the JSON song catalogue."""
    return select_valid_records(
        extract_json_fields("song_json_lines", SONG_FIELDS, any_case, files),
        SONG_FIELDS,
    )


IS_JSON_FILE = f"(file_path LIKE '%.json' AND {_IS_VISIBLE_FILE})"
IS_CSV_FILE = (
    f"((file_path LIKE '%.csv' OR file_path LIKE '%.CSV') AND {_IS_VISIBLE_FILE})"
)

LAKE_SONG_FILES = "song_data/[^/]*/[^/]*/[^/]*/[^/]*"
LAKE_LOG_FILES = "log_data/[^/]*/[^/]*/[^/]*"

PLAYS = filter_plays("app_events")
CLEAN_EVENTS = blanks_to_null("app_events", EVENT_FIELDS)
CLEAN_RECORDS = blanks_to_null("song_records", SONG_FIELDS)
STAGED_SONGS = blanks_to_null(json_songs(any_case=True), SONG_FIELDS)
STAGED_EVENTS = blanks_to_null(json_events(), EVENT_FIELDS)
CSV_EVENTS = select_valid_records(
    extract_csv_fields("event_csv_lines", EVENT_CSV_FIELDS), EVENT_CSV_FIELDS
)
TRIPS = select_valid_records(
    extract_csv_fields("trip_csv_lines", TRIP_FIELDS), TRIP_FIELDS
)

EARLIEST_FIRST = "ts, session_id, item_in_session"
LATEST_FIRST = "ts DESC, session_id DESC, item_in_session DESC"
