"""Queries that stage source files and audit their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.functions.times import from_epoch_millis
from playmart.operators.conform import (
    conform_to_schema,
    drop_incomplete,
    null_required_columns,
)
from playmart.operators.frames import report_frame, union_all, union_labelled
from playmart.plans import staging
from playmart.plans.lake_load import LOG_FILES, SONG_FILES
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset
from playmart.schemas import (
    EVENT_CSV_FIELDS,
    EVENT_FIELDS,
    SONG_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TRIP_FIELDS,
)
from playmart.session import map_concurrently
from playmart.sources.audit import audit_csv, infer_json_schema
from playmart.sources.json_records import json_paths
from playmart.sources.lines import read_lines
from playmart.specs import TableSpec
from playmart.star.events import filter_plays
from playmart.storage.database import Database
from playmart.storage.folders import join_path

NAMED_PLAYS = TableSpec(
    "named_plays",
    {
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "session_id": "bigint",
        "song": "string",
        "artist": "string",
    },
    required=("start_time", "user_id", "song", "artist"),
)


def stage_songs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the song files and return the staging table."""
    db = Database.scratch(spark)
    staging.stage_songs(db, Dataset(spark, data_dir).song_files)
    return db.table(STAGING_SONGS.name)


STAGED_SONGS_SQL = f"SELECT * EXCLUDE (file_path, line_no) FROM {sql.STAGED_SONGS}"


def stage_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log files using a list of JSON paths and return the staging table with ``ts`` as a timestamp."""
    db = Database.scratch(spark)
    staging.stage_events(
        db,
        Dataset(spark, data_dir).log_files,
        paths=json_paths(EVENT_FIELDS),
        ts_as_time=True,
    )
    return db.table(STAGING_EVENTS.name)


STAGED_EVENTS_SQL = f"SELECT * EXCLUDE (file_path, line_no) REPLACE (epoch_ms(ts) AS ts) FROM {sql.STAGED_EVENTS}"

_PREFIX_LOADS = (
    ("log_data/2018/", "raw_events"),
    ("song_data/", "raw_songs"),
    ("log_data/2019/", "raw_events"),
    ("song_data/A/", "raw_songs"),
)


def stage_prefix_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each prefix's files to its staging table and report before, after and rejected row counts per load."""
    dataset = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    source_roots = {"raw_events": dataset.log_files, "raw_songs": dataset.song_files}
    load_results = [
        (
            load_no,
            prefix,
            table,
            *staging.append_prefix(db, source_roots[table], prefix, table),
        )
        for load_no, (prefix, table) in enumerate(_PREFIX_LOADS, start=1)
    ]
    count_types = dict.fromkeys(staging.AppendResult._fields, "bigint")
    return report_frame(
        spark,
        {"load_no": "int", "prefix": "string", "table_name": "string", **count_types},
        load_results,
    )


APPENDED_SIZES_SQL = f"""
WITH loads(load_no, prefix, table_name) AS (
    VALUES {", ".join(str((load_no, *load)) for load_no, load in enumerate(_PREFIX_LOADS, start=1))}),
records AS (
    SELECT 'raw_events' AS target, file_path, is_valid FROM {sql.json_lines("event_json_lines")}
    LEFT JOIN (SELECT *, true AS is_valid FROM {sql.STAGED_EVENTS}) USING (file_path, line_no) UNION ALL
    SELECT 'raw_songs', file_path, is_valid FROM {sql.json_lines("song_json_lines")}
    LEFT JOIN (SELECT *, true AS is_valid FROM {sql.STAGED_SONGS}) USING (file_path, line_no)),
counted AS (
    SELECT loads.*, count(is_valid) AS added, count(file_path) - count(is_valid) AS rows_rejected
    FROM loads LEFT JOIN records ON target = table_name AND starts_with(file_path, prefix) GROUP BY ALL)
SELECT load_no, prefix, table_name, (sum(added) OVER so_far - added)::BIGINT AS rows_before,
       (sum(added) OVER so_far)::BIGINT AS rows_after, rows_rejected
FROM counted WINDOW so_far AS (PARTITION BY table_name ORDER BY load_no)
"""

# Columns to spot-check for each source, mapped to their JSON key paths.
_INFERRED_COLUMNS = {
    "songs": {"song_id": ("song_id",), "year": ("year",)},
    "events": {
        "ts": ("ts",),
        "user_id": ("userId",),
        "level": ("level",),
        "app_version": ("appVersion",),
        "offline": ("offline",),
        "player_volume": ("player", "volume"),
        "player_level": ("player", "level"),
    },
}


def load_inferred_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load song and log files with inferred schemas and return selected declared, new and nested fields as strings."""
    dataset = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    sources = {
        "songs": (dataset.song_files, SONG_FILES),
        "events": (dataset.log_files, LOG_FILES),
    }

    def load_source(source: str) -> DataFrame:
        schema = staging.stage_inferred(db, *sources[source], table=source)
        columns = (
            schema.column(*keys).cast("string").alias(name)
            for name, keys in _INFERRED_COLUMNS[source].items()
        )
        return db.table(source).select(lit(source).alias("source"), *columns)

    return union_all(map_concurrently(spark, load_source, sources))


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from all pages, dropping rows with any null or NaN value."""
    return drop_incomplete(Dataset(spark, data_dir).events)


COMPLETE_EVENTS_SQL = "FROM app_events WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(length) AND NOT isnan(registration)"


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every malformed line and failed numeric cast in the song and log files."""
    dataset = Dataset(spark, data_dir)
    return staging.validate_source_files(
        Database.scratch(spark), dataset.song_files, dataset.log_files
    )


LOAD_ERRORS_SQL = f"""
WITH songs AS {sql.extract_json_fields("song_json_lines", SONG_FIELDS, any_case=True)},
events AS {sql.extract_json_fields("event_json_lines", EVENT_FIELDS)}
SELECT source, file_path, line_no, NULL AS field_name, NULL AS field_type, NULL AS raw_value,
       'malformed' AS reason, line_text AS raw_line
FROM (SELECT 'songs' AS source, * FROM songs UNION ALL BY NAME SELECT 'events' AS source, * FROM events)
WHERE NOT well_formed
""" + "".join(
    f"""UNION ALL
    SELECT '{source}', file_path, line_no, '{field.key}', '{field.type}', {field.column}[:16], 'bad_number', line_text
    FROM {source} AS raw WHERE {sql.bad_number(field)}
    """
    for source, fields in (("songs", SONG_FIELDS), ("events", EVENT_FIELDS))
    for field in fields
    if field.type != "string"
)


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, valid records and invalid records per file for the event and trip CSV sources."""
    dataset = Dataset(spark, data_dir)
    audits = {
        "events": audit_csv(
            read_lines(spark, dataset.event_csv_files), EVENT_CSV_FIELDS
        ),
        "trips": audit_csv(read_lines(spark, dataset.trip_files), TRIP_FIELDS),
    }
    return union_labelled("source", audits)


CSV_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_path, {sql.IS_CSV_FILE} AS is_data_file, count(*) AS line_count,
           count(is_valid) AS valid_records,
           count(*) FILTER ({sql.IS_CSV_FILE} AND line_no <> 1 AND {sql.is_not_blank("line_text")} AND is_valid IS NULL)
               AS invalid_records
    FROM {lines} LEFT JOIN (SELECT file_path, line_no, true AS is_valid FROM {records}) USING (file_path, line_no)
    GROUP BY file_path
    """
    for source, lines, records in (
        ("events", "event_csv_lines", sql.CSV_EVENTS),
        ("trips", "trip_csv_lines", sql.TRIPS),
    )
)


def manifest_sample_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first ten song files and first ten log files, and report the staged row count per file."""
    dataset = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    sources = {
        "songs": (dataset.song_files, SONG_FIELDS),
        "events": (dataset.log_files, EVENT_FIELDS),
    }

    def load_sample(source: str) -> DataFrame:
        return staging.stage_sample(
            db,
            source,
            *sources[source],
            join_path(db.location, "manifests", source),
            files=10,
        )

    return union_labelled(
        "source", dict(zip(sources, map_concurrently(spark, load_sample, sources)))
    )


SAMPLE_FILES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, row_number() OVER (ORDER BY url)::INT AS file_no, url, count(file_path) AS rows_staged
    FROM (SELECT DISTINCT file_path AS url FROM {lines} WHERE {sql.IS_JSON_FILE} ORDER BY url LIMIT 10)
    LEFT JOIN {build_records_sql(any_case=True)} ON file_path = url GROUP BY url
    """
    for source, lines, build_records_sql in (
        ("songs", "song_json_lines", sql.json_songs),
        ("events", "event_json_lines", sql.json_events),
    )
)


def json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys, inferred types and non-null counts of the song and log files read by the lake load."""
    dataset = Dataset(spark, data_dir)
    schemas = {
        "songs": infer_json_schema(read_lines(spark, dataset.song_files, SONG_FILES)),
        "events": infer_json_schema(read_lines(spark, dataset.log_files, LOG_FILES)),
    }
    return union_labelled("source", schemas)


JSON_SCHEMA_SQL = f"""
WITH lines AS (
    SELECT 'songs' AS source, * FROM {sql.json_lines("song_json_lines", sql.LAKE_SONG_FILES)} UNION ALL
    SELECT 'events', * FROM {sql.json_lines("event_json_lines", sql.LAKE_LOG_FILES)}),
members AS (
    SELECT source, key AS json_key, nullif(arg_max(type, id), 'NULL') AS kind
    FROM lines, json_each(if(well_formed, line_text, NULL)) GROUP BY source, file_path, line_no, key)
SELECT source, json_key,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(*) AS lines_present, count(kind) AS lines_filled
FROM members GROUP BY source, json_key
"""


def coerce_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalogue with length-limited strings and zero-scale decimals, dropping rows that overflow."""
    db = Database.scratch(spark)
    staging.stage_coerced(
        db, staging.NARROW_STAGING_SONGS, Dataset(spark, data_dir).records
    )
    return db.table(staging.NARROW_STAGING_SONGS.name)


NARROW_SONGS_SQL = """
SELECT * REPLACE (
    round(artist_latitude)::DECIMAL(18, 0) AS artist_latitude,
    round(artist_longitude)::DECIMAL(18, 0) AS artist_longitude,
    round(duration)::DECIMAL(18, 0) AS duration)
FROM song_records
WHERE (length(COLUMNS(['artist_id', 'artist_location', 'artist_name', 'song_id', 'title'])) <= 256) IS NOT FALSE
  AND (abs(COLUMNS(['artist_latitude', 'artist_longitude', 'duration'])) < 1e18) IS NOT FALSE
"""


def conform_plays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Conform plays to the declared schema and list each row's null required columns; ``strict`` fails on any."""
    plays = filter_plays(Dataset(spark, data_dir).events).withColumn(
        "start_time", from_epoch_millis(col("ts"))
    )
    return conform_to_schema(plays, NAMED_PLAYS, strict).withColumn(
        "missing_columns", null_required_columns(NAMED_PLAYS)
    )


CONFORMED_PLAYS_SQL = f"""
SELECT epoch_ms(ts) AS start_time, user_id, level, session_id, song, artist,
       nullif(concat_ws(',', if(ts IS NULL, 'start_time', NULL), if(user_id IS NULL, 'user_id', NULL),
                        if(song IS NULL, 'song', NULL), if(artist IS NULL, 'artist', NULL)), '') AS missing_columns
FROM {sql.PLAYS}
"""
