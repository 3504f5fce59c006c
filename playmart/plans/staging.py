"""Load source files into typed staging tables and quarantine invalid records.

Every load writes its rejected records to the ``load_errors`` table, which holds the errors from each
source's latest load or, for append loads, from all loads into the target table.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr, lit

from playmart.functions.times import from_epoch_millis, to_epoch_micros
from playmart.operators.conform import (
    blanks_to_null,
    coerce_to_schema,
    varchar_to_string,
)
from playmart.operators.joins import lookup_join
from playmart.schemas import (
    EVENT_FIELDS,
    LOAD_ERRORS,
    SONG_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    get_column_types,
)
from playmart.session import run_concurrently
from playmart.sources.csv_records import parse_csv
from playmart.sources.inference import InferredSchema
from playmart.sources.json_records import json_paths, parse_json, parse_json_paths
from playmart.sources.lines import read_csv_lines, read_json_lines, read_listed_lines
from playmart.sources.manifest import (
    list_first_files,
    collect_manifest_paths,
    read_manifest,
    write_manifest,
)
from playmart.sources.records import (
    is_valid,
    get_validation_errors,
    filter_valid_records,
)
from playmart.specs import Field, TableSpec
from playmart.storage.database import Database
from playmart.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

TIMED_STAGING_EVENTS = STAGING_EVENTS.with_columns(ts="timestamp_ntz")

# Song staging schema for a warehouse with length-limited strings and zero-scale decimals.
NARROW_STAGING_SONGS = STAGING_SONGS.with_columns(
    **{field.column: "varchar(256)" for field in SONG_FIELDS if field.type == "string"},
    **{
        field.column: "decimal(18,0)" for field in SONG_FIELDS if field.type == "double"
    },
)


class AppendResult(NamedTuple):
    """A staging table's row counts before and after an append, and the number of rejected records."""

    rows_before: int
    rows_after: int
    rows_rejected: int


def split_rejected_records(
    parsed_df: DataFrame, source: str, write_errors: Callable[[DataFrame], None]
) -> DataFrame:
    """Materialize the parsed input once, pass its validation errors to ``write_errors`` and return the valid records."""
    observation = Observation()
    records_df = materialize(
        parsed_df.observe(
            observation, count("*").alias("all"), count_if(~is_valid()).alias("invalid")
        )
    )
    write_errors(get_validation_errors(records_df))
    logger.info(
        "%s: set aside %d of %d records",
        source,
        observation.get["invalid"],
        observation.get["all"],
    )
    return filter_valid_records(records_df)


def filter_valid_and_store_errors(
    db: Database, source: str, parsed_df: DataFrame
) -> DataFrame:
    """Overwrite the source's ``load_errors`` partition with its validation errors and return the valid records."""
    return split_rejected_records(
        parsed_df, source, lambda errors_df: store_errors(db, source, errors_df)
    )


def store_errors(db: Database, source: str, errors_df: DataFrame) -> None:
    """Overwrite the source's ``load_errors`` partition with ``errors_df``."""
    db.replace_partition(LOAD_ERRORS, source, errors_df)


@scratch_scope()
def stage_songs(db: Database, root: str, glob: str = "**") -> None:
    """Overwrite ``staging_songs`` from the song files, matching keys case-insensitively. Blank strings become null."""
    valid_df = filter_valid_and_store_errors(
        db, "songs", _parse_songs(read_json_lines(db.spark, root, glob))
    )
    db.replace(STAGING_SONGS, blanks_to_null(valid_df))


@scratch_scope()
def stage_events(
    db: Database,
    root: str,
    glob: str = "**",
    paths: Sequence[str] | None = None,
    ts_as_time: bool = False,
) -> None:
    """Overwrite ``staging_events`` from the log files. Blank strings become null.

    JSON ``paths`` map to columns by position; by default, each column is read from its standard
    key. With ``ts_as_time``, ``ts`` is stored as a UTC timestamp instead of epoch milliseconds.
    """
    parsed_df = parse_json_paths(
        read_json_lines(db.spark, root, glob),
        EVENT_FIELDS,
        paths or json_paths(EVENT_FIELDS),
    )
    valid_df = filter_valid_and_store_errors(db, "events", parsed_df)
    events_df = blanks_to_null(valid_df)
    if ts_as_time:
        db.replace(
            TIMED_STAGING_EVENTS,
            events_df.withColumn("ts", from_epoch_millis(col("ts"))),
        )
    else:
        db.replace(STAGING_EVENTS, events_df)


def read_staged_events(db: Database) -> DataFrame:
    """Read ``staging_events`` with ``ts`` in epoch milliseconds, regardless of its stored type."""
    events_df = db.table(STAGING_EVENTS.name)
    if dict(events_df.dtypes)["ts"] == "bigint":
        return events_df
    return events_df.withColumn("ts", to_epoch_micros(col("ts"))).withColumn(
        "ts", expr("ts DIV 1000")
    )


@scratch_scope()
def stage_csv(db: Database, root: str, table: str, fields: Sequence[Field]) -> None:
    """Overwrite ``table`` with the valid records from the CSV files."""
    valid_df = filter_valid_and_store_errors(
        db, table, parse_csv(read_csv_lines(db.spark, root), fields)
    )
    db.replace(TableSpec(table, get_column_types(fields)), valid_df)


def stage_prefix(
    db: Database, root: str, prefix: str, execution_date: date, start_date: date
) -> None:
    """Stage ``<root>/<prefix>`` as events if the prefix contains "log", or as songs if it contains "song"."""
    if _is_log_prefix(prefix):
        stage_events(db, root, build_log_glob(prefix, execution_date, start_date))
    else:
        stage_songs(db, root, f"{prefix.strip('/')}/**")


@scratch_scope()
def append_prefix(db: Database, root: str, prefix: str, table: str) -> AppendResult:
    """Append the log or song files whose path starts with ``prefix`` to a staging table, creating it if needed.

    The prefix selects events or songs as in ``stage_prefix``. Blank strings become null. The load is not
    idempotent: existing rows are not checked, so staging a file twice duplicates its records.
    """
    spec, fields = (
        (STAGING_EVENTS, EVENT_FIELDS)
        if _is_log_prefix(prefix)
        else (STAGING_SONGS, SONG_FIELDS)
    )
    lines_df = read_json_lines(db.spark, root, f"{prefix}**").filter(
        col("file_path").startswith(prefix)
    )
    parsed_df = materialize(
        parse_json(lines_df, fields, any_case=spec is STAGING_SONGS)
    )
    valid_df = blanks_to_null(filter_valid_records(parsed_df))
    if spec is STAGING_EVENTS:
        spec = TIMED_STAGING_EVENTS
        valid_df = valid_df.withColumn("ts", from_epoch_millis(col("ts")))
    if db.exists(table) and not spec.columns.items() <= set(db.table(table).dtypes):
        raise ValueError(
            f"{table} does not have the columns and types that {prefix!r} is staged in"
        )
    rows_before = db.count(table) or 0
    db.append(
        LOAD_ERRORS, get_validation_errors(parsed_df).withColumn("source", lit(table))
    )
    db.append(spec.named(table), valid_df)
    return AppendResult(
        rows_before, db.count(table), parsed_df.filter(~is_valid()).count()
    )


@scratch_scope()
def stage_inferred(db: Database, root: str, glob: str, table: str) -> InferredSchema:
    """Overwrite a table from the JSON files that match ``glob``, inferring the schema from all their lines.

    Every JSON key becomes a column that can be queried in SQL, alongside ``file_path`` and ``line_no``.
    """
    lines_df = read_json_lines(db.spark, root, glob)
    schema = InferredSchema(lines_df)
    valid_df = filter_valid_and_store_errors(db, table, schema.parse(lines_df))
    db.replace(TableSpec(table, dict(valid_df.dtypes)), valid_df)
    return schema


def build_log_glob(prefix: str, execution_date: date, start_date: date) -> str:
    """Build a glob for one day's log files if ``execution_date`` is before ``start_date``, otherwise for all files."""
    file_glob = (
        f"{execution_date:%Y/%m/%Y-%m-%d}*.json"
        if execution_date < start_date
        else "**"
    )
    return f"{prefix.strip('/')}/{file_glob}".lstrip("/")


@scratch_scope()
def validate_source_files(db: Database, song_root: str, log_root: str) -> DataFrame:
    """Validate the song and log files without staging them, then store and return the errors."""
    songs_df = _parse_songs(read_json_lines(db.spark, song_root))
    events_df = parse_json(read_json_lines(db.spark, log_root), EVENT_FIELDS)
    store_errors(db, "songs", get_validation_errors(songs_df))
    store_errors(db, "events", get_validation_errors(events_df))
    return db.table(LOAD_ERRORS.name).select(
        "source", *get_validation_errors(songs_df).columns
    )


def stage_sample(
    db: Database,
    source: str,
    root: str,
    fields: Sequence[Field],
    manifest_path: str,
    files: int = 10,
) -> DataFrame:
    """Run a sample load: write a new manifest of the first ``files`` JSON files and stage only those."""
    write_manifest(list_first_files(db.spark, root, files), manifest_path)
    return stage_manifest(db, source, root, fields, manifest_path)


@scratch_scope()
def stage_manifest(
    db: Database, source: str, root: str, fields: Sequence[Field], manifest_path: str
) -> DataFrame:
    """Overwrite ``sample_<source>`` from a manifest's files, and return each entry with its ``rows_staged`` count."""
    manifest_df = read_manifest(db.spark, manifest_path)
    lines_df = read_listed_lines(db.spark, root, collect_manifest_paths(manifest_df))
    spec = TableSpec(
        f"sample_{source}", {**get_column_types(fields), "file_path": "string"}
    )
    valid_df = filter_valid_and_store_errors(
        db, spec.name, parse_json(lines_df, fields, any_case=True)
    )
    db.replace(spec, blanks_to_null(valid_df))
    row_counts_df = (
        db.table(spec.name)
        .groupBy(col("file_path").alias("url"))
        .agg(count("*").alias("rows_staged"))
    )
    return lookup_join(manifest_df, row_counts_df, ["url"], "left").fillna(
        {"rows_staged": 0}
    )


def stage_coerced(db: Database, spec: TableSpec, df: DataFrame) -> None:
    """Overwrite a table with the rows that coerce to its narrow types, and ``<table>_rejected`` with the rest."""
    valid_df, rejected_df = coerce_to_schema(df, spec)
    run_concurrently(
        db.spark,
        lambda: db.replace(varchar_to_string(spec), valid_df),
        lambda: db.replace(
            TableSpec(f"{spec.name}_rejected", dict(rejected_df.dtypes)), rejected_df
        ),
    )


def _is_log_prefix(prefix: str) -> bool:
    if not prefix or not ("log" in prefix or "song" in prefix):
        raise ValueError(f"the prefix {prefix!r} names neither logs nor songs")
    return "log" in prefix


def _parse_songs(lines_df: DataFrame) -> DataFrame:
    return parse_json(lines_df, SONG_FIELDS, any_case=True)
