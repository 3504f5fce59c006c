"""Warehouse load: stage the source files once, then fully rebuild the star schema from staging."""

import logging

from pyspark.sql import DataFrame

from playmart.operators.frames import report_frame
from playmart.operators.numbering import with_surrogate_id
from playmart.plans.maintenance import remove_duplicates
from playmart.plans.run_log import RunLog
from playmart.plans.staging import stage_events, stage_songs, read_staged_events
from playmart.plans.table_loads import DIMENSIONS, build_dimension_rows
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, STAR, TIME, USERS
from playmart.session import map_concurrently
from playmart.specs import TableSpec
from playmart.star.fact import FACT_VALUE_COLUMNS, fact_rows
from playmart.storage.compaction import analyze, compact_and_analyze
from playmart.storage.database import Database
from playmart.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

STEPS = (
    "load_songs",
    "load_events",
    "vacuum_staging",
    "insert_from_staging",
    "remove_duplicates",
    "vacuum_analytics",
)

_REPORT_COLUMNS = {
    "table_name": "string",
    "rows_loaded": "bigint",
    "rows_removed": "bigint",
    "row_count": "bigint",
}
_LARGE_TABLES = (SONGPLAYS.name, TIME.name)

# Staging columns that need statistics because the rebuild filters and joins on them.
_STAGING_KEYS = {
    STAGING_EVENTS.name: ("page", "song", "artist"),
    STAGING_SONGS.name: ("title", "artist_name"),
}


@scratch_scope()
def run_warehouse_load(db: Database, song_root: str, log_root: str) -> DataFrame:
    """Rebuild the star schema and return each table's rows loaded, duplicates removed and final row count.

    Staging is the expensive part, so it is skipped when either staging table already has rows;
    reset those tables to reload the files. Weekdays are numbered from Sunday = 0. Each step's
    duration in seconds is recorded in the run log.
    """
    run_log = RunLog(db, STEPS)
    if _stage_if_empty(db, run_log, song_root, log_root):
        with run_log.step("vacuum_staging"):
            map_concurrently(
                db.spark,
                lambda table: compact_and_analyze(db, table, _STAGING_KEYS[table]),
                _STAGING_KEYS,
            )
    else:
        logger.info("the staging tables hold rows; not staging again")
        db.create_missing(STAGING_EVENTS, STAGING_SONGS)

    star = STAR.clustered()
    with run_log.step("insert_from_staging"):
        loaded_counts = map_concurrently(
            db.spark, lambda spec: _insert_from_staging(db, spec), star
        )
    with run_log.step("remove_duplicates"):
        remove_duplicates(db)
    with run_log.step("vacuum_analytics"):
        map_concurrently(db.spark, lambda spec: _cluster_and_analyze(db, spec), star)

    tables = [*(spec.name for spec in star), *_STAGING_KEYS]
    final_counts = map_concurrently(db.spark, db.count, tables)
    counts = zip(tables, loaded_counts + final_counts[len(star) :], final_counts)
    return report_frame(
        db.spark,
        _REPORT_COLUMNS,
        [(table, before, before - after, after) for table, before, after in counts],
    )


def _stage_if_empty(
    db: Database, run_log: RunLog, song_root: str, log_root: str
) -> bool:
    """Load the staging tables if both are empty, and return whether they were loaded.

    The load is all-or-nothing: if only songs were staged, a rerun would skip staging and rebuild
    the star schema without plays.
    """
    with db.together():
        if any(db.count(table) for table in _STAGING_KEYS):
            return False
        with run_log.step("load_songs"):
            stage_songs(db, song_root)
        with run_log.step("load_events"):
            stage_events(db, log_root)
    return True


def _insert_from_staging(db: Database, spec: TableSpec) -> int:
    """Overwrite a star schema table from staging and return its row count before deduplication.

    The two large tables are written once, in their final layout. Staging yields one user row per
    play, so all of those rows are counted but only the distinct ones are written.
    """
    events = read_staged_events(db)
    records = db.table(STAGING_SONGS.name)
    if spec.name in DIMENSIONS:
        df = build_dimension_rows(spec.name, events, records, weekdays="sunday0")
    else:
        df = with_surrogate_id(
            fact_rows(events, records).select(*FACT_VALUE_COLUMNS), "songplay_id"
        )
    if spec.name == USERS.name:
        db.replace(USERS, df.distinct())
        return df.count()
    db.replace(spec if spec.name in _LARGE_TABLES else spec.laid_out(), df)
    return db.count(spec.name)


def _cluster_and_analyze(db: Database, spec: TableSpec) -> None:
    """Compact a table into its final layout, unless already written that way, and refresh its statistics."""
    if spec.name not in _LARGE_TABLES:
        db.replace(spec, db.table(spec.name))
    analyze(db, spec.name, [*spec.key, *spec.foreign_keys])
