"""Load individual star schema tables from staged events and song records, without enforcing key constraints."""

import logging
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import WeekdayNumbering
from playmart.operators.numbering import with_surrogate_id
from playmart.schemas import SONGPLAYS, STAR
from playmart.specs import Star, TableSpec
from playmart.star import dimensions
from playmart.star.fact import FACT_VALUE_COLUMNS, fact_rows
from playmart.storage.database import Database
from playmart.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

type LoadMode = Literal["append", "replace"]

DIMENSIONS = tuple(spec.name for spec in STAR.dimensions)


class LoadResult(NamedTuple):
    """A table's row counts before and after a load. A count is None if the table did not exist."""

    table_name: str
    rows_before: int | None
    rows_after: int | None


def load_dimension(
    db: Database,
    table_name: str,
    events: DataFrame,
    records: DataFrame,
    mode: LoadMode = "replace",
    star: Star = STAR,
) -> LoadResult:
    """Append to or overwrite ``users``, ``songs``, ``artists`` or ``time``, creating the table if it is missing."""
    dimension_df = build_dimension_rows(table_name, events, records)
    return _load_table(db, getattr(star, table_name), dimension_df, mode)


def build_dimension_rows(
    table_name: str,
    events: DataFrame,
    records: DataFrame,
    weekdays: WeekdayNumbering = "monday0",
) -> DataFrame:
    """Build the given dimension's rows from staged events and song records. The result may contain duplicates."""
    match table_name:
        case "users":
            return dimensions.user_rows(events)
        case "songs":
            return dimensions.song_rows(records)
        case "artists":
            return dimensions.played_artist_rows(records, events)
        case "time":
            return dimensions.dim_time(events, weekdays)
    raise ValueError(
        f"{table_name!r} is not one of the dimensions {', '.join(DIMENSIONS)}"
    )


@scratch_scope()
def load_fact(
    db: Database,
    events: DataFrame,
    records: DataFrame,
    mode: LoadMode = "append",
    spec: TableSpec = SONGPLAYS,
) -> LoadResult:
    """Append to or overwrite the fact table. Records with a null song ID also match, so quality checks can flag them.

    A missing fact table indicates lost history or the wrong database, so a warning is logged
    and the table is not created.
    """
    if not db.exists(spec.name):
        logger.warning("%s.%s does not exist; nothing was loaded", db.name, spec.name)
        return LoadResult(spec.name, None, None)
    fact_df = fact_rows(events, records, need_song_id=False).select(*FACT_VALUE_COLUMNS)
    start_id = next_songplay_id(db.table(spec.name)) if mode == "append" else 0
    return _load_table(
        db, spec, with_surrogate_id(fact_df, "songplay_id", start_id), mode
    )


def next_songplay_id(fact_df: DataFrame) -> int:
    """Return the smallest positive ID greater than every existing ``songplay_id``."""
    return max(fact_df.agg(F.max("songplay_id")).first()[0] or 0, 0) + 1


def _load_table(
    db: Database, spec: TableSpec, df: DataFrame, mode: LoadMode
) -> LoadResult:
    writers = {"append": db.append, "replace": db.replace}
    if mode not in writers:
        raise ValueError(f"unknown load mode {mode!r}")
    rows_before = db.count(spec.name)
    writers[mode](spec, df)
    result = LoadResult(spec.name, rows_before, db.count(spec.name))
    logger.info("%s: %s rows before, %s after", *result)
    return result
