"""Star schema maintenance: deduplicate, cluster and reset tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playmart.operators.duplicates import drop_exact_duplicates, first_per_key
from playmart.operators.joins import lookup_join
from playmart.schemas import PLAY_KEY, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, STAR
from playmart.session import map_concurrently
from playmart.specs import Star, TableSpec
from playmart.storage.database import Database

logger = logging.getLogger(__name__)


class CleanupResult(NamedTuple):
    """Row counts from deduplicating a table."""

    table_name: str
    rows_before: int
    rows_after: int
    rows_removed: int


def remove_duplicates(db: Database, star: Star = STAR) -> list[CleanupResult]:
    """Drop exact duplicates with a non-null key from songs, users and artists.

    Rows that share a key but differ in other columns are all retained.
    """

    def deduplicate_table(spec: TableSpec) -> CleanupResult:
        return _write_deduplicated(
            db, spec, drop_exact_duplicates(db.table(spec.name), spec.key)
        )

    return map_concurrently(
        db.spark, deduplicate_table, [star.songs, star.users, star.artists]
    )


def deduplicate_plays(db: Database, spec: TableSpec = SONGPLAYS) -> CleanupResult:
    """Deduplicate plays that were reloaded under new IDs, keeping the row with the lowest ID."""
    return _write_deduplicated(
        db, spec, first_per_key(db.table(spec.name), PLAY_KEY, col("songplay_id"))
    )


def copy_duplicate_key_rows(db: Database, table: str, work_table: str) -> None:
    """Append to ``work_table`` the distinct rows of ``table`` whose key (the first column) is duplicated."""
    df = db.table(table)
    key = df.columns[:1]
    duplicate_keys_df = (
        df.groupBy(*key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    db.append(
        db.definition(work_table).spec,
        lookup_join(df, duplicate_keys_df, key, "semi").distinct(),
    )


def cluster_star(db: Database, star: Star = STAR) -> None:
    """Bucket the fact table by song and sort each dimension by its key.

    A single-song lookup then reads one bucket, grouping the fact table by song needs no shuffle, and
    a dimension lookup skips files whose key range excludes the requested key.
    """
    map_concurrently(
        db.spark, lambda spec: db.replace(spec, db.table(spec.name)), star.clustered()
    )


def reset_tables(
    db: Database, include_staging: bool = False, star: Star = STAR
) -> None:
    """Drop the star schema tables, and optionally the staging tables, and recreate them empty from their specs."""
    db.recreate(*star, *([STAGING_EVENTS, STAGING_SONGS] if include_staging else []))


def _write_deduplicated(
    db: Database, spec: TableSpec, deduplicated_df: DataFrame
) -> CleanupResult:
    rows_before = db.count(spec.name)
    db.rewrite(spec, deduplicated_df)
    rows_after = db.count(spec.name)
    result = CleanupResult(spec.name, rows_before, rows_after, rows_before - rows_after)
    logger.info("%s: %d rows before, %d after, %d removed", *result)
    return result
