"""Table maintenance: small-file compaction and optimizer statistics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.session import clone_session
from playmart.specs import Layout
from playmart.storage.database import Database
from playmart.storage.definition import quote_columns


class ColumnStatistics(NamedTuple):
    """Catalog statistics for an integer column."""

    column_name: str
    row_count: int
    null_count: int
    min_value: int | None
    max_value: int | None


def compact(db: Database, table: str) -> None:
    """Merge a table's small files and pending upserts, preserving its name, rows and layout."""
    stored_spec = db.definition(table).spec
    if stored_spec.layout != Layout():
        df = db.table(table)
    elif db.has_pending_upserts(table):
        df = db.table(table).hint("rebalance")
    else:
        df = _read_for_compaction(db, table)
    db.rewrite(stored_spec, df)


def analyze(db: Database, table: str, columns: Sequence[str] = ()) -> None:
    """Compute table size, row count and statistics for ``columns``, and store them in the catalog."""
    columns_clause = f"FOR COLUMNS {quote_columns(columns)}" if columns else ""
    db.spark.sql(
        f"ANALYZE TABLE {db.qualified(table)} COMPUTE STATISTICS {columns_clause}"
    )


def compact_and_analyze(db: Database, table: str, columns: Sequence[str] = ()) -> None:
    """Compact a table and refresh its statistics."""
    compact(db, table)
    analyze(db, table, columns)


def read_column_statistics(db: Database, table: str, column: str) -> ColumnStatistics:
    """Return the statistics :func:`analyze` computed for an integer column, without scanning the table."""
    stats = dict(
        db.spark.sql(f"DESCRIBE EXTENDED {db.qualified(table)} `{column}`").collect()
    )
    values = (
        None if stats[name] == "NULL" else int(stats[name])
        for name in ("num_nulls", "min", "max")
    )
    return ColumnStatistics(
        column, db.describe(table)["statistics"]["num_rows"], *values
    )


def _read_for_compaction(db: Database, table: str) -> DataFrame:
    """Read a table's data files into partitions of roughly the advisory partition size.

    Each task writes one file, so the scan coalesces small files without a shuffle.
    """
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": db.spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ),
        # The defaults (one task per core and a 4 MB open cost per file) produce undersized partitions.
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "64k",
    }
    return clone_session(db.spark, scan_conf).table(db.qualified(table))
