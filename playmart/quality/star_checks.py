"""Combined data quality report for a stored star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from playmart.errors import DataQualityError
from playmart.operators.frames import union_labelled
from playmart.quality import checks
from playmart.quality.sql_checks import run_sql_checks
from playmart.schemas import STAR
from playmart.storage.database import Database


def find_star_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violation in the five tables, with its ``kind``, ``subject`` and row count (``rows``)."""
    key_violations = (
        checks.find_key_violations(tables, STAR)
        .groupBy("table_name")
        .agg(F.sum("row_count"))
    )
    reports = {
        "null": checks.profile_nulls(tables, STAR).select(
            concat_ws(".", "table_name", "column_name"), "null_count"
        ),
        "broken_key": key_violations,
        "orphan": checks.count_orphan_keys(tables, STAR.songplays).select(
            "foreign_key", "orphan_rows"
        ),
        "failed_rule": run_sql_checks(tables).select("check_name", "rows_failed"),
    }
    violations = {
        kind: report.toDF("subject", "rows").filter(col("rows") > 0)
        for kind, report in reports.items()
    }
    empty_tables = (
        checks.count_table_rows(tables)
        .filter(~col("has_rows"))
        .drop("has_rows")
        .toDF("subject", "rows")
    )
    return union_labelled("kind", {"empty_table": empty_tables, **violations})


def check_star(db: Database, strict: bool = False) -> DataFrame:
    """Check the star schema for empty tables, nulls, primary key violations, orphan keys and failed SQL checks."""
    if missing := [spec.name for spec in STAR if not db.exists(spec.name)]:
        raise DataQualityError(f"missing tables: {missing}")
    report = find_star_violations(db.tables(spec.name for spec in STAR))
    return checks.enforce_check(report, lit(True), f"{db.name} has faults", strict)
