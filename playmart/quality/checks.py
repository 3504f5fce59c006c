"""Checks that validate stored tables against their specs.

Each check takes a mapping of table names to DataFrames and returns a report. With ``strict``, it also
raises :class:`~playmart.errors.DataQualityError` if the report contains a violation. Missing tables
are omitted from the reports; use :func:`count_table_rows` to check for them.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from playmart.errors import DataQualityError
from playmart.functions.times import to_epoch_micros
from playmart.operators.conform import has_null
from playmart.operators.frames import union_labelled
from playmart.specs import TableSpec
from playmart.storage.database import Database

_MAX_VIOLATIONS_SHOWN = 5
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def enforce_check(
    report: DataFrame, is_violation: Column, message: str, strict: bool
) -> DataFrame:
    """Return the report, or raise ``DataQualityError`` if ``strict`` is set and a row matches ``is_violation``."""
    if strict and (
        violations := report.filter(is_violation).take(_MAX_VIOLATIONS_SHOWN)
    ):
        raise DataQualityError(f"{message}: {[row.asDict() for row in violations]}")
    return report


def require_rows(db: Database, table: str) -> None:
    """Raise ``DataQualityError`` if the table is missing or empty. Intended to run between pipeline steps."""
    if not db.exists(table) or db.table(table).isEmpty():
        raise DataQualityError(f"{db.name}.{table} has no rows")


def count_table_rows(
    tables: Mapping[str, DataFrame], expected: Iterable[str] = (), strict: bool = False
) -> DataFrame:
    """Return each table's ``row_count``. With ``strict``, raise on empty tables or missing ``expected`` tables."""
    if strict and (missing := [table for table in expected if table not in tables]):
        raise DataQualityError(f"missing tables: {missing}")
    counts = {
        table: df.agg(count("*").alias("row_count")) for table, df in tables.items()
    }
    report = union_labelled("table_name", counts).withColumn(
        "has_rows", col("row_count") > 0
    )
    return enforce_check(report, ~col("has_rows"), "empty tables", strict)


def profile_nulls(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], strict: bool = False
) -> DataFrame:
    """Return the non-null count (``entries``) and ``null_count`` of each required column, in one scan per table."""

    def profile_table(spec: TableSpec) -> DataFrame:
        counts = tables[spec.name].agg(
            count("*").alias("_rows"), *(count(c).alias(c) for c in spec.required)
        )
        unpivoted = counts.unpivot(
            "_rows", list(spec.required), "column_name", "entries"
        )
        return unpivoted.selectExpr(
            "column_name", "entries", "_rows - entries AS null_count"
        )

    profiles = {
        spec.name: profile_table(spec)
        for spec in specs
        if spec.name in tables and spec.required
    }
    return enforce_check(
        union_labelled("table_name", profiles),
        col("null_count") > 0,
        "nulls in required columns",
        strict,
    )


def find_key_violations(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec], strict: bool = False
) -> DataFrame:
    """Return every null or duplicate primary key.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """

    def find_table_violations(spec: TableSpec) -> DataFrame:
        row_counts = (
            tables[spec.name].groupBy(*spec.columns).agg(count("*").alias("_copies"))
        )
        key_counts = row_counts.groupBy(*spec.key).agg(
            F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
        )
        is_null_key = has_null(spec.key)
        return key_counts.filter(is_null_key | (col("row_count") > 1)).select(
            when(
                ~is_null_key,
                concat_ws(",", *(format_key(spec, column) for column in spec.key)),
            ).alias("key_value"),
            when(is_null_key, "null_key").otherwise("repeated").alias("problem"),
            "row_count",
            "distinct_rows",
        )

    violations = {
        spec.name: find_table_violations(spec)
        for spec in specs
        if spec.name in tables and spec.key
    }
    return enforce_check(
        union_labelled("table_name", violations),
        lit(True),
        "broken primary keys",
        strict,
    )


def count_orphan_keys(
    tables: Mapping[str, DataFrame], spec: TableSpec, strict: bool = False
) -> DataFrame:
    """Count the orphan rows, distinct orphan values and null rows for each foreign key of a table.

    Rows are pre-aggregated by key so that a hot key, such as a hit song, does not skew the join.
    """

    def count_orphans(column: str, parent_table: str) -> DataFrame:
        key_counts = tables[spec.name].groupBy(column).agg(count("*").alias("uses"))
        parent_keys = (
            tables[parent_table].select(column, lit(True).alias("known")).distinct()
        )
        is_orphan = isnotnull(column) & isnull("known")
        return key_counts.join(parent_keys, column, "left").agg(
            coalesce(F.sum(when(is_orphan, col("uses"))), lit(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
            coalesce(F.sum(when(isnull(column), col("uses"))), lit(0)).alias(
                "null_rows"
            ),
        )

    counts = {
        column: count_orphans(column, parent)
        for column, parent in spec.foreign_keys.items()
        if parent in tables
    }
    return enforce_check(
        union_labelled("foreign_key", counts),
        col("orphan_rows") > 0,
        "orphaned foreign keys",
        strict,
    )


def preview_rows(tables: Mapping[str, DataFrame], rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary rows per table as JSON, numbered from 1, for spot-checking a load."""

    def preview_table(df: DataFrame) -> DataFrame:
        json_rows = df.limit(rows).agg(
            collect_list(to_json(struct("*"), _ROW_JSON_OPTIONS))
        )
        exploded = json_rows.toDF("texts").select(
            posexplode("texts").alias("position", "row_json")
        )
        return exploded.selectExpr("position + 1 AS row_no", "row_json")

    return union_labelled(
        "table_name", {name: preview_table(df) for name, df in tables.items()}
    )


def format_key(spec: TableSpec, column: str) -> Column:
    """Format a key column as a string for reports: integers in decimal, timestamps as epoch microseconds."""
    value = col(column)
    return (
        to_epoch_micros(value) if spec.columns[column] == "timestamp_ntz" else value
    ).cast("string")
