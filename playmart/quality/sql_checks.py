"""User-defined data quality checks written in Spark SQL."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from playmart.operators.frames import union_labelled
from playmart.quality.checks import enforce_check


class SqlCheck(NamedTuple):
    """A query that returns the failing rows of ``table``. It may reference any of the input tables."""

    table: str
    failing_rows: str


STAR_CHECKS = {
    "known_level": SqlCheck(
        "songplays",
        "SELECT * FROM songplays WHERE (level IN ('free', 'paid')) IS NOT TRUE",
    ),
    "artist_agrees": SqlCheck(
        "songplays",
        """
        SELECT * FROM songplays AS play
        WHERE artist_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM songs WHERE song_id = play.song_id)
          AND NOT EXISTS (SELECT 1 FROM songs WHERE song_id = play.song_id AND artist_id = play.artist_id)
        """,
    ),
    "known_year": SqlCheck(
        "songs", "SELECT * FROM songs WHERE year IS NULL OR year = 0"
    ),
    "paired_coordinates": SqlCheck(
        "artists",
        "SELECT * FROM artists WHERE (latitude IS NULL) <> (longitude IS NULL)",
    ),
    "hour_agrees": SqlCheck(
        "time", "SELECT * FROM time WHERE (hour = hour(start_time)) IS NOT TRUE"
    ),
}


def query_tables(
    tables: Mapping[str, DataFrame], sql: str, **parameters: object
) -> DataFrame:
    """Run a SQL query against the named tables, binding ``:name`` placeholders to ``parameters``.

    The tables are exposed as CTEs scoped to this query, so their names cannot collide with session
    views or concurrent queries.
    """
    dfs = {f"frame{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs)
    )
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return dfs["frame0"].sparkSession.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", parameters, **dfs
    )


def run_sql_checks(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, SqlCheck] = STAR_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Run each named check and report the rows checked, the rows failed and whether it ``passed``."""

    def evaluate_check(check: SqlCheck) -> DataFrame:
        checked = tables[check.table].select(lit(False).alias("failed"))
        failed = query_tables(tables, check.failing_rows).select(
            lit(True).alias("failed")
        )
        return checked.union(failed).agg(
            count_if(~col("failed")).alias("rows_checked"),
            count_if("failed").alias("rows_failed"),
        )

    report = union_labelled(
        "check_name", {name: evaluate_check(check) for name, check in checks.items()}
    )
    return enforce_check(
        report.withColumn("passed", col("rows_failed") == 0),
        ~col("passed"),
        "failed checks",
        strict,
    )
