"""Enforce a star schema's declared constraints, quarantining the rows that violate them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from playmart.functions.times import calendar_parts
from playmart.operators.conform import has_null
from playmart.operators.frames import union_all, union_labelled
from playmart.operators.joins import lookup_join
from playmart.quality import checks
from playmart.schemas import STAR
from playmart.session import run_concurrently, map_concurrently
from playmart.specs import Star, TableSpec
from playmart.storage.database import Database
from playmart.storage.scratch import materialize, materialize_result

_RETAINED_OUTCOMES = ("kept", "added")


def enforce_keys(db: Database, star: Star = STAR) -> DataFrame:
    """Repair the star schema to satisfy its not-null, primary key and foreign key constraints.

    An invalid row moves intact to ``<table>_quarantine`` with the first ``outcome`` that applies:
    ``null_value`` (missing a required value), ``repeated_key`` (duplicate of a retained row's key) or
    ``orphan`` (a play referencing an unknown user, song or artist). Missing time dimension rows are derived
    from the play's timestamp and marked ``added``. All tables are committed together, so rerunning after
    a failure at any point neither loses nor duplicates rows.

    Returns the ``row_count`` per ``table_name``, ``key_value`` and ``outcome``.
    """
    return materialize_result(db.spark, lambda: _repair_star_keys(db, star))


def _repair_star_keys(db: Database, star: Star) -> DataFrame:
    fact_spec, time_spec = star.songplays, star.time
    with db.together():
        dimension_dfs = map_concurrently(
            db.spark,
            lambda spec: materialize(_classify_rows(db.table(spec.name), spec)),
            star.dimensions,
        )
        classified = {spec.name: df for spec, df in zip(star.dimensions, dimension_dfs)}
        classified[fact_spec.name] = materialize(
            _flag_orphans(
                _classify_rows(db.table(fact_spec.name), fact_spec), star, classified
            )
        )
        classified[time_spec.name] = union_all(
            [
                classified[time_spec.name],
                _build_missing_time_rows(
                    classified[fact_spec.name], classified[time_spec.name]
                ),
            ]
        )
        map_concurrently(
            db.spark,
            lambda spec: _write_repaired_and_quarantined(
                db, spec, classified[spec.name]
            ),
            star,
        )

    tables = db.tables(classified)
    run_concurrently(
        db.spark,
        lambda: checks.profile_nulls(tables, star, strict=True),
        lambda: checks.find_key_violations(tables, star, strict=True),
        lambda: checks.count_orphan_keys(tables, fact_spec, strict=True),
    )
    outcomes = {
        spec.name: classified[spec.name].select(
            checks.format_key(spec, *spec.key).alias("key_value"), "outcome"
        )
        for spec in star
    }
    report_df = union_labelled("table_name", outcomes)
    return report_df.groupBy(*report_df.columns).agg(count("*").alias("row_count"))


def _classify_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add an ``outcome`` column from the not-null and primary key checks. Row IDs distinguish exact duplicates."""
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    is_incomplete = has_null(spec.required)
    grouped = indexed_df.filter(~is_incomplete).groupBy(*spec.key)
    key_stats_df = grouped.agg(F.min("_row").alias("_first"), count("*").alias("_rows"))
    joined_df = lookup_join(
        indexed_df, key_stats_df.filter(col("_rows") > 1), spec.key, "left"
    )
    outcome = (
        when(is_incomplete, "null_value")
        .when(col("_row") > col("_first"), "repeated_key")
        .otherwise("kept")
    )
    return joined_df.select(*df.columns, outcome.alias("outcome"))


def _flag_orphans(
    plays_df: DataFrame, star: Star, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    for column, table in star.songplays.foreign_keys.items():
        if table != star.time.name:
            dim_keys_df = _filter_retained_rows(dimensions[table]).select(
                column, lit(True).alias("_known")
            )
            outcome = when(
                (col("outcome") == "kept") & isnull("_known"), "orphan"
            ).otherwise(col("outcome"))
            plays_df = (
                lookup_join(plays_df, dim_keys_df, [column], "left")
                .withColumn("outcome", outcome)
                .drop("_known")
            )
    return plays_df


def _build_missing_time_rows(plays_df: DataFrame, time_df: DataFrame) -> DataFrame:
    missing_df = (
        _filter_retained_rows(plays_df)
        .select("start_time")
        .subtract(time_df.select("start_time"))
    )
    return missing_df.withColumns(
        {**calendar_parts(col("start_time")), "outcome": lit("added")}
    )


def _write_repaired_and_quarantined(
    db: Database, spec: TableSpec, classified_df: DataFrame
) -> None:
    quarantine_spec = TableSpec(f"{spec.name}_quarantine", dict(classified_df.dtypes))
    existing_dfs = db.tables([quarantine_spec.name]).values()
    if not existing_dfs or not classified_df.filter(col("outcome") != "kept").isEmpty():
        db.replace(
            quarantine_spec,
            union_all(
                [
                    *existing_dfs,
                    classified_df.filter(~col("outcome").isin(*_RETAINED_OUTCOMES)),
                ]
            ),
        )
        db.rewrite(spec, _filter_retained_rows(classified_df))


def _filter_retained_rows(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(col("outcome").isin(*_RETAINED_OUTCOMES))
