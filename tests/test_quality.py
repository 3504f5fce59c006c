import json
from collections import Counter
from datetime import datetime

import pytest

from playmart.errors import DataQualityError
from playmart.quality import checks
from playmart.quality.sql_checks import SqlCheck, query_tables, run_sql_checks
from playmart.quality.star_checks import check_star, find_star_violations
from playmart.queries import quality
from playmart.queries.dataset import PRIOR_STAR
from playmart.schemas import STAR
from tests.helpers import collect_multiset, make_df, collect_rows

NOON = datetime(2018, 11, 5, 12)

VALID_ROWS = {
    "songplays": [(1, NOON, 7, "free", "S1", "A1", 3, None, None)],
    "users": [(7, "Ana", "Berg", "F", "free")],
    "songs": [("S1", "Rain", "A1", 1999, 200.5)],
    "artists": [("A1", "The Owls", None, None, None)],
    "time": [(NOON, 12, 5, 45, 11, 2018, 0)],
}

STRICT_CHECKS = {
    "empty tables": lambda tables: checks.count_table_rows(tables, strict=True),
    "nulls in required": lambda tables: checks.profile_nulls(tables, STAR, strict=True),
    "broken primary keys": lambda tables: checks.find_key_violations(
        tables, STAR, strict=True
    ),
    "orphaned foreign keys": lambda tables: checks.count_orphan_keys(
        tables, STAR.songplays, strict=True
    ),
    "failed checks": lambda tables: run_sql_checks(tables, strict=True),
}


def make_star_tables(spark, **overrides):
    return {
        spec.name: make_df(spark, spec.columns, (VALID_ROWS | overrides)[spec.name])
        for spec in STAR
    }


@pytest.fixture
def faulty(spark):
    return make_star_tables(
        spark, users=[], songs=[*VALID_ROWS["songs"], ("S1", None, "A1", 0, 1.0)]
    )


@pytest.mark.parametrize("complaint", STRICT_CHECKS)
def test_strict_checks_accept_valid_tables_and_reject_invalid_tables(
    spark, faulty, complaint
):
    STRICT_CHECKS[complaint](make_star_tables(spark))
    with pytest.raises(DataQualityError, match=complaint):
        STRICT_CHECKS[complaint](faulty)


def test_missing_table_raises_data_quality_error(spark, db):
    with pytest.raises(DataQualityError, match="missing tables: .'staging_songs'."):
        checks.count_table_rows(
            make_star_tables(spark), expected=["songs", "staging_songs"], strict=True
        )
    with pytest.raises(DataQualityError, match="missing tables"):
        check_star(db)


def test_find_star_violations_reports_all_violations(faulty):
    assert collect_multiset(find_star_violations(faulty)) == Counter(
        [
            ("empty_table", "users", 0),
            ("null", "songs.title", 1),
            ("broken_key", "songs", 2),
            ("orphan", "user_id", 1),
            ("failed_rule", "known_year", 1),
        ]
    )


def test_custom_sql_check_supports_braces_comments_and_ctes(spark):
    sql = "WITH short AS (SELECT * FROM songs WHERE title RLIKE '^.{1,4}$') SELECT * FROM short -- too short"
    report = run_sql_checks(
        make_star_tables(spark), {"long_title": SqlCheck("songs", sql)}
    )
    assert collect_rows(report) == [("long_title", 1, 1, False)]


def test_query_tables_binds_parameters_and_does_not_leak_temp_views(spark):
    sql = "SELECT title FROM songs JOIN artists USING (artist_id) WHERE name <> :name;"
    assert collect_rows(query_tables(make_star_tables(spark), sql, name="it's")) == [
        ("Rain",)
    ]
    assert not spark.catalog.tableExists("songs")


def test_preview_returns_five_rows_per_table_with_all_columns(spark, generated):
    preview = collect_rows(quality.preview_tables(spark, generated))
    assert sorted(row[:2] for row in preview) == sorted(
        (spec.name, n) for spec in PRIOR_STAR for n in range(1, 6)
    )
    columns = {spec.name: list(spec.columns) for spec in PRIOR_STAR}
    assert all(
        list(json.loads(row_json)) == columns[table] for table, _, row_json in preview
    )


def test_preview_returns_all_rows_of_small_tables(faulty):
    row_counts = collect_multiset(checks.preview_rows(faulty), "table_name")
    assert row_counts == {
        ("songplays",): 1,
        ("songs",): 2,
        ("artists",): 1,
        ("time",): 1,
    }


def test_duplicate_titles_are_sorted_by_count_ascending(spark, awkward):
    counts = collect_rows(quality.duplicate_titles(spark, awkward), "title_count")
    assert counts == sorted(counts) and counts[0] == (0,)
