"""Data quality checks and reports for the event log, song catalog and prior star schema."""

from pyspark.sql import DataFrame, SparkSession

from playmart.quality import arrivals, catalogue, checks, star_checks
from playmart.quality.dashboard import build_dashboard
from playmart.quality.sql_checks import STAR_CHECKS, run_sql_checks
from playmart.queries import sql_parts as sql
from playmart.queries.analytics import TOP_SONGS_SQL
from playmart.queries.dataset import (
    APP_EVENTS,
    PRIOR_STAR,
    SONG_RECORDS,
    TYPED_TABLES,
    Dataset,
)
from playmart.schemas import STAR
from playmart.storage.database import Database


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every staging and star schema table."""
    return checks.count_table_rows(Dataset(spark, data_dir).read_all(*TYPED_TABLES))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows FROM {spec.name}"
    for spec in TYPED_TABLES
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and null values in every required column of the star schema."""
    return checks.profile_nulls(
        Dataset(spark, data_dir).read_all(*PRIOR_STAR), PRIOR_STAR
    )


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count({column}) AS entries,
           count(*) FILTER ({column} IS NULL) AS null_count FROM {spec.name}
    """ for spec in PRIOR_STAR for column in spec.required)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the star schema."""
    return checks.find_key_violations(
        Dataset(spark, data_dir).read_all(*PRIOR_STAR), PRIOR_STAR
    )


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, if({key} IS NULL, 'null_key', 'repeated') AS problem,
           count(*) AS row_count, count(DISTINCT {table}) AS distinct_rows
    FROM {table} GROUP BY key_value, problem HAVING key_value IS NULL OR count(*) > 1
    """
    for table, key in {
        "prior_songplays": "songplay_id",
        "prior_users": "user_id",
        "prior_songs": "song_id",
        "prior_artists": "artist_id",
        "prior_time": "epoch_us(start_time)",
    }.items()
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned references for each of the fact table's four foreign keys."""
    return checks.count_orphan_keys(
        Dataset(spark, data_dir).read_all(*PRIOR_STAR), PRIOR_STAR.songplays
    )


ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{key}' AS foreign_key, count({key}) AS orphan_rows, count(DISTINCT {key}) AS orphan_values,
           count(*) FILTER ({key} IS NULL) AS null_rows
    FROM prior_songplays ANTI JOIN {table} USING ({key})
    """ for key, table in PRIOR_STAR.songplays.foreign_keys.items())


def custom_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard SQL checks on the star schema and return the results."""
    data = Dataset(spark, data_dir)
    return run_sql_checks(
        {spec.name: data.prior(spec.name) for spec in STAR}, STAR_CHECKS
    )


CHECK_OUTCOMES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (fails) AS rows_failed,
           count(*) FILTER (fails) = 0 AS passed
    FROM (SELECT {failure_condition} AS fails FROM {table} AS checked)
    """
    for name, table, failure_condition in (
        (
            "known_level",
            "prior_songplays",
            "coalesce(level, '') NOT IN ('free', 'paid')",
        ),
        (
            "artist_agrees",
            "prior_songplays",
            """artist_id IS NOT NULL AND (
                SELECT bool_and(song.artist_id IS DISTINCT FROM checked.artist_id)
                FROM prior_songs AS song WHERE song.song_id = checked.song_id)""",
        ),
        ("known_year", "prior_songs", "coalesce(year, 0) = 0"),
        (
            "paired_coordinates",
            "prior_artists",
            "(latitude IS NULL)::INT + (longitude IS NULL)::INT = 1",
        ),
        ("hour_agrees", "prior_time", "coalesce(hour <> hour(start_time), true)"),
    )
)


def star_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data quality violations in the star schema as a single report."""
    data = Dataset(spark, data_dir)
    return star_checks.find_star_violations(
        {spec.name: data.prior(spec.name) for spec in STAR}
    )


STAR_VIOLATIONS_SQL = f"""
WITH faults(kind, subject, rows) AS (
    SELECT 'empty_table', table_name, 0 FROM ({TABLE_COUNTS_SQL})
    WHERE NOT has_rows AND starts_with(table_name, 'prior_') UNION ALL
    SELECT 'null', table_name || '.' || column_name, null_count FROM ({NULL_PROFILE_SQL}) WHERE null_count > 0 UNION ALL
    SELECT 'broken_key', table_name, sum(row_count)::BIGINT FROM ({KEY_VIOLATIONS_SQL}) GROUP BY table_name UNION ALL
    SELECT 'orphan', foreign_key, orphan_rows FROM ({ORPHAN_KEYS_SQL}) WHERE orphan_rows > 0 UNION ALL
    SELECT 'failed_rule', check_name, rows_failed FROM ({CHECK_OUTCOMES_SQL}) WHERE NOT passed)
SELECT * REPLACE (replace(subject, 'prior_', '') AS subject) FROM faults
"""


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows from each star schema table."""
    return checks.preview_rows(Dataset(spark, data_dir).read_all(*PRIOR_STAR), rows=5)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of late-arriving events and the maximum delay for each event date."""
    return arrivals.summarize_late_arrivals(Dataset(spark, data_dir).events)


LATE_ARRIVALS_SQL = """
SELECT event_date, count(*) AS event_count, count(*) FILTER (log_date > event_date) AS late_count,
       max(log_date - event_date)::INT AS max_delay_days, count(DISTINCT log_date) AS log_days
FROM (SELECT epoch_ms(ts)::DATE AS event_date, log_date FROM app_events WHERE ts IS NOT NULL) GROUP BY event_date
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog titles per artist name, sorted by ascending count."""
    return catalogue.find_duplicate_titles(Dataset(spark, data_dir).records).orderBy(
        "title_count", "artist_name", "title"
    )


DUPLICATE_TITLES_SQL = f"""
SELECT artist_name, title, count(*) AS record_count, count(title) AS title_count FROM {sql.CLEAN_RECORDS}
GROUP BY artist_name, title HAVING count(*) > 1 ORDER BY title_count
"""


def missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog records and artists with no artist location."""
    data = Dataset(spark, data_dir)
    return catalogue.count_missing_locations(data.records, data.prior("artists"))


MISSING_LOCATIONS_SQL = f"""
SELECT (SELECT count(*) FROM prior_artists) AS stored_artist_rows,
       count(*) FILTER (NOT located) AS records_missing, count(DISTINCT artist_id) AS catalogue_artists,
       count(DISTINCT artist_id) - count(DISTINCT artist_id) FILTER (located) AS artists_missing
FROM (SELECT artist_id, {sql.is_not_blank("artist_location")} AS located FROM song_records)
"""


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs into connected components linked by shared names."""
    return catalogue.resolve_artist_identities(Dataset(spark, data_dir).records)


ARTIST_GROUPS_SQL = f"""
WITH RECURSIVE names AS (SELECT DISTINCT artist_id, {sql.normalize_text("artist_name")} AS name FROM song_records
                         WHERE artist_id IS NOT NULL AND {sql.is_not_blank("artist_name")}),
reach(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM song_records WHERE artist_id IS NOT NULL UNION
    SELECT reach.artist_id, far.artist_id
    FROM reach JOIN names AS near ON near.artist_id = other_id JOIN names AS far ON far.name = near.name)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
"""


def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data quality dashboard from the tables in ``data_dir``."""
    data = Dataset(spark, data_dir)
    db = Database.scratch(spark)
    for spec in TYPED_TABLES:
        db.attach(spec, data.path(spec.name))
    return build_dashboard(db, PRIOR_STAR, APP_EVENTS.name, SONG_RECORDS.name)


DASHBOARD_SQL = f"""
WITH records AS {sql.CLEAN_RECORDS}, plays AS {sql.filter_plays(sql.CLEAN_EVENTS)}
SELECT 'tables' AS panel, table_name AS label, row_count AS entries FROM ({TABLE_COUNTS_SQL}) UNION ALL
SELECT 'duplicates', 'titles', count(*) FROM ({DUPLICATE_TITLES_SQL}) UNION ALL
SELECT 'locations', 'artists', count(*) FROM prior_artists UNION ALL
SELECT 'locations', 'missing', count(*) FROM records WHERE artist_location IS NULL UNION ALL
SELECT 'matching', 'events', count(*) FROM app_events UNION ALL
SELECT 'matching', 'plays', count(*) FROM plays UNION ALL
SELECT 'matching', 'title_matches', count(*) FROM plays JOIN records ON {sql.matches_pattern("title", "song")} UNION ALL
SELECT 'top_songs', title, played FROM ({TOP_SONGS_SQL})
"""
