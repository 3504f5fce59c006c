"""Compare each query with its reference SQL on generated, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.errors import DataQualityError
from playmart.queries import (
    analytics,
    changes,
    loads,
    lookups,
    matching,
    quality,
    staging,
    star,
    streams,
)
from tests.helpers import assert_table_matches_sql

FULL_REFERENCE_SQL = {
    loads.warehouse_load: loads.WAREHOUSE_SIZES_SQL,
    loads.lake_load: loads.LAKE_FACT_SQL,
    loads.scheduled_star_load: loads.SCHEDULED_NULL_COUNTS_SQL,
    loads.backfill_event_day: loads.BACKFILLED_EVENTS_SQL,
    loads.trip_facts_job: loads.TRIP_FACTS_SQL,
    lookups.event_extract_csv: lookups.EVENT_EXTRACT_SQL,
    lookups.query_tables_load: lookups.LOOKUP_ROWS_SQL,
    lookups.song_at_position: lookups.SONG_AT_POSITION_SQL,
    lookups.session_playlist: lookups.SESSION_PLAYLIST_SQL,
    lookups.song_listeners: lookups.SONG_LISTENERS_SQL,
    staging.stage_songs_json: staging.STAGED_SONGS_SQL,
    staging.stage_events_json: staging.STAGED_EVENTS_SQL,
    staging.stage_prefix_append: staging.APPENDED_SIZES_SQL,
    staging.drop_incomplete_events: staging.COMPLETE_EVENTS_SQL,
    staging.load_errors: staging.LOAD_ERRORS_SQL,
    staging.csv_load_audit: staging.CSV_AUDIT_SQL,
    staging.manifest_sample_load: staging.SAMPLE_FILES_SQL,
    staging.json_schema_report: staging.JSON_SCHEMA_SQL,
    staging.coerce_declared_types: staging.NARROW_SONGS_SQL,
    staging.conform_plays: staging.CONFORMED_PLAYS_SQL,
    star.dim_songs: star.SONGS_SQL,
    star.dim_artists: star.ARTISTS_SQL,
    star.dim_played_artists: star.PLAYED_ARTISTS_SQL,
    star.dim_users: star.USERS_SQL,
    star.dim_visiting_users: star.VISITING_USERS_SQL,
    star.dim_user_levels: star.USER_LEVELS_SQL,
    star.dim_all_users: star.ALL_USERS_SQL,
    star.dim_time: star.TIME_SQL,
    star.dim_event_time: star.EVENT_TIME_SQL,
    star.dim_time_from_fact: star.FACT_TIME_SQL,
    star.fact_songplays: star.FACT_SQL,
    star.star_join: star.WIDE_PLAYS_SQL,
    changes.insert_new_songs: changes.SONGS_AFTER_INSERT_SQL,
    changes.upsert_user_levels: changes.USERS_AFTER_UPSERT_SQL,
    changes.replace_artist_rows: changes.ARTISTS_AFTER_UPSERT_SQL,
    changes.replace_dimensions: changes.REPLACED_DIMENSION_SIZES_SQL,
    changes.load_fact_modes: changes.FACT_SIZES_BY_MODE_SQL,
    changes.remove_duplicates: changes.DEDUPLICATED_ARTISTS_SQL,
    changes.duplicates_removed: changes.REMOVED_DUPLICATE_COUNTS_SQL,
    changes.redelivered_songs: changes.REDELIVERED_SONGS_SQL,
    changes.delete_redelivered_songs: changes.SONGS_AFTER_DELETE_SQL,
    changes.repair_doubled_plays: changes.REPAIRED_FACT_SQL,
    changes.clustered_star_join: star.WIDE_PLAYS_SQL,
    changes.enforce_star_keys: changes.KEY_OUTCOMES_SQL,
    changes.clone_empty_tables: changes.CLONE_SIZES_SQL,
    changes.reset_star_tables: changes.SIZES_AROUND_RESET_SQL,
    matching.match_with_duration: matching.DURATION_MATCHES_SQL,
    matching.match_title_pattern: matching.TITLE_PATTERN_MATCHES_SQL,
    matching.match_title: matching.TITLE_MATCHES_SQL,
    matching.enrich_events: matching.ENRICHED_EVENTS_SQL,
    matching.songs_with_plays: matching.SONGS_WITH_PLAYS_SQL,
    matching.song_catalog: matching.SONG_CATALOG_SQL,
    matching.find_song: matching.FOUND_SONGS_SQL,
    matching.match_rule_comparison: matching.RULE_COMPARISON_SQL,
    matching.match_funnel: matching.MATCH_FUNNEL_SQL,
    matching.unmatched_plays: matching.UNMATCHED_PLAYS_SQL,
    matching.recover_unmatched_plays: matching.RECOVERED_PLAYS_SQL,
    quality.table_counts: quality.TABLE_COUNTS_SQL,
    quality.null_profile: quality.NULL_PROFILE_SQL,
    quality.key_violations: quality.KEY_VIOLATIONS_SQL,
    quality.orphan_keys: quality.ORPHAN_KEYS_SQL,
    quality.custom_sql_checks: quality.CHECK_OUTCOMES_SQL,
    quality.star_faults: quality.STAR_VIOLATIONS_SQL,
    quality.late_arrivals: quality.LATE_ARRIVALS_SQL,
    quality.duplicate_titles: quality.DUPLICATE_TITLES_SQL,
    quality.missing_locations: quality.MISSING_LOCATIONS_SQL,
    quality.artist_identity_groups: quality.ARTIST_GROUPS_SQL,
    quality.quality_dashboard: quality.DASHBOARD_SQL,
    analytics.top_songs: analytics.TOP_SONGS_SQL,
    analytics.top_songs_from_log: analytics.TOP_SONGS_FROM_LOG_SQL,
    analytics.weekly_song_chart: analytics.WEEKLY_CHART_SQL,
    analytics.plays_by_time: analytics.PLAYS_BY_TIME_SQL,
    analytics.plays_by_audience: analytics.PLAYS_BY_AUDIENCE_SQL,
    analytics.plays_by_artist_location: analytics.PLAYS_BY_ARTIST_LOCATION_SQL,
    analytics.plays_by_release_year: analytics.PLAYS_BY_RELEASE_YEAR_SQL,
    analytics.retention_cohorts: analytics.RETENTION_SQL,
    analytics.session_summaries: analytics.SESSION_SUMMARIES_SQL,
    analytics.user_level_history: analytics.LEVEL_HISTORY_SQL,
    analytics.next_song_transitions: analytics.TRANSITIONS_SQL,
    analytics.song_flow_rank: analytics.FLOW_RANK_SQL,
    streams.stream_stage_events: streams.FILE_AUDIT_SQL,
    streams.stream_user_levels: streams.CURRENT_LEVELS_SQL,
    streams.stream_dedupe_plays: streams.UNIQUE_PLAYS_SQL,
    streams.stream_hourly_plays: streams.HOURLY_PLAYS_SQL,
    streams.stream_listening_spells: streams.LISTENING_SESSIONS_SQL,
    streams.stream_title_listeners: streams.TITLE_LISTENERS_SQL,
    streams.stream_song_totals: streams.SONG_TOTALS_SQL,
}

REFERENCE_SQL_WITHOUT_IDS = {
    loads.upsert_star_load: loads.MERGED_FACT_WITHOUT_IDS_SQL,
    streams.incremental_star_load: streams.STREAMED_FACT_WITHOUT_IDS_SQL,
    star.fact_surrogate_ids: star.LITERAL_PLAYS_WITHOUT_IDS_SQL,
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a result lookup by query and dataset. Selected queries run concurrently, as small inputs are latency-bound."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [
        (params["query"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        run: pool.submit(lambda query, data_dir: query(spark, data_dir).toArrow(), *run)
        for run in runs
    }
    yield lambda query, data_dir: futures[query, data_dir].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", FULL_REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, data_dir, empty, query):
    if (query, data_dir) == (loads.trip_facts_job, empty):
        with pytest.raises(DataQualityError, match="has no rows"):
            result_of(query, data_dir)
    else:
        assert_table_matches_sql(
            result_of(query, data_dir), data_dir, FULL_REFERENCE_SQL[query]
        )


@pytest.mark.parametrize("query", REFERENCE_SQL_WITHOUT_IDS)
def test_query_matches_reference_sql_and_has_unique_surrogate_keys(
    result_of, data_dir, query
):
    result = result_of(query, data_dir)
    surrogate_keys = [
        column for column in ("songplay_id", "play_id") if column in result.column_names
    ]
    assert_table_matches_sql(
        result.drop_columns(surrogate_keys), data_dir, REFERENCE_SQL_WITHOUT_IDS[query]
    )
    for column in surrogate_keys:
        assert len(result[column].drop_null().unique()) == len(result)
