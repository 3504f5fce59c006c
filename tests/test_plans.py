"""Test query plans and results for inputs too large to broadcast or fit in a single partition."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from playmart.analytics.sessions import session_summaries, song_transition_counts
from playmart.analytics.subscriptions import user_level_history
from playmart.functions.times import MINUTE_MILLIS
from playmart.operators.duplicates import distinct_in_groups
from playmart.queries import analytics, matching, star
from playmart.queries.dataset import APP_EVENTS, Dataset
from playmart.star.events import SESSION_HOURS
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    collect_multiset,
    make_events_df,
    get_final_plan,
    override_conf,
    get_shuffle_keys,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (star.fact_songplays, star.FACT_SQL),
        (star.dim_time_from_fact, star.FACT_TIME_SQL),
        (star.star_join, star.WIDE_PLAYS_SQL),
        (matching.match_with_duration, matching.DURATION_MATCHES_SQL),
        (matching.match_funnel, matching.MATCH_FUNNEL_SQL),
        (matching.recover_unmatched_plays, matching.RECOVERED_PLAYS_SQL),
        (analytics.weekly_song_chart, analytics.WEEKLY_CHART_SQL),
        (analytics.next_song_transitions, analytics.TRANSITIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql_without_broadcast_cross_join_or_single_partition(
    spark, awkward, query, statement
):
    with override_conf(spark, LARGE_DATA_CONF):
        result = query(spark, awkward)
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python", get_final_plan(result)
        )
        assert_matches_sql(result, awkward, statement)


@pytest.mark.parametrize("rows_per_slice", [1, 7])
def test_level_history_is_independent_of_slice_boundaries(
    spark, awkward, rows_per_slice
):
    with override_conf(spark, LARGE_DATA_CONF):
        history = user_level_history(Dataset(spark, awkward).events, rows_per_slice)
    assert_matches_sql(history, awkward, analytics.LEVEL_HISTORY_SQL)


def test_dim_time_pushes_down_page_filter_and_prunes_columns(spark, generated):
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(star.dim_time(spark, generated))
    assert (
        "EqualTo(page,NextSong)" in plan
        and "ReadSchema: struct<page:string,ts:bigint>" in plan
    )


def test_dim_users_uses_partial_aggregation_and_single_shuffle(spark, generated):
    plan = get_final_plan(star.dim_users(spark, generated))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


def test_session_summaries_do_not_shuffle_on_event_attributes(spark, awkward):
    shuffle_keys = get_shuffle_keys(analytics.session_summaries(spark, awkward))
    assert shuffle_keys and not shuffle_keys & {"song", "ts", "user_agent"}


def test_session_summaries_deduplicate_events_and_keep_rows_with_nulls(spark):
    play = {"session_id": 1, "user_id": 7, "item_in_session": 3, "ts": 0, "length": 2.0}
    variants = [
        {"song": ""},
        {"user_id": 8},
        {"user_id": None, "ts": None},
        {"ts": -(2**63), "item_in_session": -1},
    ]
    rows = [
        play,
        *(play | variant for variant in variants),
        {"session_id": 2},
        {"session_id": None},
    ]
    summaries = session_summaries(make_events_df(spark, rows * 2)).drop(
        "started", "ended"
    )
    assert collect_multiset(summaries) == {
        (1, 5, 5, 2, 10.0, 3): 1,
        (2, 1, 1, 0, 0.0, 0): 1,
    }


def test_skewed_session_is_split_across_partitions(spark):
    events = make_events_df(
        spark,
        [
            {"session_id": 1, "user_id": 1, "ts": n * 5 * MINUTE_MILLIS}
            for n in range(2000)
        ],
    )
    result = distinct_in_groups(events, SESSION_HOURS, rows_per_task=250)
    assert "ts" not in get_shuffle_keys(result)
    assert max(collect_multiset(result, spark_partition_id()).values()) <= 500


def test_song_transition_counts_scan_events_once(spark, awkward):
    with override_conf(spark, LARGE_DATA_CONF):
        assert (
            get_final_plan(
                song_transition_counts(Dataset(spark, awkward).events)
            ).count("FileScan")
            == 1
        )


@pytest.mark.parametrize(
    ("query", "reads"),
    [
        (matching.match_funnel, 1),
        (matching.match_rule_comparison, 1),
        (star.dim_played_artists, 1),
        (matching.match_with_duration, 2),
        (matching.match_title_pattern, 2),
        # One more scan than matching alone, because sorting the plays samples their timestamps first.
        (star.fact_songplays, 3),
    ],
)
def test_event_scan_count_across_query_construction_and_execution(
    spark, awkward, monkeypatch, query, reads
):
    events = Dataset(spark, awkward).read(APP_EVENTS)
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(Dataset, "events", events.filter(count_row_udf()))
    query(spark, awkward).collect()
    assert rows_read.value == reads * events.count()
