"""Tests comparing approximate aggregates with exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from playmart.analytics import estimates
from playmart.queries import estimates as queries
from playmart.queries import sql_parts as sql
from tests.helpers import collect_rows, sql_rows


def test_reach_is_within_five_percent(spark, data_dir):
    plays = sql_rows(
        data_dir,
        f"SELECT epoch_ms(ts)::DATE, user_id FROM {sql.PLAYS} WHERE ts + user_id IS NOT NULL",
    )
    result = collect_rows(queries.approx_listener_reach(spark, data_dir))
    assert {row[0]: row[1] for row in result} == Counter(day for day, _ in plays)
    for day, _, *reach_estimates in result:
        for window_days, estimate in zip((1, 7, 28), reach_estimates):
            exact_count = len(
                {
                    user_id
                    for play_date, user_id in plays
                    if day - timedelta(window_days) < play_date <= day
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_daily_sketches_estimate_high_cardinality_over_date_ranges(spark):
    plays_df = spark.range(900_000).selectExpr(
        "'NextSong' AS page", "id % 400000 AS user_id", "id * 288 AS ts"
    )
    sketches_df = estimates.daily_listener_sketches(plays_df)
    for end_day, exact_count in ((1, 300_000), (3, 400_000)):
        estimate_df = estimates.estimate_distinct_listeners(
            sketches_df, date(1970, 1, 1), date(1970, 1, end_day)
        )
        assert estimate_df.first().listeners == pytest.approx(exact_count, rel=0.03)


def assert_frequent_songs_within_bounds(result, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row[:2]: row[2] for row in result}
    assert len(estimated_counts) == len(result)
    assert all(
        key in estimated_counts
        for key, play_count in exact_counts.items()
        if play_count >= 0.002 * total
    )
    assert all(
        exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])
        for key, estimate in estimated_counts.items()
    )


def test_frequent_songs(spark, data_dir):
    exact_counts = Counter(
        sql_rows(
            data_dir,
            f"SELECT artist, song FROM {sql.PLAYS} WHERE artist || song IS NOT NULL",
        )
    )
    assert_frequent_songs_within_bounds(
        collect_rows(queries.approx_frequent_songs(spark, data_dir)), exact_counts
    )


def test_frequent_songs_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1002 = 1 THEN 'just out' WHEN id % 3 = 0 THEN 'hit' END"
    plays_df = spark.range(0, 400_000, numPartitions=16).select(
        lit("NextSong").alias("page"),
        lit("A").alias("artist"),
        expr(f"coalesce({song_expr}, string(id)) AS song"),
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(plays_df.groupBy("artist", "song").count())
    }
    assert_frequent_songs_within_bounds(
        collect_rows(estimates.frequent_songs(plays_df)), exact_counts
    )


def test_trip_percentiles_are_observed_durations_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for usertype, duration in sql_rows(
        data_dir, f"SELECT usertype, tripduration FROM {sql.TRIPS} ORDER BY 2"
    ):
        if duration is not None:
            durations[usertype].append(duration)
    result = collect_rows(queries.approx_trip_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        usertype: len(values) for usertype, values in durations.items()
    }
    for usertype, trip_count, *percentiles in result:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect.bisect_left(durations[usertype], value),
                bisect.bisect(durations[usertype], value),
            )
            assert any(
                abs(rank + 1 - quantile * trip_count) <= 0.005 * trip_count + 1
                for rank in ranks
            )
