"""Tests for the machine learning jobs, evaluated on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from playmart.learning import recommend
from playmart.learning.blocking import generate_candidate_pairs
from playmart.learning.churn import predict_churn
from playmart.learning.matcher import link_plays
from playmart.learning.recommend import top_unplayed_songs, recommend_songs
from playmart.learning.segments import listener_segments
from playmart.operators import partitions
from playmart.queries import estimates as queries
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset
from tests.helpers import (
    assert_same_rows,
    get_broadcast_row_counts,
    make_events_df,
    make_df,
    to_epoch_millis,
    collect_rows,
    sql_rows,
)

NEW_YEAR = to_epoch_millis("2019-01-01")


@pytest.fixture
def large(data_root):
    return str(data_root / "sf0.1")


def songs_by_user(data_dir, time_filter):
    played_songs = defaultdict(set)
    for row in sql_rows(
        data_dir, f"SELECT user_id, artist, song FROM {sql.PLAYS} WHERE {time_filter}"
    ):
        if None not in row:
            played_songs[row[0]].add(row[1:])
    return played_songs


def get_validated_recommendations(spark, data_dir):
    """Return recommendations by user, asserting each gets ten unplayed songs (or all that remain) ranked by score."""
    train_songs = songs_by_user(data_dir, f"ts < {NEW_YEAR}")
    ranked_songs = defaultdict(list)
    for user, rank, artist, song, score in sorted(
        collect_rows(queries.recommend_songs(spark, data_dir))
    ):
        ranked_songs[user].append(((artist, song), score))
        assert (
            rank == len(ranked_songs[user])
            and math.isfinite(score)
            and score <= ranked_songs[user][max(rank - 2, 0)][1]
        )
    recommendations = {
        user: {song for song, _ in ranked_songs[user]} for user in train_songs
    }
    all_songs = set().union(*train_songs.values())
    assert ranked_songs.keys() == train_songs.keys()
    for user, played in train_songs.items():
        assert recommendations[user] <= all_songs and not recommendations[user] & played
        assert (
            len(recommendations[user])
            == len(ranked_songs[user])
            == min(10, len(all_songs) - len(played))
        )
    return recommendations


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_recommendations_are_complete_on_edge_case_input(spark, request, dataset):
    get_validated_recommendations(spark, request.getfixturevalue(dataset))


def test_recommendations_outperform_popularity_baseline_on_held_out_plays(spark, large):
    train_songs = songs_by_user(large, f"ts < {NEW_YEAR}")
    held_out_songs = songs_by_user(large, f"ts >= {NEW_YEAR}")
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    songs_by_popularity = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: [s for s in songs_by_popularity[: len(played) + 10] if s not in played][
            :10
        ]
        for user, played in train_songs.items()
    }

    def count_hits(recommendations):
        return sum(
            len(held_out_songs[user].intersection(songs))
            for user, songs in recommendations.items()
        )

    assert count_hits(get_validated_recommendations(spark, large)) > 1.5 * count_hits(
        baseline
    )


def test_recommends_all_unplayed_songs_when_fewer_than_ten_remain(spark):
    plays = [(1, song_no) for song_no in range(150)] + [
        (2, song_no) for song_no in range(148)
    ]
    events_df = make_events_df(
        spark,
        [
            {"user_id": user, "artist": "A", "song": str(song), "ts": 0}
            for user, song in plays
        ],
    )
    assert sorted(
        collect_rows(recommend_songs(events_df, date(2019, 1, 1)), "user_id", "song")
    ) == [(2, "148"), (2, "149")]


def test_top_unplayed_songs_match_brute_force_scoring(spark):
    rng = random.Random(3)
    clusters = {user: user % 3 for user in range(30)}
    played = {
        user: set(rng.sample(range(100 * cluster, 100 * cluster + 300), 150))
        for user, cluster in clusters.items()
    }
    listener_counts = Counter(song for songs in played.values() for song in songs)
    song_numbers = {
        song: song_no
        for song_no, (song, _) in enumerate(listener_counts.most_common(), start=1)
    }
    top_songs_df = top_unplayed_songs(
        make_df(
            spark,
            "user_id int, song_no bigint",
            [(user, song_numbers[song]) for user in played for song in played[user]],
        ),
        make_df(spark, "user_id int, cluster int", clusters.items()),
        make_df(
            spark,
            "song_no bigint, listeners bigint",
            [(song_numbers[song], total) for song, total in listener_counts.items()],
        ),
        count=10,
    )
    expected = []
    for user, cluster in clusters.items():
        cluster_listener_counts = Counter(
            song
            for other_user in played
            if clusters[other_user] == cluster
            for song in played[other_user]
        )
        scores = {
            song: (listener_counts[song] * 10 / 30 + cluster_listener_counts[song]) / 20
            for song in listener_counts.keys() - played[user]
        }
        expected += [
            (user, rank, score)
            for rank, score in enumerate(sorted(scores.values())[:-11:-1], start=1)
        ]
    assert_same_rows(collect_rows(top_songs_df, "user_id", "place", "score"), expected)


def test_candidate_songs_have_bounded_partitions_and_are_not_broadcast(
    spark, monkeypatch
):
    original_chart_reach = recommend._chart_reach
    partition_sizes = []

    def spy_chart_reach(*args):
        candidates_df = original_chart_reach(*args)
        partition_sizes.extend(
            Counter(collect_rows(candidates_df.select(spark_partition_id()))).values()
        )
        return candidates_df

    monkeypatch.setattr(recommend, "_chart_reach", spy_chart_reach)
    monkeypatch.setattr(partitions, "_ROWS_PER_TASK", 1000)
    played_df = spark.range(10_000).selectExpr(
        "id div 10 AS user_id", "id % 500 + 1 AS song_no"
    )
    clusters_df = spark.range(1000).selectExpr("id AS user_id", "id % 3 AS cluster")
    top_songs_df = top_unplayed_songs(
        played_df,
        clusters_df,
        spark.range(1, 501).selectExpr("id AS song_no", "20L AS listeners"),
        count=10,
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000
    assert (
        max(get_broadcast_row_counts(top_songs_df)) == 3
        and top_songs_df.count() == 10_000
    )


def test_future_events_do_not_leak_into_recommendations_or_churn_probabilities(
    spark, generated
):
    events_df = Dataset(spark, generated).events
    before_cutoff_df = events_df.filter(f"ts < {NEW_YEAR}").repartition(3)
    for fit_predict in (
        lambda df: recommend_songs(df, date(2019, 1, 1)),
        lambda df: predict_churn(df, date(2018, 12, 1)).drop("churned"),
    ):
        assert_same_rows(
            collect_rows(fit_predict(events_df)),
            collect_rows(fit_predict(before_cutoff_df)),
        )


def test_churn_predictions_cover_users_active_in_december(spark, data_dir):
    expected_sql = """
        SELECT user_id, NOT bool_or(month = '2019-01')
        FROM (SELECT user_id, strftime(epoch_ms(ts), '%Y-%m') AS month FROM app_events WHERE user_id IS NOT NULL)
        GROUP BY user_id HAVING bool_or(month = '2018-12')
    """
    result = collect_rows(queries.predict_churn(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(sql_rows(data_dir, expected_sql))
    assert all(0 <= probability <= 1 for _, _, probability in result)


def test_churn_roc_auc_exceeds_threshold(spark, large):
    _, churned, probabilities = map(
        np.array, zip(*collect_rows(queries.predict_churn(spark, large)))
    )
    pairwise_signs = np.sign(
        np.subtract.outer(probabilities[churned], probabilities[~churned])
    )
    assert (pairwise_signs.mean() + 1) / 2 > 0.65


def test_segments_assign_profiles_to_nearest_of_five_centroids(spark, data_dir):
    shares_sql = ", ".join(
        f"avg((hour(epoch_ms(ts)) // 6 = {daypart})::INT)" for daypart in range(4)
    )
    expected_sql = f"SELECT user_id, {shares_sql} FROM {sql.PLAYS} WHERE user_id + ts IS NOT NULL GROUP BY user_id"
    result = collect_rows(queries.listener_segments(spark, data_dir))
    assert_same_rows([row[:5] for row in result], sql_rows(data_dir, expected_sql))
    if result:
        profiles = np.array([row[1:5] for row in result])
        segments = np.array([row[5] for row in result])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [profiles[segments == segment].mean(axis=0) for segment in range(5)]
        )
        assert (
            np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
            == segments
        ).mean() >= 0.99


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_up_to_five_distinct_profiles_get_separate_segments_despite_skew(
    spark, profiles
):
    hours_by_user = [[0], [6], [12], [18], [0, 6]][:profiles] + [[0]] * 500
    plays = [
        {"user_id": user, "ts": hour * 3_600_000}
        for user, hours in enumerate(hours_by_user)
        for hour in hours
    ]
    result = {
        row[1:] for row in collect_rows(listener_segments(make_events_df(spark, plays)))
    }
    assert sorted(row[-1] for row in result) == list(range(profiles))


def generate_title(rng, num_words):
    words = (
        "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(num_words)
    )
    return " ".join(words).title()


def perturb_title(rng, title):
    index = rng.randrange(len(title))
    variants = [
        title.upper(),
        f"{title} (Album Version)",
        f"{title} - Live",
        title[:index] + title[index + 1 :],
    ]
    return rng.choice(
        [*variants, " ".join(reversed(title.split())), f" {title.replace('e', 'é')}"]
    )


def test_matcher_links_held_out_songs_and_rejects_non_matches(spark):
    """All names and perturbations are synthetic. Held-out plays have no exact match on name or length."""
    rng = random.Random(11)
    artists = [generate_title(rng, 2) for _ in range(60)]
    common_words = generate_title(rng, 12).split()
    titles = [
        f"{rng.choice(common_words)} {generate_title(rng, rng.randint(1, 2))}"
        for _ in range(900)
    ]
    songs = [
        (f"S{n}", rng.choice(artists), title, rng.uniform(120, 400))
        for n, title in enumerate(titles)
    ]
    catalog, ground_truth, plays = songs[:750], {}, []
    for song_id, artist, title, duration in catalog[:500]:
        plays += [
            (artist, title, duration + rng.uniform(-2, 2)),
            (artist, perturb_title(rng, title), duration),
        ]
    for song_id, artist, title, duration in catalog[500:]:
        artist_credit = rng.choice([artist, f"{artist} feat. {generate_title(rng, 1)}"])
        ground_truth[
            artist_credit, perturb_title(rng, title), duration + rng.uniform(-2, 2)
        ] = song_id
    perturbed_artist_and_title = {
        (
            rng.choice([f"The {artist}", f"{artist} & Ana"]),
            title[:-2] + title[-1],
            duration + 0.1,
        ): song_id
        for song_id, artist, title, duration in catalog[500:]
    }
    non_matches = [song[1:] for song in songs[750:]] + [
        (generate_title(rng, 2), *song[2:]) for song in catalog[:100]
    ]
    edge_cases = [
        (None, "x", 1.0),
        ("", " ", None),
        ("x", "%", float("nan")),
        ("x", "y" * 2000, 1e300),
    ]

    plays += [*ground_truth, *perturbed_artist_and_title, *non_matches, *edge_cases]
    events_df = make_events_df(
        spark, [dict(zip(("artist", "song", "length"), play)) for play in plays]
    )
    records_df = make_df(
        spark,
        "song_id string, artist_name string, title string, duration double",
        catalog,
    )
    predictions = {
        row[:3]: row[3]
        for row in collect_rows(
            link_plays(events_df, records_df), "artist", "song", "length", "song_id"
        )
    }
    assert (
        np.mean(
            [predictions[play] == song_id for play, song_id in ground_truth.items()]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                predictions[play] == song_id
                for play, song_id in perturbed_artist_and_title.items()
            ]
        )
        > 0.9
    )
    assert np.mean([predictions[play] is None for play in non_matches]) > 0.97


def test_blocking_prunes_candidates_for_numbered_tracks_by_same_artist(spark):
    name_exprs = (
        "'night owls' AS lead",
        "'track' AS main",
        "concat('track ', id) AS words",
    )
    tracks_df = spark.range(5000).selectExpr(
        "id AS form_no", "id AS entry_no", *name_exprs, "int(200 + id % 3) AS seconds"
    )
    pairs_df = generate_candidate_pairs(
        tracks_df.drop("entry_no"), tracks_df.drop("form_no")
    )
    assert sorted(collect_rows(pairs_df)) == [
        (track_no, track_no) for track_no in range(5000)
    ]


@pytest.mark.parametrize("crowd", [10, 1000])
def test_matcher_links_perturbed_plays_regardless_of_artist_duration_block_size(
    spark, crowd
):
    """All names and perturbations are synthetic."""
    rng = random.Random(12)
    songs = [
        (f"S{n}", generate_title(rng, 2), generate_title(rng, 2), rng.uniform(120, 400))
        for n in range(100)
    ]
    songs += [
        (f"C{n}", "Night Owls", generate_title(rng, 2), 200 + n / 2500)
        for n in range(crowd)
    ]
    plays = [
        (artist, title, duration + 1) for _, artist, title, duration in songs[:110]
    ]
    ground_truth = {}
    for song_id, artist, title, duration in songs[100:110]:
        for perturbed_title in (title.replace(" ", ""), title.replace(" ", "x")):
            ground_truth[artist, perturbed_title, duration] = ground_truth[
                artist, perturbed_title, duration + 1
            ] = song_id

    events_df = make_events_df(
        spark,
        [
            dict(zip(("artist", "song", "length"), play))
            for play in [*plays, *ground_truth]
        ],
    )
    records_df = make_df(
        spark,
        "song_id string, artist_name string, title string, duration double",
        songs,
    )
    predictions = {
        row[:3]: row[3]
        for row in collect_rows(
            link_plays(events_df, records_df), "artist", "song", "length", "song_id"
        )
    }
    assert {play: predictions[play] for play in ground_truth} == ground_truth


def test_blocking_pairs_perturbed_play_with_every_song_in_large_block(spark):
    """The synthetic plays have a corrupted title, a corrupted artist and a null length, respectively."""
    name_exprs = (
        "'night owls' AS lead",
        "'track' AS main",
        "concat('track ', id) AS words",
    )
    tracks_df = spark.range(100).selectExpr(
        "id AS entry_no", *name_exprs, "200 AS seconds"
    )
    plays = [
        (0, "night owls", "track777", 200),
        (1, "nightowls", "track", 201),
        (2, "night owls", "track", None),
    ]
    plays_df = make_df(
        spark, "form_no bigint, lead string, main string, seconds int", plays
    )
    pairs_df = generate_candidate_pairs(
        plays_df.selectExpr("*", "main AS words"), tracks_df
    )
    assert sorted(collect_rows(pairs_df)) == [
        (play, track) for play in range(3) for track in range(100)
    ]


def test_matcher_does_not_broadcast_plays_songs_or_tokens(spark, broadcasts):
    """All names are synthetic."""
    rng = random.Random(13)
    songs = [
        (f"S{n}", generate_title(rng, 2), generate_title(rng, 2), rng.uniform(120, 400))
        for n in range(50)
    ]
    plays = [
        {"artist": artist, "song": title, "length": duration + 1}
        for _, artist, title, duration in songs
    ]
    records_df = make_df(
        spark,
        "song_id string, artist_name string, title string, duration double",
        songs,
    )
    linked_df = link_plays(make_events_df(spark, plays), records_df)
    assert sorted(collect_rows(linked_df, "song_id", "artist", "song")) == sorted(
        song[:3] for song in songs
    )
    assert sum(broadcasts + get_broadcast_row_counts(linked_df)) == 0


def test_matcher_reports_every_play_without_exact_match(spark, data_dir):
    expected_sql = f"""
        SELECT artist, song, length, count(*) FROM {sql.PLAYS}
        ANTI JOIN song_records ON artist_name = artist AND title = song AND duration = length AND song_id IS NOT NULL
        WHERE artist || song IS NOT NULL GROUP BY ALL
    """
    result = collect_rows(queries.learned_play_matcher(spark, data_dir))
    assert Counter(row[:4] for row in result) == Counter(
        sql_rows(data_dir, expected_sql)
    )
    assert all(
        (song_id is not None) == ((probability or 0) >= 0.5)
        for *_, song_id, probability in result
    )
