from collections import Counter

import pytest

from playmart.star import dimensions, fact, matching
from tests.helpers import (
    collect_multiset,
    make_events_df,
    to_epoch_millis,
    make_records_df,
    collect_rows,
)

RECORD = {
    "song_id": "S1",
    "artist_id": "A1",
    "title": "Rain",
    "artist_name": "The Owls",
    "duration": 200.5,
}
PLAY = {
    "song": "Rain",
    "artist": "The Owls",
    "length": 200.5,
    "ts": to_epoch_millis("2018-11-04"),
    "user_id": 7,
}
USER = {
    "user_id": 7,
    "first_name": "Ana",
    "last_name": "Berg",
    "gender": "F",
    "level": "free",
}


@pytest.mark.parametrize(
    ("records", "play", "by_duration", "by_name", "exactly", "by_title"),
    [
        pytest.param(
            [{}, {"song_id": "S2", "duration": 201.5}],
            {},
            1,
            2,
            2,
            2,
            id="two versions of a title",
        ),
        pytest.param([{}, {}], {}, 1, 2, 2, 2, id="repeated record"),
        pytest.param([{}], {"artist": "Cover Band"}, 0, 0, 0, 1, id="other artist"),
        pytest.param(
            [{"title": "100%"}],
            {"song": "100 Proof"},
            0,
            1,
            0,
            0,
            id="wildcard in the catalogue",
        ),
        pytest.param(
            [{"title": "100 Proof"}],
            {"song": "100%"},
            1,
            0,
            0,
            1,
            id="wildcard in the log",
        ),
        pytest.param(
            [{"artist_name": "AC\\DC"}],
            {"artist": "AC\\DC"},
            0,
            0,
            1,
            1,
            id="backslash",
        ),
        pytest.param([{"title": None}], {"song": None}, 0, 0, 0, 0, id="nulls"),
    ],
)
def test_row_count_per_match_rule(
    spark, records, play, by_duration, by_name, exactly, by_title
):
    plays = make_events_df(spark, [PLAY | play])
    catalog = make_records_df(spark, [RECORD | record for record in records])
    assert matching.match_with_duration(plays, catalog).count() == by_duration
    assert matching.match_title_artist(plays, catalog).count() == by_name
    assert matching.match_title_artist(plays, catalog, "exact").count() == exactly
    assert matching.match_title_pattern(plays, catalog).count() == by_title


def test_rejects_unknown_match_mode(spark):
    with pytest.raises(ValueError, match="match mode"):
        matching.match_title_artist(
            make_events_df(spark, []), make_records_df(spark, []), "fuzzy"
        )


def test_user_dimensions_differ_in_filtering_and_deduplication(spark):
    events = make_events_df(
        spark,
        [
            USER | {"ts": 1},
            USER | {"ts": 2, "last_name": "Dahl", "level": "paid"},
            USER | {"user_id": 8, "page": "Home"},
            USER | {"user_id": 9, "last_name": None},
            USER | {"user_id": None},
        ],
    )
    columns = ("user_id", "last_name", "level")
    assert collect_rows(dimensions.dim_users(events), *columns) == [(7, "Berg", "paid")]
    assert collect_multiset(dimensions.dim_user_levels(events), *columns) == Counter(
        [(7, "Berg", "free"), (7, "Dahl", "paid")]
    )
    assert collect_multiset(dimensions.dim_all_users(events), *columns) == Counter(
        [(7, "Dahl", "paid"), (8, "Berg", "free"), (9, None, "free")]
    )


def test_dim_users_keeps_latest_level_when_user_reverts(spark):
    levels = [(3, "free"), (1, "free"), (2, "paid"), (None, "paid")]
    events = make_events_df(
        spark, [USER | {"ts": ts, "level": level} for ts, level in levels]
    )
    assert collect_rows(dimensions.dim_users(events), "level") == [("free",)]


def test_unmatched_play_has_time_row_but_no_fact_row(spark):
    events = make_events_df(spark, [PLAY | {"song": "Unknown"}])
    records = make_records_df(spark, [RECORD])
    assert dimensions.dim_time(events).count() == 1
    assert dimensions.dim_time_from_fact(fact.fact_rows(events, records)).count() == 0


def test_play_id_is_stable_when_other_plays_are_added(spark):
    records = make_records_df(spark, [RECORD])
    (original_id_row,) = collect_rows(
        fact.fact_rows_with_ids(make_events_df(spark, [PLAY]), records), "play_id"
    )
    all_plays = make_events_df(
        spark, [*(PLAY | {"session_id": session_id} for session_id in range(20)), PLAY]
    )
    assert original_id_row in collect_rows(
        fact.fact_rows_with_ids(all_plays, records), "play_id"
    )
