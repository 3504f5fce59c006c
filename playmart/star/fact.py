"""Build the fact table, with one row per match between a play and a song."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from playmart.functions.times import from_epoch_millis, to_epoch_micros
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import first_per_key
from playmart.operators.joins import lookup_join, measured
from playmart.operators.numbering import (
    stable_id,
    with_sequential_id,
    with_surrogate_id,
)
from playmart.schemas import PLAY_KEY, SONGPLAYS
from playmart.sources.lines import POSITION_COLUMNS
from playmart.star.events import filter_plays
from playmart.star.matching import (
    SONG_ARTIST_KEY,
    MatchMode,
    select_as_event_columns,
    match_title_artist,
    match_with_duration,
)

FACT_VALUE_COLUMNS = tuple(
    column for column in SONGPLAYS.columns if column not in SONGPLAYS.key
)

# Order by time, with every remaining column as a tie-breaker so that ids are deterministic across reruns.
_ID_ORDER = (
    "start_time",
    "user_id",
    "session_id",
    "item_in_session",
    "song_id",
    "artist_id",
    "level",
    "location",
    "user_agent",
)


def fact_rows(
    events: DataFrame,
    records: DataFrame,
    mode: MatchMode = "like",
    need_song_id: bool = True,
) -> DataFrame:
    """Build fact rows without ``songplay_id``: one per title and artist match of each play with a timestamp and user."""
    records_with_ids = (
        drop_nulls(records, "artist_id", "song_id")
        if need_song_id
        else drop_nulls(records, "artist_id")
    )
    matched_plays = match_title_artist(
        filter_plays(events, "ts", "user_id"), records_with_ids, mode
    )
    return _with_start_time(matched_plays).select(
        *FACT_VALUE_COLUMNS, "item_in_session"
    )


def fact_songplays(
    events: DataFrame, records: DataFrame, mode: MatchMode = "like"
) -> DataFrame:
    """Return :func:`fact_rows` with a gapless, 1-based ``songplay_id`` assigned in time order."""
    return with_sequential_id(
        fact_rows(events, records, mode), "songplay_id", _ID_ORDER
    ).select(*SONGPLAYS.columns)


def deduplicated_fact_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build deduplicated fact rows without ``songplay_id``, matching source events on title, artist and duration.

    For duplicate plays, keep the first source line along with its file path and line number.
    """
    matched_plays = _with_start_time(
        match_with_duration(filter_plays(events, "ts", "user_id"), catalog)
    )
    return first_per_key(
        matched_plays.select(*FACT_VALUE_COLUMNS, *POSITION_COLUMNS),
        PLAY_KEY,
        struct(*POSITION_COLUMNS),
    )


def fact_rows_with_ids(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct plays that match exactly on title and artist, with two id columns.

    ``songplay_id`` is a surrogate key that is unique within this result. ``play_id`` is a hash of
    the play's natural key, so it is stable across runs and independent of other rows.
    """
    songs = measured(
        select_as_event_columns(drop_nulls(records, "song_id"), "song_id").distinct()
    )
    matched_plays = _with_start_time(
        lookup_join(filter_plays(events, "ts", "user_id"), songs, SONG_ARTIST_KEY)
    )
    plays_with_ids = with_surrogate_id(
        matched_plays.select(*PLAY_KEY).distinct(), "songplay_id"
    )
    play_id = stable_id(
        to_epoch_micros(col("start_time")),
        col("user_id"),
        col("session_id"),
        col("song_id"),
    )
    return plays_with_ids.select(*PLAY_KEY, "songplay_id", play_id.alias("play_id"))


def _with_start_time(plays: DataFrame) -> DataFrame:
    return plays.withColumn("start_time", from_epoch_millis(col("ts")))
