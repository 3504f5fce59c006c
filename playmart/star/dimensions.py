"""Build the four dimension tables from catalog records and log events.

``*_rows`` functions project every usable input row, including duplicates, for loads that
deduplicate later or not at all. ``dim_*`` functions return deduplicated rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from playmart.functions.ordering import ascending_sort_key
from playmart.functions.times import WeekdayNumbering, calendar_parts, from_epoch_millis
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import first_per_key
from playmart.schemas import ARTISTS, SONGS, USERS
from playmart.star.events import earliest_first, filter_plays, latest_first
from playmart.star.matching import filter_played_records

PERSONAL_COLUMNS = ("first_name", "last_name", "gender")
_USER_ATTRIBUTES = (*PERSONAL_COLUMNS, "level")
_ARTIST_COLUMN_MAPPING = {
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


def song_rows(records: DataFrame) -> DataFrame:
    """Return a songs row for each record that has an id and a title."""
    return drop_nulls(records, *SONGS.required).select(*SONGS.columns)


def dim_songs(records: DataFrame, prefer: Column | None = None) -> DataFrame:
    """Return one row per song with a title, keeping the first record by ``prefer`` (default: ascending values)."""
    sort_key = (
        ascending_sort_key("title", "artist_id", "year", "duration")
        if prefer is None
        else prefer
    )
    songs = drop_nulls(records, *SONGS.required).select(
        *SONGS.columns, sort_key.alias("_order")
    )
    return first_per_key(songs, SONGS.key, col("_order")).drop("_order")


def dim_artists(records: DataFrame, prefer: Column | None = None) -> DataFrame:
    """Return one row per artist with a name, keeping the first record by ``prefer``, then by ascending values."""
    tie_breaker = ascending_sort_key(*_ARTIST_COLUMN_MAPPING)
    sort_key = tie_breaker if prefer is None else struct(prefer, tie_breaker)
    artists = _to_artist_rows(records.withColumn("_order", sort_key), "_order")
    return first_per_key(artists, ARTISTS.key, col("_order")).drop("_order")


def played_artist_rows(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return an artists row for each record with an artist name and a played title, ignoring the play's artist."""
    return _to_artist_rows(filter_played_records(records, filter_plays(events)))


def dim_played_artists(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct :func:`played_artist_rows`; an artist with conflicting records keeps one row per variant."""
    return played_artist_rows(records, events).distinct()


def user_rows(events: DataFrame) -> DataFrame:
    """Return a users row for each play that has a user id, first name and last name."""
    return filter_plays(events, "user_id", "first_name", "last_name").select(
        *USERS.columns
    )


def dim_user_levels(events: DataFrame) -> DataFrame:
    """Return distinct :func:`user_rows`; a user with both free and paid plays has two rows."""
    return user_rows(events).distinct()


def dim_users(events: DataFrame, plays_only: bool = True) -> DataFrame:
    """Return each user's earliest name and gender and latest level, ignoring events with null user columns."""
    return dim_users_with_ranks(events, plays_only).select(*USERS.columns)


def dim_users_with_ranks(events: DataFrame, plays_only: bool = True) -> DataFrame:
    """Return :func:`dim_users` plus the sort keys of the events that supplied the names and the level.

    When two rows for a user are merged, the lower ``names_rank`` or ``level_rank`` takes precedence,
    so results from separate batches can be merged in any order.
    """
    complete_events = drop_nulls(
        filter_plays(events) if plays_only else events, *USERS.columns
    )
    ranks = complete_events.groupBy("user_id").agg(
        F.min(earliest_first(*_USER_ATTRIBUTES)).alias("names_rank"),
        F.min(latest_first(*_USER_ATTRIBUTES)).alias("level_rank"),
    )
    personal_fields = (f"names_rank.tie.{column}" for column in PERSONAL_COLUMNS)
    return ranks.select(
        "user_id", *personal_fields, "level_rank.tie.level", "names_rank", "level_rank"
    )


def dim_all_users(events: DataFrame) -> DataFrame:
    """Return one row per user seen on any page, as of their latest event."""
    latest_events = (
        drop_nulls(events, "user_id")
        .groupBy("user_id")
        .agg(F.min(latest_first(*_USER_ATTRIBUTES)).alias("event"))
    )
    return latest_events.select(
        "user_id", *(f"event.tie.{column}" for column in _USER_ATTRIBUTES)
    )


def dim_time(
    events: DataFrame, numbering: WeekdayNumbering = "monday0", plays_only: bool = True
) -> DataFrame:
    """Return calendar fields for each distinct play timestamp, including plays not matched to a song."""
    timestamps = (
        (filter_plays(events) if plays_only else events).select("ts").distinct()
    )
    start_times = drop_nulls(
        timestamps.select(from_epoch_millis(col("ts")).alias("start_time")),
        "start_time",
    )
    return start_times.withColumns(calendar_parts(col("start_time"), numbering))


def dim_time_from_fact(
    fact: DataFrame, numbering: WeekdayNumbering = "monday0"
) -> DataFrame:
    """Return calendar fields and a ``fact_rows`` count for each distinct timestamp in the fact table."""
    row_counts = fact.groupBy("start_time").agg(count("*").alias("fact_rows"))
    calendar_columns = calendar_parts(col("start_time"), numbering)
    return row_counts.withColumns(calendar_columns).select(
        "start_time", *calendar_columns, "fact_rows"
    )


def _to_artist_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    artists = records.withColumnsRenamed(_ARTIST_COLUMN_MAPPING).select(
        *ARTISTS.columns, *extra_columns
    )
    return drop_nulls(artists, *ARTISTS.required)
