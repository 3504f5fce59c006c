"""Aggregate tables maintained incrementally from the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import HOUR_MILLIS, floor_millis, from_epoch_millis
from playmart.operators.conform import drop_nulls
from playmart.operators.joins import lookup_join, measured
from playmart.specs import TableSpec
from playmart.star.events import filter_plays, is_play, latest_first
from playmart.star.matching import SONG_ARTIST_KEY, deduplicate_catalog
from playmart.storage.database import Database
from playmart.storage.scratch import materialize
from playmart.streaming.batches import StreamConfig, for_each_batch, is_batch_applied

USER_LEVELS = TableSpec(
    "user_levels",
    {
        "user_id": "bigint",
        "level": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
    key=("user_id",),
)
HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "event_count": "bigint",
        "plays": "bigint",
        "errors": "bigint",
        "seconds": "double",
    },
    key=("hour_start", "level"),
)
SONG_TOTALS = TableSpec(
    "song_totals",
    {
        "song_id": "string",
        "plays": "bigint",
        "paid_plays": "bigint",
        "last_played": "timestamp_ntz",
        "batch": "string",
    },
    key=("song_id",),
)


def start_user_levels(
    db: Database, events: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain each user's latest level and their first and last event times.

    The stream's state is one row per user. Levels are ordered by event time, so a late event never
    overwrites a newer level.
    """
    user_levels = (
        drop_nulls(events, "user_id", "ts", "level")
        .groupBy("user_id")
        .agg(
            min_by("level", latest_first("level")).alias("level"),
            from_epoch_millis(F.min("ts")).alias("first_seen"),
            from_epoch_millis(F.max("ts")).alias("last_seen"),
        )
    )
    return _start_aggregate_upsert(db, USER_LEVELS, user_levels, schedule)


def start_hourly_plays(
    db: Database, events: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain event, play and error counts and seconds played per UTC hour and level.

    The stream's state is one row per hour and level, so an event is counted in its event-time hour
    no matter how late it arrives.
    """
    hour_start = from_epoch_millis(floor_millis(col("ts"), HOUR_MILLIS)).alias(
        "hour_start"
    )
    hourly_totals = (
        drop_nulls(events, "ts")
        .groupBy(hour_start, "level")
        .agg(
            count("*").alias("event_count"),
            count_if(is_play()).alias("plays"),
            count_if(col("status") >= 400).alias("errors"),
            coalesce(F.sum(when(is_play(), col("length"))), lit(0.0)).alias("seconds"),
        )
    )
    return _start_aggregate_upsert(db, HOURLY_PLAYS, hourly_totals, schedule)


def start_song_totals(
    db: Database, events: DataFrame, song_records: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the play count, paid play count and latest play time of each catalog song.

    Joining the stream directly would cause skew by sending all plays of a popular song to one task.
    Instead, each batch is pre-aggregated by song and artist, joined to the catalog, and added to the
    existing totals.
    """
    songs = measured(deduplicate_catalog(song_records, "song_id"))

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        if is_batch_applied(db, SONG_TOTALS, batch_name):
            return
        batch_totals = batch_df.groupBy(*SONG_ARTIST_KEY).agg(
            count("*").alias("plays"),
            count_if(col("level") == "paid").alias("paid_plays"),
            from_epoch_millis(F.max("ts")).alias("last_played"),
        )
        matched_totals = materialize(
            lookup_join(batch_totals, songs, SONG_ARTIST_KEY).drop(*SONG_ARTIST_KEY)
        )
        existing_totals = lookup_join(
            db.table(SONG_TOTALS.name).drop("batch"),
            matched_totals,
            ["song_id"],
            "semi",
        )
        updated_totals = (
            matched_totals.unionByName(existing_totals)
            .groupBy("song_id")
            .agg(
                F.sum("plays").alias("plays"),
                F.sum("paid_plays").alias("paid_plays"),
                F.max("last_played").alias("last_played"),
            )
        )
        db.upsert(SONG_TOTALS, updated_totals.withColumn("batch", lit(batch_name)))

    db.create_missing(SONG_TOTALS)
    return for_each_batch(
        filter_plays(events).select(*SONG_ARTIST_KEY, "level", "ts"),
        schedule,
        merge_batch,
    )


def _start_aggregate_upsert(
    db: Database, spec: TableSpec, aggregate_df: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the groups updated by each batch. Rows hold cumulative totals, so replays are idempotent."""
    db.create_missing(spec)
    return for_each_batch(
        aggregate_df,
        schedule,
        lambda batch_df, batch_name: db.upsert(spec, batch_df),
        output_mode="update",
    )
