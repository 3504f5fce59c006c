"""Listening metrics by time, audience, artist location, release year and cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    min_by,
    nullif,
    struct,
)

from playmart.functions.text import is_blank
from playmart.functions.times import calendar_parts, from_epoch_millis, week_start
from playmart.operators.joins import lookup_join, measured
from playmart.star.events import filter_plays, latest_first
from playmart.star.matching import (
    SONG_ARTIST_KEY,
    deduplicate_catalog,
    match_play_counts,
)


def plays_by_time(events: DataFrame) -> DataFrame:
    """Aggregate plays, distinct listeners and seconds played by year, month, weekday (Monday = 0) and UTC hour."""
    parts = calendar_parts(from_epoch_millis(col("ts")))
    return (
        filter_plays(events, "ts")
        .groupBy(
            *(parts[name].alias(name) for name in ("year", "month", "weekday", "hour"))
        )
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            coalesce(F.sum("length"), lit(0.0)).alias("seconds"),
        )
    )


def plays_by_audience(events: DataFrame) -> DataFrame:
    """Count plays and listeners by gender, subscription level at the user's latest play, and level at play time.

    The log is scanned once and pre-aggregated to one row per user and level, which keeps the window small.
    """
    per_level = (
        filter_plays(events, "user_id")
        .groupBy("user_id", col("level").alias("play_level"))
        .agg(
            count("*").alias("plays"),
            F.min(latest_first("gender", "level")).alias("latest"),
        )
    )
    latest_attributes = F.min("latest").over(Window.partitionBy("user_id"))["tie"]
    return (
        per_level.withColumns(
            {
                "gender": latest_attributes["gender"],
                "current_level": latest_attributes["level"],
            }
        )
        .groupBy("gender", "current_level", "play_level")
        .agg(F.sum("plays").alias("plays"), count("*").alias("listeners"))
    )


def plays_by_artist_location(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Count plays, artists and listeners by location, using each artist's most frequent non-blank location."""
    location_counts = (
        song_records.filter(~is_blank(col("artist_location")))
        .groupBy("artist_id", "artist_location")
        .count()
    )
    top_location = min_by(
        "artist_location", struct(-col("count"), "artist_location")
    ).alias("artist_location")
    artist_locations = location_counts.groupBy("artist_id").agg(top_location)
    location_lookup = lookup_join(
        deduplicate_catalog(song_records, "artist_id"),
        artist_locations,
        ["artist_id"],
        "left",
    )
    return (
        lookup_join(filter_plays(events), measured(location_lookup), SONG_ARTIST_KEY)
        .groupBy("artist_location")
        .agg(
            count("*").alias("plays"),
            count_distinct("artist_id").alias("artists"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def plays_by_release_year(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Count plays and songs by level and release year (null if unknown), with each year's share of the level's plays."""
    play_counts = filter_plays(events).groupBy("level", *SONG_ARTIST_KEY).count()
    per_year = (
        match_play_counts(play_counts, song_records, "song_id", "year")
        .groupBy("level", nullif("year", lit(0)).alias("release_year"))
        .agg(F.sum("count").alias("plays"), count_distinct("song_id").alias("songs"))
    )
    return per_year.withColumn(
        "level_share", col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of first play.

    Each window partition holds at most one row per calendar week, regardless of a user's play count.
    """
    active_weeks = (
        filter_plays(events, "user_id", "ts")
        .select("user_id", week_start(col("ts")).alias("week"))
        .distinct()
    )
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    listener_counts = cohorts.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("listeners")
    )
    with_cohort_size = listener_counts.withColumn(
        "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", col("listeners") / col("cohort_size")
    )
