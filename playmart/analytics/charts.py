"""Song rankings by play count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc, struct

from playmart.functions.times import week_start
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import top_per_key
from playmart.operators.joins import lookup_join
from playmart.star.dimensions import dim_songs
from playmart.star.events import filter_plays
from playmart.star.matching import (
    SONG_ARTIST_KEY,
    build_song_id_lookup,
    match_play_counts,
)
from playmart.storage.scratch import materialize


def top_songs(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most-played titles in a stored star schema, breaking ties by ascending title.

    ``played`` is the row count that joining the three tables would produce, so songs with the same title
    are combined. Duplicate song or artist rows inflate it, which indicates that the dimensions need deduplication.
    """
    return _top_titles(
        songplays.groupBy("song_id").agg(count("*").alias("plays")),
        songs,
        artists,
        top_n,
    )


def top_songs_from_log(
    events: DataFrame, song_records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the same result as :func:`top_songs` after a fresh load of the log, without building the fact table."""
    play_counts = materialize(
        filter_plays(events, "ts", "user_id")
        .groupBy(*SONG_ARTIST_KEY)
        .agg(count("*").alias("plays"))
    )
    matched = lookup_join(
        build_song_id_lookup(
            play_counts, drop_nulls(song_records, "song_id", "artist_id")
        ),
        play_counts,
        SONG_ARTIST_KEY,
    )
    artists = drop_nulls(song_records, "artist_name").select("artist_id").distinct()
    return _top_titles(
        matched.select("song_id", "plays"), dim_songs(song_records), artists, top_n
    )


def weekly_top_songs(
    events: DataFrame, song_records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's most-played catalogue songs with their prior-week rank, even if outside ``top_n``.

    Ranking a whole week would send all its rows to one task. Instead, ``previous_place`` is computed
    by counting higher-ranked songs, and only for the songs on the chart.
    """
    play_counts = (
        filter_plays(events, "ts")
        .groupBy(week_start(col("ts")).alias("week_start"), *SONG_ARTIST_KEY)
        .count()
    )
    per_song = match_play_counts(play_counts, song_records, "song_id").groupBy(
        "week_start", "song_id"
    )
    weekly_plays = materialize(per_song.agg(F.sum("count").alias("plays")))
    chart = top_per_key(weekly_plays, ["week_start"], [desc("plays"), "song_id"], top_n)

    sort_key = struct((-col("plays")).alias("fewer"), "song_id")
    previous_week = weekly_plays.select(
        date_add("week_start", 7).alias("week_start"),
        "song_id",
        sort_key.alias("standing"),
    )
    returning_songs = lookup_join(
        previous_week, chart, ["week_start", "song_id"], "semi"
    )
    song_pairs = lookup_join(
        previous_week.select("week_start", col("standing").alias("rival")),
        returning_songs,
        ["week_start"],
    )
    previous_ranks = song_pairs.groupBy("week_start", "song_id").agg(
        count_if(col("rival") <= col("standing")).cast("int").alias("previous_place")
    )
    enriched_chart = chart.join(previous_ranks, ["week_start", "song_id"], "left")
    return enriched_chart.select(
        "week_start", "place", "song_id", "plays", "previous_place"
    )


def _top_titles(
    play_counts: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int
) -> DataFrame:
    with_titles = lookup_join(
        drop_nulls(songs, "title").select("song_id", "title", "artist_id"),
        play_counts,
        ["song_id"],
    )
    with_artists = lookup_join(
        with_titles,
        artists.groupBy("artist_id").agg(count("*").alias("artist_rows")),
        ["artist_id"],
    )
    title_counts = with_artists.groupBy("title").agg(
        F.sum(col("plays") * col("artist_rows")).alias("played")
    )
    return title_counts.orderBy(desc("played"), "title").limit(top_n)
