"""Reports on how well plays in the event log match the song catalogue.

Every report pre-aggregates plays by name so that a hit song does not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playmart.functions.text import blank_to_null, trim_and_lower, is_blank
from playmart.operators.conform import blanks_to_null, drop_nulls
from playmart.operators.duplicates import first_per_key
from playmart.operators.edit_join import join_within_edits
from playmart.operators.frames import union_labelled
from playmart.operators.joins import lookup_join
from playmart.star.events import filter_plays, is_play
from playmart.star.matching import (
    SONG_ARTIST_KEY,
    select_as_event_columns,
    count_title_matches,
)
from playmart.storage.scratch import materialize

# Join keys for each exact-match rule, using the event column names.
MATCH_RULES = {
    "title": ("song",),
    "title_artist": ("song", "artist"),
    "title_artist_duration": ("song", "artist", "length"),
}


def build_match_funnel(
    events: DataFrame, records: DataFrame, *group_cols: str
) -> DataFrame:
    """Count events, plays and plays that match a catalogue title, grouped by ``group_cols``.

    ``title_pairs`` counts a play once per matching record. Blank strings are treated as null.
    """
    song = when(is_play(), blank_to_null(col("song"))).alias("song")
    event_counts = events.groupBy(*group_cols, song).agg(
        F.count("*").alias("events"), count_if(is_play()).alias("plays")
    )
    match_count = col("title_matches")
    return (
        count_title_matches(materialize(event_counts), blanks_to_null(records))
        .groupBy(*group_cols)
        .agg(
            _sum_or_zero(col("events")).alias("event_count"),
            _sum_or_zero(col("plays")).alias("play_count"),
            _sum_or_zero(col("plays") * match_count).alias("title_pairs"),
            _sum_plays_where(match_count > 0).alias("matched_plays"),
        )
    )


def compare_match_rules(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count the joined pairs and the matched, unmatched and ambiguous plays for each exact-match rule.

    A play is ambiguous if it matches more than one song id.
    """
    catalogue = select_as_event_columns(
        records, "song_id", "duration"
    ).withColumnRenamed("duration", "length")
    play_counts = materialize(
        filter_plays(events).groupBy(*SONG_ARTIST_KEY, "length").count()
    )

    def evaluate_rule(join_keys: tuple[str, ...]) -> DataFrame:
        plays_per_key = play_counts.groupBy(*join_keys).agg(
            F.sum("count").alias("plays")
        )
        records_per_key = catalogue.groupBy(*join_keys).agg(
            F.count("*").alias("records"),
            (F.min("song_id") < F.max("song_id")).alias("ambiguous"),
        )
        return plays_per_key.join(records_per_key, list(join_keys), "left").agg(
            _sum_or_zero(col("plays") * col("records")).alias("pair_count"),
            _sum_plays_where(isnotnull("records")).alias("matched_plays"),
            _sum_plays_where(isnull("records")).alias("unmatched_plays"),
            _sum_plays_where(col("ambiguous")).alias("ambiguous_plays"),
        )

    return union_labelled(
        "match_rule",
        {rule: evaluate_rule(join_keys) for rule, join_keys in MATCH_RULES.items()},
    )


def find_unmatched_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return each unmatched (artist, song) pair with its play count, listener count and likely ``reason``."""
    play_counts = (
        filter_plays(events)
        .groupBy("artist", "song")
        .agg(F.count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    catalogue = select_as_event_columns(records)
    unmatched = lookup_join(play_counts, catalogue, SONG_ARTIST_KEY, "anti")
    for column in SONG_ARTIST_KEY:
        catalogue_values = catalogue.select(
            column, lit(True).alias(f"known_{column}")
        ).distinct()
        unmatched = lookup_join(unmatched, catalogue_values, [column], "left")
    reason = (
        when(is_blank(col("artist")) | is_blank(col("song")), "incomplete")
        .when(col("known_song"), "other_artist")
        .when(col("known_artist"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return unmatched.select(
        "artist", "song", reason.alias("reason"), "plays", "listeners"
    )


def recover_unmatched_plays(
    events: DataFrame, records: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched (artist, song) pair to the closest catalogue song.

    Ignoring surrounding spaces and ASCII case, the artist must be equal and the title must be
    within an edit distance of ``max_edits``. Ties are broken by the smallest song id.
    """
    catalogue = select_as_event_columns(
        drop_nulls(records, "song_id", "title", "artist_name"), "song_id"
    )
    play_counts = (
        filter_plays(events, *SONG_ARTIST_KEY)
        .groupBy("artist", "song")
        .agg(F.count("*").alias("plays"))
    )
    unmatched = lookup_join(
        play_counts, catalogue, SONG_ARTIST_KEY, "anti"
    ).withColumns(
        {
            "performer": trim_and_lower(col("artist")),
            "heard": trim_and_lower(col("song")),
        }
    )
    titles = catalogue.groupBy(
        trim_and_lower(col("artist")).alias("performer"),
        trim_and_lower(col("song")).alias("listed"),
    )
    fuzzy_matches = join_within_edits(
        unmatched,
        "heard",
        titles.agg(F.min("song_id").alias("song_id")),
        "listed",
        ["performer"],
        max_edits,
    )
    candidates = fuzzy_matches.select("artist", "song", "song_id", "distance", "plays")
    return first_per_key(candidates, SONG_ARTIST_KEY, struct("distance", "song_id"))


def _sum_or_zero(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))


def _sum_plays_where(condition: Column) -> Column:
    return _sum_or_zero(when(condition, col("plays")))
