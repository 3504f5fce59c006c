"""Fuzzy matching of plays to songs, for plays that the exact-match rules miss.

There are no manual labels, so training labels are derived from the event log. A length that exactly
equals a song's duration identifies that artist's song even if the title differs, and an exact name
identifies it even if the length differs. The other candidates for those plays, and songs by clearly
different artists, are the negative examples. A logistic regression trained on both classes learns
the weight of each similarity feature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from playmart.learning import names
from playmart.learning.blocking import generate_candidate_pairs
from playmart.learning.regression import fit_logistic_regression
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import first_per_key
from playmart.operators.frames import union_distinct
from playmart.operators.joins import shuffle_join
from playmart.star.events import filter_plays
from playmart.star.matching import SONG_ARTIST_KEY, select_as_event_columns
from playmart.storage.scratch import materialize

_NORMALIZED_NAME_KEY = ("lead", "main")
_EXACT_MATCH_KEY = (*SONG_ARTIST_KEY, "length")

# Plays and songs are compared by name and length rounded to seconds, so length jitter adds no pairs.
_PLAY_VARIANT_KEY = (*SONG_ARTIST_KEY, "seconds")

_TYPICAL_DURATION_DIFF_SECONDS = 4
_ARTIST_SIMILARITY_THRESHOLD = 0.5


def link_plays(
    events: DataFrame, records: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the most likely ``song_id`` for each played ``artist``, ``song`` and ``length`` with no exact match.

    The result includes the ``plays`` count and the ``match_probability``. The song id is null if no
    candidate reaches ``threshold``, e.g. for covers and songs missing from the catalogue.
    """
    play_counts = (
        filter_plays(events, *SONG_ARTIST_KEY)
        .groupBy(*_EXACT_MATCH_KEY)
        .agg(count("*").alias("plays"))
    )
    catalog = select_as_event_columns(
        drop_nulls(records, "song_id", "title", "artist_name"), "song_id", "duration"
    )
    recordings = catalog.groupBy(*SONG_ARTIST_KEY, col("duration").alias("length")).agg(
        F.min("song_id").alias("song_id")
    )
    plays = materialize(_with_matching_columns(play_counts))
    songs = materialize(_with_matching_columns(recordings))

    pairs = materialize(
        _label_candidates(
            _build_candidate_features(plays, songs), _find_known_matches(plays, songs)
        )
    )
    scored = pairs.select(
        *_PLAY_VARIANT_KEY,
        "song_id",
        _match_probability(pairs).alias("match_probability")
    )
    best_matches = first_per_key(
        scored, _PLAY_VARIANT_KEY, struct(-col("match_probability"), "song_id")
    )
    linked = shuffle_join(
        shuffle_join(plays, songs, _EXACT_MATCH_KEY, "anti"),
        best_matches,
        _PLAY_VARIANT_KEY,
        "left",
        nulls_match=True,
    )
    song_id = when(col("match_probability") >= threshold, col("song_id")).alias(
        "song_id"
    )
    return linked.select(
        "artist", "song", "length", "plays", song_id, "match_probability"
    )


def _with_matching_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "seconds": F.round("length").try_cast("int"),
            "lead": names.lead_artist(col("artist")),
            "main": names.main_title(col("song")),
            "words": names.normalize_words(col("song")),
        }
    )


def _build_candidate_features(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return candidate (play, song) pairs with their similarity ``features``.

    A corrupted title can equal another catalogue title, so a play with no exact match is always paired with
    its artist's songs of exactly the same length. Each play is also paired with one song that shares its
    artist and one that shares its title, to give the model negative examples.
    """
    match_columns = [*_NORMALIZED_NAME_KEY, "words", "seconds"]
    row_id = monotonically_increasing_id()
    catalog_entries = songs.groupBy(*match_columns).agg(
        F.min("song_id").alias("song_id")
    )
    catalog_entries = materialize(catalog_entries.withColumn("entry_no", row_id))
    play_variants = materialize(
        plays.select(*SONG_ARTIST_KEY, *match_columns)
        .distinct()
        .withColumn("form_no", row_id)
    )
    sampled_entry = min_by("entry_no", xxhash64(*match_columns)).alias("entry_no")
    negative_samples = (
        shuffle_join(
            play_variants, catalog_entries.groupBy(key).agg(sampled_entry), [key]
        )
        for key in _NORMALIZED_NAME_KEY
    )
    unmatched_plays = shuffle_join(plays, songs, _EXACT_MATCH_KEY, "anti").select(
        *_PLAY_VARIANT_KEY, "length"
    )
    durations = shuffle_join(
        songs.select(*match_columns, "length"), catalog_entries, match_columns
    )
    same_length_pairs = shuffle_join(
        shuffle_join(unmatched_plays, play_variants, _PLAY_VARIANT_KEY),
        durations,
        ["lead", "length"],
    )
    candidate_sets = (
        generate_candidate_pairs(play_variants, catalog_entries),
        same_length_pairs,
        *negative_samples,
    )
    candidate_ids = union_distinct(
        df.select("form_no", "entry_no") for df in candidate_sets
    )
    nested_entries = catalog_entries.select("entry_no", struct("*").alias("listed"))
    pairs = shuffle_join(
        shuffle_join(candidate_ids, play_variants, ["form_no"]),
        nested_entries,
        ["entry_no"],
    )

    duration_diff = F.abs(col("seconds").cast("double") - col("listed.seconds"))
    features = array(
        names.edit_similarity(col("lead"), col("listed.lead")),
        names.word_overlap(col("lead"), col("listed.lead")),
        names.edit_similarity(col("main"), col("listed.main")),
        names.edit_similarity(col("words"), col("listed.words")),
        names.word_overlap(col("main"), col("listed.main")),
        coalesce(exp(-duration_diff / _TYPICAL_DURATION_DIFF_SECONDS), lit(0.5)),
    )
    return pairs.select(
        *_PLAY_VARIANT_KEY, "listed.song_id", features.alias("features")
    )


def _find_known_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return plays that match a unique ``known_id`` on artist and exact length, falling back to exact name."""

    def match_on(*join_keys: str) -> DataFrame:
        id_ranges = songs.groupBy(*join_keys).agg(
            F.min("song_id").alias("known_id"), F.max("song_id").alias("last_id")
        )
        return shuffle_join(
            plays, id_ranges.filter(col("known_id") == col("last_id")), join_keys
        ).select(*_PLAY_VARIANT_KEY, "known_id")

    matches = (
        match_on("lead", "length")
        .withColumn("rank", lit(1))
        .union(match_on(*SONG_ARTIST_KEY).withColumn("rank", lit(2)))
    )
    return first_per_key(matches, _PLAY_VARIANT_KEY, struct("rank", "known_id")).drop(
        "rank"
    )


def _label_candidates(candidates: DataFrame, known_matches: DataFrame) -> DataFrame:
    is_different_artist = col("features")[0] < _ARTIST_SIMILARITY_THRESHOLD
    label = when(is_different_artist, False).otherwise(
        col("song_id") == col("known_id")
    )
    return shuffle_join(
        candidates, known_matches, _PLAY_VARIANT_KEY, "left", nulls_match=True
    ).withColumn("label", label)


def _match_probability(pairs: DataFrame) -> Column:
    """Fit the match probability on the labelled pairs, or use a pair's minimum similarity if a class is missing."""
    if pairs.agg(count_distinct("label")).first()[0] < 2:
        return array_min("features")
    return fit_logistic_regression(drop_nulls(pairs, "label"), regularization=0.001)
