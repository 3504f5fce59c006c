"""Rules for matching plays to catalog songs.

The log records what was played (``song``, ``artist``, ``length``) and the catalog holds the ids
(``title``, ``artist_name``, ``duration``, ``song_id``, ``artist_id``). The rules differ in their
join keys, which side supplies the LIKE pattern, and whether a play can match multiple records.
``"exact"`` mode compares strings by equality. Nulls never match.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from playmart.functions.ordering import ascending_sort_key
from playmart.functions.patterns import matches_pattern
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import first_per_key
from playmart.operators.joins import lookup_join, measured
from playmart.operators.pattern_join import resolve_patterns

type MatchMode = Literal["like", "exact"]

SONG_ARTIST_KEY = ("song", "artist")


def build_song_catalog(
    songs: DataFrame, artists: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join the songs dimension to artists to add ``artist_name``, with one row per matching artist row."""
    return lookup_join(
        songs,
        artists.select("artist_id", col("name").alias("artist_name")),
        ["artist_id"],
        how,
    )


def find_song(
    catalog: DataFrame, title: str, artist_name: str, duration: float | None = None
) -> DataFrame:
    """Return the distinct ids of songs matching the title and artist name patterns and, if given, the duration."""
    matches = catalog.filter(
        matches_pattern(col("title"), lit(title))
        & matches_pattern(col("artist_name"), lit(artist_name))
    )
    if duration is not None:
        matches = matches.filter(col("duration") == duration)
    return matches.select("song_id", "artist_id").distinct()


def match_title_artist(
    plays: DataFrame, catalog: DataFrame, mode: MatchMode = "like"
) -> DataFrame:
    """Join each play to the ids of every matching record, using catalog titles and artist names as patterns."""
    return lookup_join(
        plays, measured(build_song_id_lookup(plays, catalog, mode)), SONG_ARTIST_KEY
    )


def build_song_id_lookup(
    plays: DataFrame, catalog: DataFrame, mode: MatchMode = "like"
) -> DataFrame:
    """Build the lookup table from ``song`` and ``artist`` to matching record ids for :func:`match_title_artist`."""
    records = catalog.select("title", "artist_name", "song_id", "artist_id")
    return _join_by_match_mode(
        records, plays, {"title": "song", "artist_name": "artist"}, mode
    ).drop("title", "artist_name")


def match_with_duration(
    plays: DataFrame, catalog: DataFrame, mode: MatchMode = "like"
) -> DataFrame:
    """Join each play to the smallest ids among the records matching its song, artist and exact length.

    Here the play supplies the patterns. Each distinct song, artist and length is looked up once.
    """
    join_keys = [*SONG_ARTIST_KEY, "length"]
    records = drop_nulls(catalog, "song_id", "artist_id").select(
        "title", "artist_name", col("duration").alias("length"), "song_id", "artist_id"
    )
    distinct_keys = drop_nulls(plays, *join_keys).select(*join_keys).distinct()
    resolved_keys = _join_by_match_mode(
        distinct_keys,
        records,
        {"song": "title", "artist": "artist_name"},
        mode,
        keys=["length"],
    )
    matches = lookup_join(
        records, resolved_keys, ["title", "artist_name", "length"]
    ).drop("title", "artist_name")
    return lookup_join(
        plays,
        measured(first_per_key(matches, join_keys, struct("song_id", "artist_id"))),
        join_keys,
    )


def match_title_pattern(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each play to the title and ids of every record matching its ``song`` pattern, ignoring the artist."""
    records = catalog.select("title", "song_id", "artist_id")
    return lookup_join(
        plays,
        measured(lookup_join(records, _match_played_titles(plays, catalog), ["title"])),
        ["song"],
    )


def count_title_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``title_matches``, the number of rows :func:`match_title_pattern` would return for each play."""
    title_counts = catalog.groupBy("title").agg(count("*").alias("records"))
    grouped_by_song = lookup_join(
        title_counts, _match_played_titles(plays, catalog), ["title"]
    ).groupBy("song")
    plays_with_counts = lookup_join(
        plays,
        grouped_by_song.agg(F.sum("records").alias("title_matches")),
        ["song"],
        "left",
    )
    return plays_with_counts.fillna({"title_matches": 0})


def filter_played_records(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the records whose title matches the ``song`` pattern of at least one play."""
    return lookup_join(catalog, _match_played_titles(plays, catalog), ["title"], "semi")


def match_catalog_title_pattern(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Join each play to the ids of every matching song, using catalog titles as patterns and ignoring the artist."""
    song_lookup = resolve_patterns(
        songs.select("title", "song_id", "artist_id"), plays, {"title": "song"}
    )
    return lookup_join(plays, measured(song_lookup.drop("title")), ["song"])


def match_title(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each play to the ids of every song with its exact title, using the smallest record per ``song_id``."""
    records = drop_nulls(catalog, "song_id").select(
        "song_id", col("title").alias("song"), "artist_id"
    )
    songs = first_per_key(records, ["song_id"], ascending_sort_key("song", "artist_id"))
    return lookup_join(plays, measured(songs), ["song"])


def match_play_counts(
    play_counts: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Join play counts to :func:`deduplicate_catalog` on exact song and artist, dropping unmatched rows."""
    return lookup_join(
        play_counts, deduplicate_catalog(catalog, *columns), SONG_ARTIST_KEY
    )


def deduplicate_catalog(catalog: DataFrame, *columns: str) -> DataFrame:
    """Keep the row with the smallest ``columns`` per ``song`` and ``artist``, ignoring rows with a null ``columns[0]``."""
    records = select_as_event_columns(drop_nulls(catalog, columns[0]), *columns)
    return first_per_key(records, SONG_ARTIST_KEY, ascending_sort_key(*columns))


def enrich_events(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Left join events to stored songs on title, adding the ids and artist name of every match."""
    catalog = build_song_catalog(songs, artists, "left")
    song_lookup = catalog.select(
        col("title").alias("song"), "song_id", "artist_id", "artist_name"
    )
    return lookup_join(events, measured(song_lookup), ["song"], "left")


def select_as_event_columns(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select title and artist name aliased to their event log column names, plus any extra ``columns``."""
    return catalog.select(
        col("title").alias("song"), col("artist_name").alias("artist"), *columns
    )


def _match_played_titles(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of a played ``song`` pattern and a matching ``title``."""
    return resolve_patterns(plays.select("song").distinct(), catalog, {"song": "title"})


def _join_by_match_mode(
    patterns: DataFrame,
    values: DataFrame,
    column_mapping: Mapping[str, str],
    mode: MatchMode,
    keys: Sequence[str] = (),
) -> DataFrame:
    match mode:
        case "like":
            return resolve_patterns(patterns, values, column_mapping, keys)
        case "exact":
            return patterns.withColumns(
                {
                    value_column: col(pattern_column)
                    for pattern_column, value_column in column_mapping.items()
                }
            )
    raise ValueError(f"unknown match mode {mode!r}")
