"""Queries for each play-to-song matching rule, and reports on unmatched plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.frames import union_all
from playmart.quality import match_reports
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset
from playmart.star import matching
from playmart.star.events import filter_plays

_MATCH_COLUMNS = (
    "ts",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)

# Spot checks of the stored catalog: (title pattern, artist name pattern, duration).
SONG_SEARCHES = (
    ("Don't Wake Orvanuel", "Sorelu Vantiquo", 243.17342),
    ("Don't Wake%", "Sorel_ %", None),
    ("%(Live)", "The %", None),
)


def match_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to at most one song by title, artist and exact duration."""
    data = Dataset(spark, data_dir)
    return matching.match_with_duration(filter_plays(data.events), data.records).select(
        *_MATCH_COLUMNS
    )


DURATION_MATCHES_SQL = f"""
SELECT {", ".join(_MATCH_COLUMNS)} FROM (SELECT row_number() OVER () AS play_no, * FROM {sql.PLAYS})
JOIN song_records ON duration = length AND {sql.matches_pattern("title", "song")} AND {sql.matches_pattern("artist_name", "artist")}
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL {sql.first_by("play_no", "song_id, artist_id")}
"""


def match_title_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to every catalog record with a matching title, using the played title as the pattern."""
    data = Dataset(spark, data_dir)
    matches = matching.match_title_pattern(filter_plays(data.events), data.records)
    return matches.select(
        "ts", "user_id", "session_id", "song", "title", "song_id", "artist_id"
    )


TITLE_PATTERN_MATCHES_SQL = f"""
SELECT ts, user_id, session_id, song, title, song_id, artist_id
FROM {sql.PLAYS} JOIN song_records ON {sql.matches_pattern("title", "song")}
"""


def match_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play that has a timestamp and user ID to every song with exactly the same title."""
    data = Dataset(spark, data_dir)
    return matching.match_title(
        filter_plays(data.events, "user_id", "ts", "song"), data.records
    ).select(*_MATCH_COLUMNS)


TITLE_MATCHES_SQL = f"""
SELECT {", ".join(_MATCH_COLUMNS)} FROM {sql.PLAYS}
JOIN (FROM song_records WHERE song_id IS NOT NULL {sql.first_by("song_id", "title, artist_id")}) ON title = song
WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to the stored songs on title, then to those songs' artists."""
    data = Dataset(spark, data_dir)
    enriched = matching.enrich_events(
        data.events, data.prior("songs"), data.prior("artists")
    )
    return enriched.select(*_MATCH_COLUMNS[:5], "artist_name", *_MATCH_COLUMNS[5:])


ENRICHED_EVENTS_SQL = """
SELECT ts, user_id, level, song_id, songs.artist_id, name AS artist_name, session_id, app_events.location, user_agent
FROM app_events
LEFT JOIN prior_songs AS songs ON title = song
LEFT JOIN prior_artists ON prior_artists.artist_id = songs.artist_id
"""


def songs_with_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored song to its plays, using the song's title as the pattern."""
    data = Dataset(spark, data_dir)
    return matching.match_catalog_title_pattern(
        data.prior("songs"), filter_plays(data.events)
    ).select(*_MATCH_COLUMNS)


SONGS_WITH_PLAYS_SQL = f"SELECT {', '.join(_MATCH_COLUMNS)} FROM prior_songs JOIN {sql.PLAYS} ON {sql.matches_pattern('song', 'title')}"


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored songs to their artist names to build the catalog used for matching and search."""
    data = Dataset(spark, data_dir)
    return matching.build_song_catalog(data.prior("songs"), data.prior("artists"))


SONG_CATALOG_SQL = "SELECT prior_songs.*, name AS artist_name FROM prior_songs JOIN prior_artists USING (artist_id)"


def find_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``SONG_SEARCHES`` against the stored catalog and return the matching IDs by search number."""
    catalog = song_catalog(spark, data_dir)
    return union_all(
        matching.find_song(catalog, *search).select(
            lit(search_no).alias("search_no"), "*"
        )
        for search_no, search in enumerate(SONG_SEARCHES, start=1)
    )


FOUND_SONGS_SQL = " UNION ".join(f"""
    SELECT {search_no} AS search_no, song_id, artist_id FROM ({SONG_CATALOG_SQL})
    WHERE title LIKE $${title}$$ AND artist_name LIKE $${artist}$$ {f"AND duration = '{duration}'" if duration else ""}
    """ for search_no, (title, artist, duration) in enumerate(SONG_SEARCHES, start=1))


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched, unmatched and ambiguous play counts across the three exact-match rules."""
    data = Dataset(spark, data_dir)
    return match_reports.compare_match_rules(data.events, data.records)


RULE_COMPARISON_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS match_rule, coalesce(sum(pairs), 0)::BIGINT AS pair_count,
           count(*) FILTER (pairs > 0) AS matched_plays, count(*) FILTER (pairs = 0) AS unmatched_plays,
           count(*) FILTER (songs > 1) AS ambiguous_plays
    FROM (SELECT count(title) AS pairs, count(DISTINCT song_id) AS songs
          FROM (SELECT row_number() OVER () AS play_no, * FROM {sql.PLAYS}) LEFT JOIN song_records ON {condition}
          GROUP BY play_no)
    """
    for rule, condition in {
        "title": "song = title",
        "title_artist": "song = title AND artist = artist_name",
        "title_artist_duration": "song = title AND artist = artist_name AND length = duration",
    }.items()
)


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays and plays matching a catalog title for each log date."""
    data = Dataset(spark, data_dir)
    return match_reports.build_match_funnel(data.events, data.records, "log_date")


MATCH_FUNNEL_SQL = f"""
SELECT log_date, count(*) AS event_count, count(*) FILTER (is_play) AS play_count,
       sum(if(is_play, titles, 0))::BIGINT AS title_pairs, count(*) FILTER (is_play AND titles > 0) AS matched_plays
FROM (SELECT log_date, page = 'NextSong' AS is_play,
             (SELECT count(*) FROM {sql.CLEAN_RECORDS} WHERE {sql.matches_pattern("title", "song")}) AS titles
      FROM {sql.CLEAN_EVENTS})
GROUP BY log_date
"""


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that have no catalog match, with the reason each match failed."""
    data = Dataset(spark, data_dir)
    return match_reports.find_unmatched_plays(data.events, data.records)


UNMATCHED_PLAYS_SQL = f"""
SELECT artist, song,
       CASE WHEN NOT ({sql.is_not_blank("artist")} AND {sql.is_not_blank("song")}) THEN 'incomplete'
            WHEN song IN (SELECT title FROM song_records) THEN 'other_artist'
            WHEN artist IN (SELECT artist_name FROM song_records) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {sql.PLAYS} ANTI JOIN song_records ON title = song AND artist_name = artist GROUP BY artist, song
"""


def recover_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each unmatched artist/title pair to the closest song, allowing for case, padding and small typos."""
    data = Dataset(spark, data_dir)
    return match_reports.recover_unmatched_plays(data.events, data.records)


def _encode_single_byte_sql(column: str) -> str:
    """Build SQL to encode each character as its index in the pair's ``letters``, since DuckDB counts edits in bytes."""
    return f"array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all({column}, '(?s).')], '')"


RECOVERED_PLAYS_SQL = f"""
WITH records AS (FROM song_records WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL),
missed AS (
    SELECT artist, song, count(*) AS plays FROM {sql.PLAYS} ANTI JOIN records ON title = song AND artist_name = artist
    WHERE song IS NOT NULL GROUP BY artist, song),
pairs AS (
    SELECT artist, song, song_id, plays, {sql.normalize_text("song")} AS heard, {sql.normalize_text("title")} AS listed,
           list_distinct(regexp_extract_all(heard || listed, '(?s).')) AS letters
    FROM missed JOIN records ON {sql.normalize_text("artist")} = {sql.normalize_text("artist_name")})
SELECT artist, song, song_id, levenshtein({_encode_single_byte_sql("heard")}, {_encode_single_byte_sql("listed")})::INT AS distance, plays
FROM pairs WHERE distance <= 2 {sql.first_by("artist, song", "distance, song_id")}
"""
