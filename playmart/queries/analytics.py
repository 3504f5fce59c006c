"""Analytics queries for song charts, audiences, sessions and subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import charts, listening, sessions, subscriptions
from playmart.queries import sql_parts as sql
from playmart.queries.dataset import Dataset


def _enriched_plays_sql(*columns: str) -> str:
    """Build SQL that enriches plays with catalogue ``columns``, joining on exact title and artist name.

    If several records match, the first when ordered by ``columns`` is used.
    """
    column_list = ", ".join(columns)
    return f"""{sql.PLAYS} JOIN (
        SELECT title AS song, artist_name AS artist, {column_list} FROM song_records WHERE {columns[0]} IS NOT NULL
        {sql.first_by("title, artist_name", column_list)}) USING (song, artist)"""


PLAYS_WITH_SONG_ID = _enriched_plays_sql("song_id")

_TRANSITION_CTES = f"""
slots AS (SELECT DISTINCT session_id, item_in_session::BIGINT AS position, song FROM {sql.PLAYS}),
steps AS (
    SELECT one.song, other.song AS next_song, count(*) AS step_count,
           count(*) / sum(count(*)) OVER (PARTITION BY one.song) AS step_share
    FROM slots AS one JOIN slots AS other ON other.session_id = one.session_id AND other.position = one.position + 1
    WHERE one.song <> other.song GROUP BY one.song, other.song)"""


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-played titles in the previously loaded star schema."""
    dataset = Dataset(spark, data_dir)
    return charts.top_songs(
        dataset.prior("songplays"), dataset.prior("songs"), dataset.prior("artists")
    )


TOP_SONGS_SQL = """
SELECT title, count(*) AS played
FROM prior_songplays JOIN prior_songs USING (song_id)
JOIN prior_artists ON prior_artists.artist_id = prior_songs.artist_id
WHERE title IS NOT NULL GROUP BY title ORDER BY played DESC, title LIMIT 10
"""


def top_songs_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-played titles, computed directly from the event log and the catalogue."""
    dataset = Dataset(spark, data_dir)
    return charts.top_songs_from_log(dataset.events, dataset.records)


TOP_SONGS_FROM_LOG_SQL = f"""
SELECT title, count(*) AS played
FROM {sql.build_fact("app_events", "song_records")}
JOIN (FROM song_records WHERE title IS NOT NULL {sql.first_by("song_id", "title, artist_id")}) AS songs USING (song_id)
WHERE songs.artist_id IN (SELECT artist_id FROM song_records WHERE artist_name IS NOT NULL)
GROUP BY title ORDER BY played DESC, title LIMIT 10
"""


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-played songs of each week, with their rank in the previous week."""
    dataset = Dataset(spark, data_dir)
    return charts.weekly_top_songs(dataset.events, dataset.records)


WEEKLY_CHART_SQL = f"""
WITH placed AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INT AS place,
           song_id, count(*) AS plays
    FROM (SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start, song_id FROM {PLAYS_WITH_SONG_ID})
    WHERE week_start IS NOT NULL GROUP BY week_start, song_id)
SELECT placed.*, earlier.place AS previous_place
FROM placed
LEFT JOIN placed AS earlier ON earlier.song_id = placed.song_id AND earlier.week_start = placed.week_start - 7
WHERE placed.place <= 10
"""


def plays_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and seconds played by month, weekday and hour."""
    return listening.plays_by_time(Dataset(spark, data_dir).events)


PLAYS_BY_TIME_SQL = f"""
SELECT year(moment)::INT AS year, month(moment)::INT AS month, (isodow(moment) - 1)::INT AS weekday,
       hour(moment)::INT AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       coalesce(sum(length), 0) AS seconds
FROM (SELECT epoch_ms(ts) AS moment, * FROM {sql.PLAYS} WHERE ts IS NOT NULL) GROUP BY ALL
"""


def plays_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by gender, current subscription level and level at the time of play."""
    return listening.plays_by_audience(Dataset(spark, data_dir).events)


PLAYS_BY_AUDIENCE_SQL = f"""
SELECT latest.gender, latest.level AS current_level, play.level AS play_level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM {sql.PLAYS} AS play
JOIN (FROM {sql.PLAYS} {sql.first_by("user_id", f"{sql.LATEST_FIRST}, gender, level")}) AS latest USING (user_id)
GROUP BY ALL
"""


def plays_by_artist_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, artists and listeners by artist location."""
    dataset = Dataset(spark, data_dir)
    return listening.plays_by_artist_location(dataset.events, dataset.records)


PLAYS_BY_ARTIST_LOCATION_SQL = f"""
WITH homes AS (
    SELECT artist_id, artist_location FROM song_records WHERE {sql.is_not_blank("artist_location")}
    GROUP BY artist_id, artist_location {sql.first_by("artist_id", "count(*) DESC, artist_location")})
SELECT artist_location, count(*) AS plays, count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS listeners
FROM {_enriched_plays_sql("artist_id")} LEFT JOIN homes USING (artist_id) GROUP BY artist_location
"""


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of plays by release year for free and paid users."""
    dataset = Dataset(spark, data_dir)
    return listening.plays_by_release_year(dataset.events, dataset.records)


PLAYS_BY_RELEASE_YEAR_SQL = f"""
SELECT level, nullif(year, 0) AS release_year, count(*) AS plays, count(DISTINCT song_id) AS songs,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS level_share
FROM {_enriched_plays_sql("song_id", "year")} GROUP BY level, release_year
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly listener retention, with cohorts defined by the week of first play."""
    return listening.retention_cohorts(Dataset(spark, data_dir).events)


RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', epoch_ms(ts))::DATE AS week FROM {sql.PLAYS}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS listeners, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_later, cohort_size
"""


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session, including the number of events missing from its log."""
    return sessions.session_summaries(Dataset(spark, data_dir).events)


SESSION_SUMMARIES_SQL = """
SELECT session_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT user_id) AS user_count,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds,
       greatest(max(item_in_session)::BIGINT + 1, 0) - count(DISTINCT item_in_session) FILTER (item_in_session >= 0)
           AS missing_items
FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM app_events) WHERE session_id IS NOT NULL GROUP BY session_id
"""


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid subscription periods (SCD Type 2)."""
    return subscriptions.user_level_history(Dataset(spark, data_dir).events)


LEVEL_HISTORY_SQL = f"""
WITH changes AS (
    FROM app_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY {sql.EARLIEST_FIRST}, level))
SELECT user_id, (row_number() OVER in_time)::INT AS period_no, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER in_time) AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY user_id ORDER BY {sql.EARLIEST_FIRST}, level)
"""


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three titles most often played immediately after each title."""
    return sessions.next_song_transitions(Dataset(spark, data_dir).events)


TRANSITIONS_SQL = f"""
WITH {_TRANSITION_CTES}
SELECT song, row_number() OVER (PARTITION BY song ORDER BY step_count DESC, next_song)::INT AS place,
       next_song, step_count, step_share
FROM steps QUALIFY place <= 3
"""


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each title in the song transition graph."""
    return sessions.song_transition_pagerank(Dataset(spark, data_dir).events)


FLOW_RANK_SQL = f"""
WITH RECURSIVE {_TRANSITION_CTES},
titles AS (SELECT song, count(*) OVER () AS n FROM (SELECT song FROM steps UNION SELECT next_song FROM steps)),
scores(iteration, song, n, score) AS (
    SELECT 0, song, n, 1 / n FROM titles UNION ALL
    SELECT iteration + 1, song, n, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(stranded, 0) / n)
    FROM scores
    LEFT JOIN (SELECT next_song AS song, sum(score * step_share) AS received
               FROM scores JOIN steps USING (song) GROUP BY next_song) USING (song),
    (SELECT sum(score) AS stranded FROM scores ANTI JOIN steps USING (song))
    WHERE iteration < 20)
SELECT song, score FROM scores WHERE iteration = 20
"""
