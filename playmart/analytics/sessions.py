"""Session metrics and song-to-song transitions within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from playmart.functions.times import from_epoch_millis
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import distinct_in_groups, top_per_key
from playmart.operators.graph import page_rank
from playmart.operators.joins import shuffle_join
from playmart.schemas import STAGING_EVENTS
from playmart.star.events import SESSION_HOURS, filter_plays, is_play


def session_summaries(events: DataFrame) -> DataFrame:
    """Deduplicate events and summarize each session's time range, events, plays, users and seconds played.

    ``missing_items`` counts the ``item_in_session`` positions with no event, up to the highest one logged.
    """
    deduplicated = distinct_in_groups(
        drop_nulls(events, "session_id").select(*STAGING_EVENTS.columns), SESSION_HOURS
    )
    position = when(col("item_in_session") >= 0, col("item_in_session").cast("bigint"))
    return deduplicated.groupBy("session_id").agg(
        from_epoch_millis(F.min("ts")).alias("started"),
        from_epoch_millis(F.max("ts")).alias("ended"),
        count("*").alias("event_count"),
        count_if(is_play()).alias("plays"),
        count_distinct("user_id").alias("user_count"),
        coalesce(F.sum(when(is_play(), col("length"))), lit(0.0)).alias("seconds"),
        coalesce(F.max(position) + 1 - count_distinct(position), lit(0)).alias(
            "missing_items"
        ),
    )


def song_transition_counts(events: DataFrame) -> DataFrame:
    """Count transitions from each ``song`` to a different ``next_song`` at the next session position."""
    columns = ("session_id", "item_in_session", "song")
    plays = filter_plays(events, *columns).select(*columns).distinct()
    current_plays = plays.selectExpr(
        "session_id", "item_in_session + 1L AS position", "song"
    )
    next_plays = plays.selectExpr(
        "session_id", "bigint(item_in_session) AS position", "song AS next_song"
    )
    # Use a null-safe join: a regular join would push a different null filter into each side and scan the log twice.
    consecutive_plays = shuffle_join(
        current_plays, next_plays, ["session_id", "position"], nulls_match=True
    )
    transitions = consecutive_plays.filter(col("song") != col("next_song"))
    return transitions.groupBy("song", "next_song").agg(count("*").alias("step_count"))


def next_song_transitions(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent next songs for each title, with their share of its outgoing transitions."""
    transitions = song_transition_counts(events)
    top_transitions = top_per_key(
        transitions, ["song"], [desc("step_count"), "next_song"], top_n
    )
    totals = transitions.groupBy("song").agg(F.sum("step_count").alias("all_steps"))
    share = (col("step_count") / col("all_steps")).alias("step_share")
    return top_transitions.join(totals, "song").select(
        "song", "place", "next_song", "step_count", share
    )


def song_transition_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each title's PageRank in the transition graph from :func:`song_transition_counts`."""
    return page_rank(
        song_transition_counts(events), iterations, damping
    ).withColumnRenamed("node", "song")
