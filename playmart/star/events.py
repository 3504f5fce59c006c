"""Event log semantics: identifying song plays and ordering a user's events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from playmart.functions.ordering import descending_sort_key, ascending_sort_key
from playmart.functions.times import HOUR_MILLIS
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import GroupingSpec

PLAY_PAGE = "NextSong"

# Timestamps are not unique, so break ties by session and position within the session.
EVENT_ORDER = ("ts", "session_id", "item_in_session")

_USER_ATTRIBUTES = (
    "registration",
    "first_name",
    "last_name",
    "location",
    "user_agent",
    "gender",
    "level",
    "auth",
)

# User attributes repeat on every event in a session. Grouping by user and hour splits shared or unbounded sessions.
SESSION_HOURS = GroupingSpec(
    key=("session_id", "user_id", f"ts div {HOUR_MILLIS}"),
    shared=("session_id", "user_id", *_USER_ATTRIBUTES, "method", "status", "page"),
)


def is_play() -> Column:
    """Return whether an event is the start of a song play."""
    return col("page") == PLAY_PAGE


def filter_plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return play events, dropping those with a null in any of the ``required_columns``."""
    plays = events.filter(is_play())
    return drop_nulls(plays, *required_columns) if required_columns else plays


def earliest_first(*tie_breakers: str) -> Column:
    """Build a ``min_by`` key for the earliest event. Nulls sort last; ``tie_breakers`` sort ascending."""
    return struct(
        ascending_sort_key(*EVENT_ORDER).alias("moment"),
        ascending_sort_key(*tie_breakers).alias("tie"),
    )


def latest_first(*tie_breakers: str) -> Column:
    """Build a ``min_by`` key for the latest event. Nulls sort last; ``tie_breakers`` sort ascending."""
    return struct(
        descending_sort_key(*EVENT_ORDER).alias("moment"),
        ascending_sort_key(*tie_breakers).alias("tie"),
    )
