"""Tables of plays that follow the event stream and grow with it.

Their memory is the stored table itself. Streaming state without a watermark would have to hold the
same rows a second time, on the executors, for ever.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    timestamp_add,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import (
    MINUTE_MILLIS,
    floor_millis,
    from_epoch_millis,
    week_start,
)
from playmart.operators.merge import filter_new_rows
from playmart.schemas import STAGING_EVENTS
from playmart.specs import Layout, TableSpec
from playmart.star.events import filter_plays
from playmart.storage.database import Database
from playmart.storage.scratch import materialize
from playmart.streaming.batches import StreamConfig, for_each_batch

SESSION_GAP_MINUTES = 30

_PLAY_DEDUP_KEY = ("ts", "user_id", "session_id", "item_in_session", "artist", "song")

UNIQUE_PLAYS = TableSpec(
    "unique_plays",
    {
        **{column: STAGING_EVENTS.columns[column] for column in _PLAY_DEDUP_KEY},
        "week": "date",
    },
    key=_PLAY_DEDUP_KEY,
    layout=Layout(partition_by=("week",), sort_by=("ts",)),
)
PLAY_INTERVALS = TableSpec(
    "play_stretches",
    {
        "user_id": "bigint",
        "slot": "bigint",
        "first_play": "timestamp_ntz",
        "last_play": "timestamp_ntz",
        "plays": "bigint",
        "batch": "string",
    },
    layout=Layout(partition_by=("batch",)),
)


def start_unique_plays(
    db: Database, events: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Append each play to ``unique_plays`` the first time that it is delivered, and never again.

    A repeat has the time of its original, so a batch is compared only with the weeks that it touches.
    """

    def append_new(batch: DataFrame, name: str) -> None:
        plays = materialize(batch.distinct().withColumn("week", week_start(col("ts"))))
        weeks = plays.agg(collect_set(unix_date("week"))).first()[0]
        stored = db.table(UNIQUE_PLAYS.name).filter(
            unix_date("week").isin(weeks) | isnull("week")
        )
        db.append(UNIQUE_PLAYS, filter_new_rows(stored, plays, UNIQUE_PLAYS.key))

    db.create_missing(UNIQUE_PLAYS)
    return for_each_batch(
        filter_plays(events).select(*_PLAY_DEDUP_KEY), schedule, append_new
    )


def start_listening_sessions(
    db: Database,
    events: DataFrame,
    schedule: StreamConfig,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Keep what :func:`listening_spells` needs, for gaps of ``gap_minutes`` or more.

    Each batch is reduced to one stretch per user and gap-long slot of the clock, whose plays belong
    together in any case, and stored in a partition of its own. So a batch never rewrites earlier
    ones, and the calendar rather than the number of plays bounds what one user brings to a task.
    """

    def store(batch: DataFrame, name: str) -> None:
        stretches = batch.groupBy(
            "user_id",
            floor_millis(col("ts"), gap_minutes * MINUTE_MILLIS).alias("slot"),
        ).agg(
            from_epoch_millis(F.min("ts")).alias("first_play"),
            from_epoch_millis(F.max("ts")).alias("last_play"),
            count("*").alias("plays"),
        )
        db.replace_partition(PLAY_INTERVALS, name, stretches)

    db.create_missing(PLAY_INTERVALS)
    return for_each_batch(
        filter_plays(events, "user_id", "ts").select("user_id", "ts"), schedule, store
    )


def get_listening_sessions(
    db: Database, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Each user's spells of plays that follow one another within ``gap_minutes``, as streamed so far.

    A late play may join two spells into one, so they are put together when they are read.
    """
    return merge_intervals(
        _aggregate_intervals(db.table(PLAY_INTERVALS.name), "slot"), gap_minutes
    )


def merge_intervals(stretches: DataFrame, gap_minutes: int) -> DataFrame:
    """Join up a user's stretches of plays that overlap or lie at most ``gap_minutes`` apart."""
    in_time = Window.partitionBy("user_id").orderBy("first_play", "last_play")
    reached = F.max("last_play").over(
        in_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    breaks = col("first_play") > timestamp_add("MINUTE", lit(gap_minutes), reached)
    numbered = stretches.withColumn("breaks", breaks).withColumn(
        "spell", count_if("breaks").over(in_time)
    )
    return _aggregate_intervals(numbered, "spell")


def _aggregate_intervals(stretches: DataFrame, group: str) -> DataFrame:
    """One stretch for each user and ``group``."""
    combined = stretches.groupBy("user_id", group).agg(
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("plays").alias("plays"),
    )
    return combined.drop(group)
