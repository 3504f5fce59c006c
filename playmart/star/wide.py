"""Denormalize the star schema into a wide table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.operators.joins import bucket_join, lookup_join
from playmart.schemas import SONGPLAYS, STAR
from playmart.storage.database import Database


def join_dimensions(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], bucket_key: str | None = None
) -> DataFrame:
    """Join the fact table to ``dimensions``, a mapping of join key to DataFrame. Unmatched rows are dropped.

    If the fact table is bucketed by ``bucket_key``, that dimension is joined first with a bucketed join.
    """
    if bucket_key in dimensions:
        fact = bucket_join(fact, dimensions[bucket_key], bucket_key)
    for join_key, dimension in dimensions.items():
        if join_key != bucket_key:
            fact = lookup_join(fact, dimension, [join_key])
    return fact


def read_wide_plays(db: Database) -> DataFrame:
    """Read stored plays with their user, song, artist and time attributes, using a bucketed join where possible."""
    bucket_by = db.definition(SONGPLAYS.name).spec.layout.bucket_by
    return build_wide_plays(
        *(db.table(spec.name) for spec in STAR),
        bucket_key=bucket_by[0] if len(bucket_by) == 1 else None,
    )


def build_wide_plays(
    songplays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    time: DataFrame,
    bucket_key: str | None = None,
) -> DataFrame:
    """Join each play to the user, song, artist and time attributes that analytics queries group by.

    The time dimension is as large as the fact table, so it is joined first, while rows are still narrow.
    """
    dimensions = {
        "start_time": time.select("start_time", "hour", "weekday"),
        "user_id": users.select("user_id", "gender", col("level").alias("user_level")),
        "song_id": songs.select("song_id", "title", col("year").alias("release_year")),
        "artist_id": artists.select(
            "artist_id",
            col("name").alias("artist_name"),
            col("location").alias("artist_location"),
        ),
    }
    return join_dimensions(songplays, dimensions, bucket_key).select(
        *(
            "songplay_id",
            "start_time",
            "user_id",
            "level",
            "gender",
            "user_level",
            "title",
            "release_year",
        ),
        *("artist_name", "artist_location", "hour", "weekday"),
    )
