"""Listener segmentation by time-of-day listening profile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, floor, lit, pmod

from playmart.functions.times import DAY_MILLIS
from playmart.learning.clustering import cluster
from playmart.operators.joins import lookup_join
from playmart.star.events import filter_plays
from playmart.storage.scratch import materialize

# One column per six-hour bucket of the UTC day, starting at midnight.
SHARES = ("night_share", "morning_share", "afternoon_share", "evening_share")


def listener_segments(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's share of plays per six-hour bucket and the k-means ``segment`` of that profile.

    Low-activity users share a few profiles, so each distinct profile is clustered once, weighted by user count.
    """
    time_bucket = floor(pmod("ts", lit(DAY_MILLIS)) * len(SHARES) / DAY_MILLIS)
    shares = (
        (count_if(time_bucket == i) / count("*")).alias(name)
        for i, name in enumerate(SHARES)
    )
    user_profiles = materialize(
        filter_plays(events, "user_id", "ts").groupBy("user_id").agg(*shares)
    )
    distinct_profiles = materialize(
        user_profiles.groupBy(*SHARES).agg(count("*").alias("users"))
    )
    clustered = cluster(
        distinct_profiles,
        SHARES,
        array(*SHARES),
        num_segments,
        attempts=10,
        weightCol="users",
        initSteps=num_segments,
        maxIter=100,
    )
    return lookup_join(
        user_profiles,
        clustered.select(*SHARES, col("cluster").alias("segment")),
        SHARES,
    )
