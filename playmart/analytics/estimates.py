"""Approximate aggregations using mergeable sketches, where an exact result would shuffle the whole log."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from playmart.functions.times import utc_date
from playmart.operators.conform import drop_nulls
from playmart.specs import TableSpec
from playmart.star.events import filter_plays

DAILY_LISTENERS = TableSpec(
    "daily_listeners",
    {"play_date": "date", "plays": "bigint", "listeners": "binary"},
    key=("play_date",),
)

# 2**15 HyperLogLog registers: about 16 KB per day, with a standard error of 0.6%.
_REGISTER_BITS = 15

# The error of a frequent-items sketch is at most 3.5 / sketch size, as a fraction of all rows.
_SKETCH_ERROR = 3.5

# Pre-merge task sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build ``daily_listeners``: the exact play count and a HyperLogLog sketch of listeners per UTC day."""
    return (
        filter_plays(events, "user_id", "ts")
        .groupBy(utc_date(col("ts")).alias("play_date"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("listeners"),
        )
    )


def estimate_distinct_listeners(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``listeners`` in the inclusive date range."""
    in_range = sketches.filter(col("play_date").between(start_date, end_date))
    return in_range.agg(
        hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners")
    )


def rolling_reach(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with plays, return its play count and the estimated listeners in each trailing window."""
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("listeners")))).alias(
            f"listeners_{days}d"
        )
        for days in window_days
    )
    per_day = exploded.groupBy(date_add("play_date", age).alias("play_date"))
    return drop_nulls(
        per_day.agg(F.sum(when(age == 0, col("plays"))).alias("plays"), *estimates),
        "plays",
    )


def frequent_songs(
    events: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return every (artist, song) pair with at least ``share`` of all plays, and none below ``share - error``.

    ``estimated_plays`` is accurate to within ``error / 2`` times the total play count. Runs in a single
    pass, with each task emitting a fixed-size sketch regardless of the number of distinct songs.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and less than the share")
    sketch_size = math.ceil(_SKETCH_ERROR / (error / 2))
    top_k = math.ceil(1 / (share - error))
    plays = filter_plays(events, "artist", "song").select(
        to_json(struct("artist", "song")).alias("item"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    partial_sketches = plays.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(item, {max(sketch_size, top_k)})").alias(
            "sketch"
        ),
        count("*").alias("plays"),
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max(sketch_size, top_k)})").alias(
            "sketch"
        ),
        F.sum("plays").alias("plays"),
    )
    items = merged.select(
        "plays", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    frequent_items = items.filter(col("count") >= col("plays") * (share - error / 2))
    parsed = frequent_items.select(
        from_json("item", "artist string, song string").alias("name"), "count"
    )
    return parsed.select(
        "name.artist", "name.song", col("count").alias("estimated_plays")
    )


def trip_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the trip count and p50, p90 and p99 durations per rider type, with rank error up to ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "tripduration", [percentile / 100 for percentile in percentiles], accuracy
    )
    columns = (
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        drop_nulls(trips, "tripduration")
        .groupBy("usertype")
        .agg(count("*").alias("trips"), *columns)
    )
