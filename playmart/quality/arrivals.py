"""Metrics on late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from playmart.functions.times import utc_date
from playmart.operators.conform import drop_nulls


def summarize_late_arrivals(events: DataFrame) -> DataFrame:
    """Return the event count, late count, maximum delay and number of log dates per UTC event date.

    An event is late if it arrived in a later day's log. Reports built before ``max_delay_days``
    had elapsed need a backfill.
    """
    arrival_counts = (
        drop_nulls(events, "ts")
        .groupBy(utc_date(col("ts")).alias("event_date"), "log_date")
        .count()
    )
    delay_days = datediff("log_date", "event_date")
    return arrival_counts.groupBy("event_date").agg(
        F.sum("count").alias("event_count"),
        F.sum(when(delay_days > 0, col("count")).otherwise(0)).alias("late_count"),
        F.max(delay_days).alias("max_delay_days"),
        count("log_date").alias("log_days"),
    )
