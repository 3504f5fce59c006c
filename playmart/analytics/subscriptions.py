"""Subscription level history (SCD Type 2), which the users table does not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from playmart.functions.times import from_epoch_millis
from playmart.operators.conform import drop_nulls
from playmart.operators.numbering import sort_with_salt
from playmart.star.events import EVENT_ORDER
from playmart.storage.scratch import materialize


def user_level_history(events: DataFrame, rows_per_slice: int = 20_000) -> DataFrame:
    """Return each user's numbered subscription periods. Each ends when the next begins; the last is open-ended.

    A window partitioned by user would send all events of a hot key, such as a shared account, to one task.
    To avoid this skew, the sorted log is split into bounded slices, level changes are detected within
    each slice, and a user's slices are merged using one summary row per slice.
    """
    columns = ("user_id", *EVENT_ORDER, "level")
    sorted_events = sort_with_salt(
        drop_nulls(events, "user_id", "ts", "level").select(*columns), columns
    )
    sliced = sorted_events.withColumn(
        "slice", expr(f"monotonically_increasing_id() DIV {rows_per_slice:d}")
    )

    slice_window = Window.partitionBy("user_id", "slice").orderBy(
        *map(asc_nulls_last, columns[1:])
    )
    changes = sliced.withColumn(
        "changed", ~lag("level").over(slice_window).eqNullSafe(col("level"))
    ).filter("changed")
    numbered = changes.withColumns(
        {
            "run_no": row_number().over(slice_window),
            "next_ts": lead("ts").over(slice_window),
        }
    )
    runs = materialize(
        numbered.select("user_id", "slice", "run_no", "level", "ts", "next_ts")
    )

    periods = runs.join(_slice_boundaries(runs), ["user_id", "slice"]).filter(
        col("run_no") > col("carried_over")
    )
    return periods.select(
        "user_id",
        (col("periods_before") + col("run_no") - col("carried_over"))
        .cast("int")
        .alias("period_no"),
        "level",
        from_epoch_millis(col("ts")).alias("valid_from"),
        from_epoch_millis(coalesce("next_ts", "next_period_ts")).alias("valid_to"),
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the boundary metadata needed to merge periods across a user's slices.

    ``carried_over`` is 1 if the slice's first run continues the previous slice's last run. ``periods_before``
    counts periods started in earlier slices, and ``next_period_ts`` is the first period start in a later slice.
    """
    slices = runs.groupBy("user_id", "slice").agg(
        count("*").alias("runs"),
        min_by(struct("level", "ts", "next_ts"), "run_no").alias("first"),
        max_by("level", "run_no").alias("last_level"),
    )
    asc_window = Window.partitionBy("user_id").orderBy("slice")
    desc_window = Window.partitionBy("user_id").orderBy(desc("slice"))
    is_continuation = lag("last_level").over(asc_window).eqNullSafe(col("first.level"))
    new_period_count = col("runs") - col("carried_over")
    first_period_ts = when(col("carried_over") == 0, col("first.ts")).otherwise(
        col("first.next_ts")
    )
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return slices.withColumn("carried_over", is_continuation.cast("int")).select(
        "user_id",
        "slice",
        "carried_over",
        (F.sum(new_period_count).over(asc_window) - new_period_count).alias(
            "periods_before"
        ),
        F.min(first_period_ts).over(later_slices_window).alias("next_period_ts"),
    )
