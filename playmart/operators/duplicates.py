"""Deduplication and per-key row selection."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from playmart.operators.conform import has_null, drop_nulls

# A deduplication task holds its rows in two hash tables, 40 MB each at 400 bytes per row.
_WIDE_ROWS_PER_TASK = 100_000


class GroupingSpec(NamedTuple):
    """A grouping of similar rows: those with equal ``key`` SQL expressions usually have equal ``shared`` columns."""

    key: Sequence[str]
    shared: Sequence[str]


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Column) -> DataFrame:
    """Return the full row with the smallest ``order_by`` value for each key. Null keys compare equal."""
    return _one_per_key(df, key, order_by, min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order_by: Column) -> DataFrame:
    """Return the full row with the largest ``order_by`` value for each key. Null keys compare equal."""
    return _one_per_key(df, key, order_by, max_by)


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based row number in ``place``.

    Spark applies window limits of up to 1,000 in each task before the shuffle, so a hot key shuffles
    only ``limit`` rows per task.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= limit)


def drop_exact_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows that are identical in every column.

    Conflicting rows with the same key are all kept, since there is no way to tell which is correct.
    Rows with a null in the key are also all kept, since they may describe different entities.
    """
    return drop_nulls(df, *key).distinct().unionByName(df.filter(has_null(key)))


def distinct_in_groups(
    df: DataFrame, grouping: GroupingSpec, rows_per_task: int = _WIDE_ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate like ``distinct``, with a smaller shuffle when each group's rows are stored close together.

    ``distinct`` spreads a group across partitions. Partitioning by group, with the shared columns first,
    lets those columns compress to almost nothing. An initial pass over the key counts the rows and finds
    the skewed groups that exceed ``rows_per_task`` (at most one per task). Those use a plain ``distinct``,
    which deduplicates map-side before the shuffle.
    """
    other_columns = [column for column in df.columns if column not in grouping.shared]
    grouped = df.select(
        F.hash(*map(expr, grouping.key)).alias("_group"),
        *grouping.shared,
        *other_columns,
    )
    skewed_group_expr = when(col("count") > rows_per_task, col("_group"))
    row_count, skewed_groups = (
        grouped.groupBy("_group")
        .count()
        .agg(F.sum("count"), collect_list(skewed_group_expr))
        .first()
    )
    num_partitions = max(
        ceil((row_count or 0) / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    is_skewed = col("_group").isin(skewed_groups)
    non_skewed = (
        grouped.filter(~is_skewed).repartition(num_partitions, "_group").distinct()
    )
    return non_skewed.unionByName(grouped.filter(is_skewed).distinct()).select(
        *df.columns
    )


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Column,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    selected = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), order_by).alias("_row")
    )
    return selected.select(
        *(column if column in key else f"_row.`{column}`" for column in df.columns)
    )
