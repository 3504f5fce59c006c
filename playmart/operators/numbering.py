"""Global sorting and ID generation without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    from_json,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    to_json,
)

from playmart.storage.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def sort_with_salt(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, salting the sort key to balance partition sizes.

    ``orderBy`` sends all rows with the same sort key to one task. Salting with the source partition ID
    reduces that skew and stays deterministic across task retries.
    """
    sort_keys = [asc_nulls_last(column) for column in order_by]
    salted_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "_origin"
    )
    return salted_df.drop("_origin").sortWithinPartitions(*sort_keys)


def with_sequential_id(
    df: DataFrame, id_column: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add consecutive IDs in ``order_by`` order, ascending with nulls last.

    The sorted rows are materialized once with their partition ID and row index. Only the partition
    row counts are collected, to compute the offsets that convert row indexes to global IDs.
    """
    row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
    indexed_df = materialize(
        sort_with_salt(df, order_by).withColumns(
            {"_part": spark_partition_id(), "_place": row_index}
        )
    )
    row_counts = dict(indexed_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<bigint>"), "_part")
    return indexed_df.select((offset + col("_place")).alias(id_column), *df.columns)


def with_surrogate_id(df: DataFrame, id_column: str, start: int = 0) -> DataFrame:
    """Add unique IDs of at least ``start``. IDs may have gaps and follow no particular order.

    Requires no shuffle. Sorting within partitions makes a retried task assign the same IDs, which
    keeps them unique when a downstream stage has already fetched part of the first attempt's output.
    """
    sorted_df = df.sortWithinPartitions(*df.columns)
    return sorted_df.select(
        (monotonically_increasing_id() + start).alias(id_column), "*"
    )


def stable_id(*columns: Column) -> Column:
    """Return a deterministic 32-character hash of the columns that distinguishes null from any string."""
    return md5(to_json(array(*(column.cast("string") for column in columns))))
