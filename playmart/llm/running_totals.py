"""Compute global running totals without moving all rows to a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    from_json,
    get,
    lit,
    spark_partition_id,
)

from playmart.operators.numbering import sort_with_salt
from playmart.storage.scratch import materialize


def with_running_totals(
    df: DataFrame, order_cols: Sequence[str], sum_cols: Mapping[str, str]
) -> tuple[DataFrame, dict[str, float]]:
    """Return ``df`` with running totals ordered by ``order_cols`` (ascending, nulls last), and the grand totals.

    ``sum_cols`` maps each output column to the input column it sums, up to and including the current row.
    Rows are sorted into balanced range partitions and materialized once; only the per-partition sums are
    collected to the driver.
    """
    partitioned_df = materialize(
        sort_with_salt(df, order_cols).withColumn("_slice", spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_slice").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    partition_sums = {row["_slice"]: row for row in sums_df.collect()}
    partition_window = Window.partitionBy("_slice").orderBy(
        *map(asc_nulls_last, order_cols)
    )
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    running_totals, grand_totals = {}, {}
    for name, dtype in sums_df.drop("_slice").dtypes:
        ordered_sums = (
            partition_sums[index][name] if index in partition_sums else 0
            for index in range(max(partition_sums, default=-1) + 1)
        )
        *partition_offsets, grand_totals[name] = accumulate(ordered_sums, initial=0)
        offset = get(
            from_json(lit(json.dumps(partition_offsets)), f"array<{dtype}>"), "_slice"
        )
        running_totals[name] = offset + F.sum(sum_cols[name]).over(cumulative_window)
    return partitioned_df.withColumns(running_totals).drop("_slice"), grand_totals
