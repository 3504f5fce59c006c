"""Repartitioning based on estimated workload."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 250_000


def repartition_by_workload(
    rows: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into enough partitions to bound each task's share of ``estimated_rows``.

    Adaptive query execution (AQE) coalesces partitions by compressed size, a poor estimate of how many
    rows a task will explode or aggregate. An explicit partition count prevents this coalescing.
    """
    num_partitions = max(
        ceil(estimated_rows / _ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)
