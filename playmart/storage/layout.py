"""Repartitioning before writes to produce a small number of evenly sized, sorted files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from playmart.operators.numbering import sort_with_salt
from playmart.specs import Layout


def repartition_for_layout(
    df: DataFrame, layout: Layout, buckets: int = 1
) -> DataFrame:
    """Repartition by the layout's bucket columns, partition columns or sort key ranges.

    Unlike ``repartition``, the rebalance hint lets Spark split a skewed bucket or partition across tasks.
    """
    if layout.bucket_by:
        return df.hint("rebalance", buckets, *layout.bucket_by)
    if layout.partition_by:
        rebalanced_df = df.hint("rebalance", *layout.partition_by)
        return rebalanced_df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    if layout.sort_by:
        return sort_with_salt(df, layout.sort_by)
    return df


def bucket_number() -> Column:
    """Extract each row's bucket ID from its source file name in a bucketed table."""
    return regexp_extract("_metadata.file_name", r"_(\d+)\.[^_]*$", 1).cast("int")
