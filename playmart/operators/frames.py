"""Helpers for creating small DataFrames and unioning large ones."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from playmart.operators.duplicates import GroupingSpec, distinct_in_groups


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in schema.items()))
        .limit(0)
    )


def report_frame(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small report DataFrame from literals, so that no Python worker is needed."""
    structs = [
        struct(
            *(
                lit(value).cast(dtype).alias(name)
                for value, (name, dtype) in zip(row, schema.items())
            )
        )
        for row in rows
    ]
    if not structs:
        return empty_frame(spark, schema)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_all(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def union_distinct(
    batches: Iterable[DataFrame], grouping: GroupingSpec | None = None
) -> DataFrame:
    """Union batches that may overlap and drop duplicate rows.

    ``grouping`` never changes the result. It reduces the shuffle size for wide rows, at the cost of an
    extra pass over their key.
    """
    combined = union_all(batches)
    return distinct_in_groups(combined, grouping) if grouping else combined.distinct()


def union_labelled(label_column: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union named batches, prepending a ``label_column`` that holds each row's batch name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in batches.items()
    )
