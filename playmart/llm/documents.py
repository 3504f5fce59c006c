"""Helpers for applying filtering and replication decisions to the documents table.

Operators work on a few numeric columns per document to avoid shuffling the text. Their decisions are
joined back on ``doc_id`` and :func:`row_key`, so ids may be null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from playmart.operators.joins import lookup_join, measured

IDENTITY_COLUMNS = ("doc_id", "row_key")

_CONTENT_COLUMNS = ("doc_id", "text", "lang", "source")


def row_key(docs: DataFrame) -> Column:
    """Return a content hash that distinguishes rows with the same ``doc_id`` but different text, language or source."""
    hash_columns = [name for name in _CONTENT_COLUMNS if name in docs.columns]
    return xxhash64(*hash_columns, *map(isnull, hash_columns)).alias("row_key")


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` and ``row_key`` are in ``rejected``, preserving all columns."""
    rejected_keys = measured(
        rejected.select(*IDENTITY_COLUMNS).distinct().withColumn("rejected", lit(True))
    )
    joined = lookup_join(
        _nest_with_identity(docs),
        rejected_keys,
        IDENTITY_COLUMNS,
        "left",
        nulls_match=True,
    )
    return joined.filter(isnull("rejected")).select("row.*")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Replicate each document the requested number of times, preserving all columns.

    ``decisions`` has one row per row of ``docs``. ``num_copies`` is an aggregate expression over each
    group of duplicate rows in ``decisions`` that gives the number of copies to output.
    """
    counts = decisions.groupBy(*IDENTITY_COLUMNS).agg(
        count("*").alias("present"), num_copies.cast("long").alias("wanted")
    )
    changed_counts = measured(counts.filter(col("present") != col("wanted")))
    joined = lookup_join(
        _nest_with_identity(docs),
        changed_counts,
        IDENTITY_COLUMNS,
        "left",
        nulls_match=True,
    )
    is_duplicate = coalesce(col("present") > 1, lit(False))
    if not changed_counts.filter(is_duplicate).isEmpty():
        joined = joined.filter(~is_duplicate).unionByName(
            joined.filter(is_duplicate).dropDuplicates(list(IDENTITY_COLUMNS))
        )
    target_count = coalesce("wanted", lit(1))
    return (
        joined.filter(target_count > 0)
        .select("row", explode(sequence(lit(1), target_count)))
        .select("row.*")
    )


def _nest_with_identity(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its identity columns to avoid column name collisions."""
    return docs.select("doc_id", row_key(docs), struct("*").alias("row"))
