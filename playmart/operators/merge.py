"""Merge strategies for keyed loads: insert-or-ignore, upsert and delete.

Each takes the existing target rows and the incoming source rows, which have at most one row per key.
The target's key was never enforced, so its duplicate and null keys are preserved as is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from playmart.operators.joins import lookup_join


def filter_new_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target (null-safe). Appending them implements insert-or-ignore."""
    existing_keys = target.select(struct(*key).alias("_known")).distinct()
    return source.join(existing_keys, struct(*key) == col("_known"), "anti")


def upsert_columns(
    target: DataFrame, source: DataFrame, key: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Return the target with new keys inserted and only the ``update`` columns overwritten for existing keys."""
    changes = source.select(*key, struct(*update).alias("_change"))
    updated = lookup_join(target, changes, key, "left").withColumns(
        {
            name: when(isnull("_change"), col(name)).otherwise(col("_change")[name])
            for name in update
        }
    )
    return updated.drop("_change").unionByName(
        filter_new_rows(target, source, key), allowMissingColumns=True
    )


def upsert_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the target with each source row inserted, replacing all existing rows with the same key."""
    return delete_matching(target, source, key).unionByName(
        source, allowMissingColumns=True
    )


def delete_matching(
    target: DataFrame, keys_to_delete: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target without the rows whose key is in ``keys_to_delete``. Null keys never match."""
    return lookup_join(target, keys_to_delete, key, "anti")
