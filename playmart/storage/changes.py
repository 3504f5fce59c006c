"""Idempotent insert, upsert and delete operations on keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators import merge
from playmart.specs import TableSpec
from playmart.storage.database import Database


def insert_ignore(db: Database, spec: TableSpec, incoming_df: DataFrame) -> None:
    """Append rows whose key is not already in the table. Only the table's key columns are read."""
    db.create_missing(spec)
    db.append(
        spec,
        merge.filter_new_rows(db.table(spec.name), incoming_df, spec.key),
        new_keys=True,
    )


def upsert_columns(
    db: Database, spec: TableSpec, incoming_df: DataFrame, update: Sequence[str]
) -> None:
    """Insert rows with new keys and update only the ``update`` columns for existing keys."""
    if db.exists(spec.name):
        db.rewrite(
            spec,
            merge.upsert_columns(db.table(spec.name), incoming_df, spec.key, update),
        )
    else:
        db.replace(spec, incoming_df)


def upsert_rows(db: Database, spec: TableSpec, incoming_df: DataFrame) -> None:
    """Insert rows with new keys and replace entire rows for existing keys."""
    if db.exists(spec.name):
        db.rewrite(spec, merge.upsert_rows(db.table(spec.name), incoming_df, spec.key))
    else:
        db.replace(spec, incoming_df)


def delete_keys(db: Database, spec: TableSpec, keys_df: DataFrame) -> None:
    """Delete rows whose key appears in ``keys_df``. Rows with a null key are retained."""
    db.rewrite(spec, merge.delete_matching(db.table(spec.name), keys_df, spec.key))
