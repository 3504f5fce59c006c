"""Merge-on-read upserts, stored alongside a table's base files until its next rewrite.

Each upsert is written to a numbered subfolder of the table location that Spark's table scan ignores.
Its rule file acts as a commit marker, making the upsert atomic. A rewrite creates a new version
folder with no pending upserts.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from playmart.operators.joins import lookup_join
from playmart.storage import folders

_UPSERTS_FOLDER = "_upserts"
_RULE_FILE = "_rule.json"


def add(
    folder: str, df: DataFrame, key: Sequence[str], newest_by: Sequence[str]
) -> None:
    """Write ``df`` as the next pending upsert for the table in ``folder``."""
    spark = df.sparkSession
    sequence_number = (
        len(folders.glob_paths(spark, folders.join_path(folder, _UPSERTS_FOLDER, "*")))
        + 1
    )
    path = folders.join_path(folder, _UPSERTS_FOLDER, f"{sequence_number:09}")
    df.withColumn("_upsert", lit(sequence_number)).write.parquet(path)
    folders.write_text(
        spark,
        folders.join_path(path, _RULE_FILE),
        json.dumps({"key": key, "newest_by": newest_by}),
    )


def list_pending_upserts(spark: SparkSession, folder_glob: str) -> list[str]:
    """List committed upsert paths under the table folders matching ``folder_glob``, oldest first."""
    rule_files = folders.glob_paths(
        spark, folders.join_path(folder_glob, _UPSERTS_FOLDER, "*", _RULE_FILE)
    )
    return [file.rpartition("/")[0] for file in rule_files]


def apply_upserts(base_df: DataFrame, upsert_paths: Sequence[str]) -> DataFrame:
    """Merge the upserts returned by :func:`list_pending_upserts` into the table's base rows."""
    spark = base_df.sparkSession
    merge_rule = json.loads(
        folders.read_text(spark, folders.join_path(upsert_paths[-1], _RULE_FILE))
    )
    key = merge_rule["key"]
    newest_by = merge_rule["newest_by"]
    base_df = base_df.withColumn("_upsert", lit(0))
    incoming_df = candidates_df = spark.read.schema(base_df.schema).parquet(
        *upsert_paths
    )
    if newest_by:
        candidates_df = incoming_df.unionByName(
            lookup_join(base_df, incoming_df, key, "semi", nulls_match=True)
        )
    window = Window.partitionBy(*key).orderBy(*map(desc, [*newest_by, "_upsert"]))
    latest_df = (
        candidates_df.withColumn("_rank", rank().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )
    return (
        lookup_join(base_df, incoming_df, key, "anti", nulls_match=True)
        .unionByName(latest_df)
        .drop("_upsert")
    )
