"""Intermediate results materialized in the cluster's shared checkpoint folder.

Materializing a result protects it from executor loss, truncates the lineage of iterative jobs,
and gives the optimizer accurate size statistics.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.storage.folders import ManagedFolder, join_path

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by files in a :func:`scratch_folder`."""
    return _written(rows, scratch_folder(rows.sparkSession))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark)
    with scratch_scope():
        return _written(job(), path)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when its :func:`scratch_scope` or the application exits."""
    folder = ManagedFolder(
        spark, join_path(_get_scratch_root(spark), f"playmart-{uuid.uuid4().hex}")
    )
    if (scoped_folders := _scope.get()) is None:
        folder.delete_on_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch folders created in the block and delete them on exit."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.delete()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return join_path(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
