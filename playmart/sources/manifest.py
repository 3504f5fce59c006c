"""Manifests: explicit lists of the files that a load should read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from playmart.sources.lines import JSON_EXTENSIONS, is_data_file, list_files

# A manifest is a single JSON document intended for trial loads. Full loads read the source root instead.
MAX_ENTRIES = 100_000


def list_first_files(spark: SparkSession, root: str, count: int) -> DataFrame:
    """List the first ``count`` JSON data files in path order, each as a ``url`` relative to the root."""
    if not 0 <= count <= MAX_ENTRIES:
        raise ValueError(
            f"a manifest lists between 0 and {MAX_ENTRIES} files, not {count}"
        )
    files = (
        list_files(spark, root)
        .filter(is_data_file(JSON_EXTENSIONS))
        .orderBy("file_path")
        .limit(count)
    )
    return files.select(col("file_path").alias("url"))


def write_manifest(files: DataFrame, path: str) -> None:
    """Write the result of :func:`list_first_files` as one document, ``{"entries": [{"url": ...}, ...]}``."""
    files.agg(sort_array(collect_list(struct("url"))).alias("entries")).write.json(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest's entries as ``file_no`` and ``url`` columns."""
    manifest = spark.read.schema("entries array<struct<url: string>>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    entries = manifest.select(posexplode("entries.url").alias("position", "url"))
    return entries.select((col("position") + 1).alias("file_no"), "url")


def collect_manifest_paths(manifest: DataFrame) -> list[str]:
    """Collect the paths returned by :func:`read_manifest` to the driver."""
    paths = [entry.url for entry in manifest.take(MAX_ENTRIES + 1)]
    if len(paths) > MAX_ENTRIES:
        raise ValueError(f"a manifest lists at most {MAX_ENTRIES} files")
    return paths
