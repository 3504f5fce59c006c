"""Read source data as numbered lines: ``file_path``, ``line_no`` (1-based) and ``line_text``.

Every load starts from lines, so that each record can be traced to its source position and record
order does not depend on how Spark partitions the input. The *root* of a source is either

* a directory of UTF-8 text files, at any depth, with paths relative to it; or
* a *line archive*, whose name ends in ``.parquet``: a table with those three columns, which is the
  preferred way to store millions of small files.
"""

import re
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from playmart.operators.frames import empty_frame
from playmart.operators.joins import lookup_join, measured
from playmart.operators.numbering import sort_with_salt
from playmart.specs import TableSpec
from playmart.storage import folders
from playmart.storage.scratch import materialize

LINES = TableSpec(
    "lines", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)
POSITION_COLUMNS = ("file_path", "line_no")

JSON_EXTENSIONS = (".json",)
CSV_EXTENSIONS = (".csv", ".CSV")

_MAX_REPORTED_FILES = 20


def is_archive(root: str) -> bool:
    """Return whether the root is a line archive rather than a directory of text files."""
    return root.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, root: str, glob: str = "**", endings: Sequence[str] = ()
) -> DataFrame:
    """Read lines from files whose relative path matches ``glob``, limited to data files with ``endings`` if given.

    In the glob, ``*`` matches within one path segment and ``**`` matches across any number of them.
    Only the directory before the first wildcard is listed, or only that range of an archive is read.
    """
    prefix = glob.partition("*")[0]
    path_filter = is_data_file(endings) if endings else lit(True)
    if glob != "**":
        path_filter &= col("file_path").startswith(prefix) & col("file_path").rlike(
            rf"\A{_glob_to_regex(glob)}\z"
        )
    if is_archive(root):
        return ensure_parallelism(
            spark.read.schema(LINES.schema).parquet(root).filter(path_filter)
        )
    subdir = prefix.rpartition("/")[0]
    scan_dir = folders.join_path(root, subdir)
    if (
        subdir
        and folders.glob_paths(spark, root)
        and not folders.glob_paths(spark, scan_dir)
    ):
        return empty_frame(spark, LINES.columns)
    text_df = spark.read.option("recursiveFileLookup", True).text(scan_dir)
    check_no_skipped_files(spark, root, glob, endings)
    return add_line_numbers(add_file_metadata(text_df, root).filter(path_filter))


def read_json_lines(spark: SparkSession, root: str, glob: str = "**") -> DataFrame:
    """Read the JSON data files with :func:`read_lines`."""
    return read_lines(spark, root, glob, JSON_EXTENSIONS)


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV data files with :func:`read_lines`."""
    return read_lines(spark, root, endings=CSV_EXTENSIONS)


def check_no_skipped_files(
    spark: SparkSession, root: str, glob: str = "**", endings: Sequence[str] = ()
) -> None:
    """Raise if a directory has data files that Spark would silently skip because a name starts with ``_``."""
    subdir = glob.partition("*")[0].rpartition("/")[0]
    underscore_files = folders.list_underscore_files(
        spark, folders.join_path(root, subdir)
    )
    paths = (f"{subdir}/{path}".lstrip("/") for path in underscore_files)
    data_paths = (
        path
        for path in paths
        if path.endswith(tuple(endings) or JSON_EXTENSIONS + CSV_EXTENSIONS)
    )
    matching_paths = (
        path
        for path in data_paths
        if "/." not in f"/{path}" and re.fullmatch(_glob_to_regex(glob), path)
    )
    if skipped := sorted(set(islice(matching_paths, _MAX_REPORTED_FILES))):
        raise ValueError(
            f"Spark cannot read names that start with _; rename these under {root}: {', '.join(skipped)}"
        )


def read_listed_lines(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read lines from only the files at the given relative paths."""
    if not paths:
        return empty_frame(spark, LINES.columns)
    if is_archive(root):
        return (
            spark.read.schema(LINES.schema)
            .parquet(root)
            .filter(col("file_path").isin(*paths))
        )
    files = [folders.join_path(root, folders.escape_glob(path)) for path in paths]
    return add_line_numbers(add_file_metadata(spark.read.text(files), root))


def pack_archive(spark: SparkSession, root: str, archive: str) -> None:
    """Compact a directory of files into a new line archive, sorted so that a glob reads only the matching range."""
    if not is_archive(archive):
        raise ValueError(
            f"the name of a line archive ends in .parquet, unlike {archive!r}"
        )
    sort_with_salt(read_lines(spark, root), POSITION_COLUMNS).write.parquet(archive)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` of every source file without reading its contents."""
    if is_archive(root):
        return (
            spark.read.schema(LINES.schema).parquet(root).select("file_path").distinct()
        )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    check_no_skipped_files(spark, root)
    return files.select(_relative_path(spark, col("path"), root).alias("file_path"))


def is_data_file(endings: Sequence[str]) -> Column:
    """Return whether ``file_path`` has one of the given extensions and no hidden path segment."""
    path = col("file_path")
    is_hidden = path.startswith(".") | path.contains("/.")
    return (
        array_contains(
            array(*(path.endswith(extension) for extension in endings)), True
        )
        & ~is_hidden
    )


def add_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Add each line's file path and input split offset to a batch or streaming text scan."""
    # The path is a URI, so a plus sign must not be decoded as a space.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text_df.select(
        _relative_path(text_df.sparkSession, path, root).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of :func:`add_file_metadata`.

    One task reads each input split sequentially, so its lines get consecutive ids, and the line counts
    of the preceding splits give its offset. A large file is thus numbered in parallel without a sort.
    The ids are materialized because a second scan might split the files differently.
    """
    split_key = ["file_path", "split_start"]
    lines_with_ids = materialize(lines.withColumn("_id", monotonically_increasing_id()))
    split_stats = lines_with_ids.groupBy(*split_key).agg(
        count("*").alias("_lines"), F.max("_id").alias("_last_id")
    )
    last_line_no = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = measured(
        split_stats.select(*split_key, (last_line_no - col("_last_id")).alias("_shift"))
    )
    line_no = (col("_id") + col("_shift")).alias("line_no")
    return lookup_join(lines_with_ids, offsets, split_key).select(
        "file_path", line_no, "line_text"
    )


def ensure_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition a highly compressed archive that Spark would parse in too few tasks. Large ones are not shuffled."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, *POSITION_COLUMNS)
        if lines.rdd.getNumPartitions() * 2 <= parallelism
        else lines
    )


def _relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    """Make an absolute path relative to ``root``, regardless of how their URI schemes are written."""
    depth = len(
        [segment for segment in folders.qualified(spark, root).split("/") if segment]
    )
    return regexp_replace(path, rf"\A(?:[^/]+/+){{1,{depth}}}", "")


def _glob_to_regex(glob: str) -> str:
    wildcards = {"**": ".*", "*": "[^/]*"}
    return "(?s)" + "".join(
        wildcards.get(part, re.escape(part)) for part in re.split(r"(\*\*?)", glob)
    )
