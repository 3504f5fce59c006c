"""File and folder utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, skipping empty ones."""
    return "/".join([folder.rstrip("/"), *(part.strip("/") for part in parts if part)])


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def list_underscore_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield files under ``folder`` that Spark's readers skip because a path component starts with ``_``.

    Paths are relative to ``folder`` and may be yielded more than once.
    """
    root = qualified(spark, folder)
    pattern = escape_glob(root)
    while _glob_statuses(spark, pattern):
        for path in glob_paths(spark, join_path(pattern, "_*")):
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            files = fs.listFiles(hadoop_path, True)
            while files.hasNext():
                yield files.next().getPath().toString().removeprefix(root).lstrip("/")
        pattern = join_path(pattern, "*")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class ManagedFolder:
    """A new folder created by this application. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._target = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._target):
            raise FileExistsError(path)
        self._system.mkdirs(self._target)

    def delete(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._target, True)

    def delete_on_exit(self) -> None:
        """Mark the folder for deletion on application exit."""
        self._system.deleteOnExit(self._target)


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
