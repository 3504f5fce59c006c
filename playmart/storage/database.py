"""Versioned Parquet tables in a Spark catalog database."""

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.conform import conform_to_schema
from playmart.operators.frames import empty_frame
from playmart.specs import TableSpec
from playmart.storage import folders, upserts
from playmart.storage.definition import TableDefinition
from playmart.storage.layout import repartition_for_layout
from playmart.storage.scratch import scratch_folder

DEFAULT_BUCKETS = 8

_NEXT_SUFFIX = "__next"
_DRAFT_SUFFIX = "__draft"
_DEFINITION_FILE = "_definition.json"
_COMMITS_FOLDER = "_commits"


class Database:
    """A catalog database whose tables can be rewritten while they are being read.

    Plain Parquet does not support ``MERGE`` or ``DELETE``, so rewrites are copy-on-write: each version
    goes to ``<location>/<table>/<write timestamp>`` and the catalog is updated once the write completes.
    An interrupted job leaves the previous version intact. Versions from earlier runs are never
    deleted; :meth:`superseded_folders` lists them for a retention job. Each table supports only
    one writer at a time.

    The database is created if it does not exist. ``buckets`` is the bucket count for new bucketed
    tables. Joins run one task per bucket, so use about one bucket per gigabyte of the largest table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.name = _validate_name(name)
        self.buckets = buckets or DEFAULT_BUCKETS
        self._own_folders: dict[str, list[folders.ManagedFolder]] = defaultdict(list)
        self._partition_locks: dict[str, threading.Lock] = {}
        self._held_back: dict[str, str] | None = None
        database_exists = spark.catalog.databaseExists(name)
        if location:
            path = folders.qualified(spark, location)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION :path", {"path": path}
            )
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        self.location = spark.catalog.getDatabase(name).locationUri
        if database_exists:
            self._finish_interrupted_renames()
        else:
            self._register_stored_tables()
        self._publish_committed()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary database on shared storage. Its files are deleted on application exit."""
        return cls(spark, f"scratch_{uuid.uuid4().hex}", scratch_folder(spark))

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.name}`.`{_validate_name(table)}`"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        """Read the table with its pending upserts applied."""
        base_df = self._stored(table)
        upsert_paths = self._pending_upserts(table)
        return upserts.apply_upserts(base_df, upsert_paths) if upsert_paths else base_df

    def tables(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, skipping tables that do not exist."""
        return {table: self.table(table) for table in tables if self.exists(table)}

    def refresh(self, *tables: str) -> None:
        """Refresh cached table metadata to pick up writes from other applications."""
        for table in tables:
            self.spark.catalog.refreshTable(self.qualified(table))

    def count(self, table: str) -> int | None:
        """Return the row count, or None if the table does not exist."""
        return self.table(table).count() if self.exists(table) else None

    def has_pending_upserts(self, table: str) -> bool:
        """Return whether the table has upserts not yet merged into its base files."""
        return bool(self._pending_upserts(table))

    def describe(self, table: str) -> dict:
        """Return the table's catalog metadata."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
            ).collect()[0][0]
        )

    def definition(self, table: str) -> TableDefinition:
        """Return the stored table's schema, layout and bucket count."""
        return TableDefinition.from_catalog(
            self.describe(table), dict(self._stored(table).dtypes), self.buckets
        )

    def create_missing(self, *specs: TableSpec) -> None:
        """Create an empty table for each spec whose table does not exist."""
        self.recreate(*(spec for spec in specs if not self.exists(spec.name)))

    def recreate(self, *specs: TableSpec) -> None:
        """Create empty tables from the specs, replacing any existing tables."""
        for spec in specs:
            self._switch_to(TableDefinition(spec, self.buckets), None)

    def clone_empty(self, table: str, clone_name: str) -> TableSpec:
        """Create or replace ``clone_name`` as an empty table with the schema and layout of ``table``."""
        definition = self.definition(table)
        self._switch_to(
            TableDefinition(definition.spec.named(clone_name), definition.buckets), None
        )
        return definition.spec.named(clone_name)

    def add_missing_columns(self, spec: TableSpec) -> None:
        """Add columns from ``spec`` that are missing from the table. They are null in existing rows."""
        existing = self._stored(spec.name).columns
        if missing := [
            f"`{column}` {dtype}"
            for column, dtype in spec.columns.items()
            if column not in existing
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(spec.name)} ADD COLUMNS ({', '.join(missing)})"
            )
            self._save(self.definition(spec.name), self._folder(spec.name))

    def attach(self, spec: TableSpec, path: str) -> None:
        """Register existing Parquet files as a table, without copying them."""
        self._register(
            spec.name,
            TableDefinition(spec, self.buckets),
            folders.qualified(self.spark, path),
        )

    def append(self, spec: TableSpec, df: DataFrame, new_keys: bool = False) -> None:
        """Append rows without checking keys. An existing table keeps its layout; a missing one is created.

        Pending upserts would mask appended rows with the same key, so a table with pending upserts is
        rewritten unless the caller sets ``new_keys`` to guarantee that every key is new.
        """
        self.create_missing(spec)
        target = self.definition(spec.name)
        if not new_keys and self._pending_upserts(spec.name):
            self._switch_to(
                target,
                self.table(spec.name).unionByName(
                    _align_to_stored_schema(df, spec, target.spec)
                ),
            )
            return
        output_df = repartition_for_layout(
            _align_to_stored_schema(df, spec, target.spec),
            target.spec.layout,
            target.buckets,
        )
        with self._writing(spec.name, df.sparkSession):
            output_df.write.insertInto(self.qualified(spec.name))

    def upsert(
        self, spec: TableSpec, df: DataFrame, newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert ``df`` using null-safe key matching, without scanning the table.

        With ``newest_by``, a row is replaced only if the incoming row is greater or equal on those columns.
        Upserts are merge-on-read: :meth:`table` applies them, but SQL queries see them only after compaction.
        """
        if not self._file_count(spec.name):
            self.rewrite(spec, df)
            return
        if not self._is_own(spec.name):
            self.rewrite(spec, self.table(spec.name))
        upserts.add(
            self._folder(spec.name),
            _align_to_stored_schema(df, spec, self.definition(spec.name).spec),
            spec.key,
            newest_by,
        )

    def rewrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with ``df``, preserving its layout. ``df`` may read from the same table."""
        definition = self.definition(spec.name)
        self._switch_to(definition, _align_to_stored_schema(df, spec, definition.spec))

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Create or replace the table defined by ``spec`` with the contents of ``df``."""
        self._switch_to(
            TableDefinition(spec, self.buckets), conform_to_schema(df, spec)
        )

    def replace_partition(self, spec: TableSpec, value: str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``. The table must have exactly one partition column."""
        (partition_column,) = spec.layout.partition_by
        overwrite_sql = f"INSERT OVERWRITE {self.qualified(spec.name)} PARTITION (`{partition_column}` = :value)"
        data_df = df.select(
            *(name for name in spec.columns if name != partition_column)
        )
        # Serialize writes because all partitions of a table share one temporary folder.
        with self._partition_locks.setdefault(spec.name, threading.Lock()):
            self.create_missing(spec)
            with self._writing(spec.name, df.sparkSession):
                df.sparkSession.sql(
                    f"{overwrite_sql} BY NAME SELECT * FROM {{rows}}",
                    {"value": value},
                    rows=data_df,
                )

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all table replacements and rewrites in the block as one transaction on exit.

        New version folders are listed in a commit record before any is published. Interrupted publishing
        resumes when the database is next opened or the next transaction begins.
        """
        self._publish_committed()
        self._held_back = staged_versions = {}
        try:
            yield
        finally:
            self._held_back = None
        if staged_versions:
            commit_path = folders.join_path(
                self.location, _COMMITS_FOLDER, _new_version()
            )
            folders.write_text(
                self.spark, f"{commit_path}.json", json.dumps(staged_versions)
            )
            folders.write_text(self.spark, f"{commit_path}.committed", "")
            self._publish_committed()

    def remember(self, table: str, name: str, value: int) -> None:
        """Cache a statistic for the table's current files, such as the maximum ID, in a sidecar file."""
        if self._is_own(table):
            folders.write_text(
                self.spark,
                self._note_file(table, name),
                f"{value} {self._file_count(table)} files",
            )

    def recall(self, table: str, name: str) -> int | None:
        """Return the value cached by :meth:`remember`, or None if missing or invalidated by an append or rewrite."""
        sidecar_path = self._note_file(table, name)
        if not folders.is_file(self.spark, sidecar_path):
            return None
        value, _, fingerprint = folders.read_text(self.spark, sidecar_path).partition(
            " "
        )
        return int(value) if fingerprint == f"{self._file_count(table)} files" else None

    def superseded_folders(self) -> list[str]:
        """List old version folders that are no longer referenced by any table."""
        active_folders = {self._folder(table) for table in self._table_names()}
        return [
            folder
            for folder in self._complete_folders()
            if folder not in active_folders
        ]

    def _stored(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _folder(self, table: str) -> str:
        return self.describe(table)["location"]

    def _is_own(self, table: str) -> bool:
        """Return whether the table is in one of this database's version folders rather than an attached path."""
        return self._folder(table) in folders.glob_paths(
            self.spark, self._versions(table)
        )

    def _versions(self, table: str) -> str:
        return folders.join_path(self.location, table.lower(), "v*")

    def _file_count(self, table: str) -> int:
        return len(self._stored(table).inputFiles())

    def _note_file(self, table: str, name: str) -> str:
        return folders.join_path(self._folder(table), f"_{name}.txt")

    def _pending_upserts(self, table: str) -> list[str]:
        # Most tables have no upserts, and a file listing is faster than a catalog lookup, so check all versions first.
        all_upserts = upserts.list_pending_upserts(self.spark, self._versions(table))
        return all_upserts and upserts.list_pending_upserts(
            self.spark, self._folder(table)
        )

    @contextmanager
    def _writing(self, table: str, session: SparkSession) -> Iterator[None]:
        """Sync cached file listings across sessions around a write; micro-batches run in a separate session."""
        if session is not self.spark:
            session.catalog.refreshTable(self.qualified(table))
        yield
        if session is not self.spark:
            self.refresh(table)

    def _switch_to(self, definition: TableDefinition, df: DataFrame | None) -> None:
        """Write a new table version and publish it only after the write completes."""
        name = _validate_name(definition.spec.name)
        folder = folders.ManagedFolder(
            self.spark, folders.join_path(self.location, name.lower(), _new_version())
        )
        if df is not None:
            self._write(definition, df, folder.path)
        if self._held_back is not None and df is not None:
            self._held_back[folder.path] = definition.to_json()
            return
        self._publish(definition, folder.path)
        # Retain the previous version for in-flight readers.
        self._own_folders[name].append(folder)
        while len(self._own_folders[name]) > 2:
            self._own_folders[name].pop(0).delete()

    def _write(self, definition: TableDefinition, df: DataFrame, folder: str) -> None:
        layout = definition.spec.layout
        writer = repartition_for_layout(
            df, layout, definition.buckets
        ).write.partitionBy(*layout.partition_by)
        if not layout.bucket_by:
            writer.parquet(folder, "append")
            return
        # Bucketed writes require a catalog table. Use an external table so that dropping it keeps the files.
        temp_table = self.qualified(definition.spec.name + _DRAFT_SUFFIX)
        writer = writer.bucketBy(definition.buckets, *layout.bucket_by)
        self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
        (writer.sortBy(*layout.sort_by) if layout.sort_by else writer).saveAsTable(
            temp_table, "parquet", path=folder
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _publish(self, definition: TableDefinition, folder: str) -> None:
        """Point a table at a fully written folder, in a single catalog update if its definition is unchanged."""
        name = definition.spec.name
        table = self.qualified(name)
        next_table = self.qualified(name + _NEXT_SUFFIX)
        self._save(definition, folder)
        if not self.exists(name):
            self._register(name, definition, folder)
        elif (
            self.definition(name).to_json() == definition.to_json()
            and not definition.spec.layout.partition_by
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": folder}
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {next_table}")
            self._register(name + _NEXT_SUFFIX, definition, folder)
            self.spark.sql(f"DROP TABLE {table}")
            self.spark.sql(f"ALTER TABLE {next_table} RENAME TO {table}")

    def _publish_committed(self) -> None:
        """Publish the latest commit if it is still unpublished. Earlier commits are always published already."""
        for marker in folders.glob_paths(
            self.spark, folders.join_path(self.location, _COMMITS_FOLDER, "*.committed")
        )[-1:]:
            commit_path = marker.removesuffix(".committed")
            if not folders.is_file(self.spark, f"{commit_path}.published"):
                for folder, definition_json in json.loads(
                    folders.read_text(self.spark, f"{commit_path}.json")
                ).items():
                    self._publish(TableDefinition.from_json(definition_json), folder)
                folders.write_text(self.spark, f"{commit_path}.published", "")

    def _register(self, table: str, definition: TableDefinition, folder: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} {definition.to_ddl()} LOCATION :at",
            {"at": folder},
        )
        if definition.spec.layout.partition_by and folders.glob_paths(
            self.spark, folders.join_path(folder, "*=*")
        ):
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _save(self, definition: TableDefinition, folder: str) -> None:
        folders.write_text(
            self.spark,
            folders.join_path(folder, _DEFINITION_FILE),
            definition.to_json(),
        )

    def _table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return [table.tableName for table in tables if not table.isTemporary]

    def _complete_folders(self) -> list[str]:
        definition_files = folders.glob_paths(
            self.spark, folders.join_path(self.location, "*/v*", _DEFINITION_FILE)
        )
        return [file.rpartition("/")[0] for file in definition_files]

    def _finish_interrupted_renames(self) -> None:
        """Complete table swaps interrupted between dropping the old table and renaming its replacement."""
        tables = self._table_names()
        for next_table in tables:
            table = next_table.removesuffix(_NEXT_SUFFIX)
            if table not in tables:
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(next_table)} RENAME TO {self.qualified(table)}"
                )

    def _register_stored_tables(self) -> None:
        """Re-register tables from earlier runs, for sessions without a persistent metastore."""
        latest_folders = {
            folder.split("/")[-2]: folder for folder in self._complete_folders()
        }
        for table, folder in latest_folders.items():
            definition_json = folders.read_text(
                self.spark, folders.join_path(folder, _DEFINITION_FILE)
            )
            self._register(table, TableDefinition.from_json(definition_json), folder)


def _align_to_stored_schema(
    df: DataFrame, spec: TableSpec, stored_spec: TableSpec
) -> DataFrame:
    """Conform ``df`` to the stored schema. Columns not declared in ``spec`` are filled with nulls if absent."""
    extra_columns = {
        column: dtype
        for column, dtype in stored_spec.columns.items()
        if column not in spec.columns
    }
    if extra_columns:
        df = df.unionByName(
            empty_frame(df.sparkSession, extra_columns), allowMissingColumns=True
        )
    return conform_to_schema(df, stored_spec)


def _new_version() -> str:
    return f"v{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name
