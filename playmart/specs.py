"""Specification types for input records and stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self


class Field(NamedTuple):
    """A field of an input record: its source key, target column and data type."""

    key: str
    column: str
    type: str = "string"


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioning, bucketing and sort order."""

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, constraints and layout.

    Parquet enforces no constraints, so ``key``, ``required`` and ``foreign_keys`` (column to table)
    are used by merges and validated by the data quality checks.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    layout: Layout = Layout()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )

    def named(self, name: str) -> Self:
        """Return a copy with the given table name."""
        return replace(self, name=name)

    def requiring(self, *columns: str) -> Self:
        """Return a copy with the required columns replaced."""
        return replace(self, required=columns)

    def with_columns(self, **columns: str) -> Self:
        """Return a copy with columns added or their types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def laid_out(self, **layout: tuple[str, ...]) -> Self:
        """Return a copy with a new :class:`Layout`."""
        return replace(self, layout=Layout(**layout))


class Star(NamedTuple):
    """Table specs for the star schema: the fact table and its four dimensions."""

    songplays: TableSpec
    users: TableSpec
    songs: TableSpec
    artists: TableSpec
    time: TableSpec

    @property
    def dimensions(self) -> tuple[TableSpec, ...]:
        """The dimension table specs."""
        return self[1:]

    def prefixed(self, prefix: str) -> "Star":
        """Return a copy with ``prefix`` prepended to every table name."""

        def add_prefix(spec: TableSpec) -> TableSpec:
            foreign_keys = {
                column: prefix + table for column, table in spec.foreign_keys.items()
            }
            return replace(spec, name=prefix + spec.name, foreign_keys=foreign_keys)

        return Star(*map(add_prefix, self))

    def clustered(self) -> "Star":
        """Return a copy with the fact table bucketed by ``song_id`` and each dimension sorted by its key."""
        fact = self.songplays.laid_out(bucket_by=("song_id",), sort_by=("song_id",))
        return Star(
            fact, *(spec.laid_out(sort_by=spec.key) for spec in self.dimensions)
        )
