"""Table definitions, loaded from the catalog or from a JSON sidecar file."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Self

from playmart.specs import Layout, TableSpec

# Spark records a sort order only for bucketed tables, so it is also stored in this table option.
SORT_OPTION = "sort_by"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, layout and bucket count."""

    spec: TableSpec
    buckets: int

    @classmethod
    def from_catalog(
        cls, metadata: dict, columns: dict[str, str], default_buckets: int
    ) -> Self:
        """Build a definition from the output of ``DESCRIBE TABLE EXTENDED ... AS JSON``."""
        sort_by = metadata.get("storage_properties", {}).get(SORT_OPTION)
        layout = Layout(
            partition_by=tuple(metadata.get("partition_columns", ())),
            bucket_by=tuple(metadata.get("bucket_columns", ())),
            sort_by=tuple(
                sort_by.split(",") if sort_by else metadata.get("sort_columns", ())
            ),
        )
        spec = TableSpec(metadata["table_name"], columns, layout=layout)
        return cls(spec, metadata.get("num_buckets", default_buckets))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a definition produced by :meth:`to_json`."""
        payload = json.loads(text)
        layout = Layout(
            **{name: tuple(columns) for name, columns in payload["layout"].items()}
        )
        return cls(
            TableSpec(payload["name"], payload["columns"], layout=layout),
            payload["buckets"],
        )

    def to_json(self) -> str:
        """Serialize to JSON. Two tables have identical JSON if and only if their files are interchangeable."""
        spec = self.spec
        payload = {
            "name": spec.name,
            "columns": spec.columns,
            "layout": asdict(spec.layout),
            "buckets": self.buckets,
        }
        return json.dumps(payload, indent=2)

    def to_ddl(self) -> str:
        """Return the DDL clauses that follow the table name in ``CREATE TABLE``."""
        layout = self.spec.layout
        clauses = [
            f"({self.spec.schema}) USING parquet OPTIONS ({SORT_OPTION} '{','.join(layout.sort_by)}')"
        ]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({quote_columns(layout.partition_by)})")
        if layout.bucket_by:
            sort_sql = (
                f"SORTED BY ({quote_columns(layout.sort_by)})" if layout.sort_by else ""
            )
            clauses.append(
                f"CLUSTERED BY ({quote_columns(layout.bucket_by)}) {sort_sql} INTO {self.buckets:d} BUCKETS"
            )
        return " ".join(clauses)


def quote_columns(columns: Iterable[str]) -> str:
    """Format column names as a backtick-quoted, comma-separated SQL list."""
    return ", ".join(f"`{column}`" for column in columns)
