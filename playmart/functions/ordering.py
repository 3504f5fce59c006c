"""Sort keys for ``min_by`` and ``max_by``.

Selecting one row per key with these functions uses map-side aggregation, so a hot key shuffles only
one row per task. A window would sort all rows for that key in a single partition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, isnull, struct


def ascending_sort_key(*columns: str) -> Column:
    """Build a sort key that orders rows by the given columns, ascending with nulls last."""
    return _nulls_last({column: col(column) for column in columns})


def descending_sort_key(*columns: str) -> Column:
    """Build a sort key that orders rows by the given integer columns, descending with nulls last."""
    return _nulls_last({column: bitwise_not(column) for column in columns})


def _nulls_last(sort_exprs: dict[str, Column]) -> Column:
    fields = [
        (isnull(name).alias(f"no_{name}"), expr.alias(name))
        for name, expr in sort_exprs.items()
    ]
    return struct(*(field for pair in fields for field in pair))
