"""Row cleaning and schema enforcement."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from playmart.errors import DataQualityError
from playmart.functions.text import blank_to_null
from playmart.specs import TableSpec

_BOUNDED_TEXT = re.compile(r"varchar\((\d+)\)")
_FLOAT_TYPES = ("float", "double")


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns (all by default). The string "NaN" is a valid value."""
    dtypes = dict(df.dtypes)
    for name in dtypes if columns is None else columns:
        value = col(f"`{name}`")
        df = df.filter(
            value.isNotNull() & ~isnan(value)
            if dtypes[name] in _FLOAT_TYPES
            else value.isNotNull()
        )
    return df


def has_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, map(isnull, columns), lit(False))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace blank values with null in every string column."""
    return df.withColumns(
        {
            name: blank_to_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, strict: bool = False
) -> DataFrame:
    """Select the columns in ``spec`` and cast them to their declared types.

    With ``strict``, a null in a required column fails whichever job reads that row, so validation
    needs no extra pass over the data.
    """
    typed = df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in spec.columns.items()
        )
    )
    if not (strict and spec.required):
        return typed
    missing = null_required_columns(spec)
    error_message = concat(
        lit(f"{spec.name} has a row without required columns: "), missing
    )
    # Make the filter nondeterministic to prevent predicate pushdown. If pushed below a join, the
    # assertion would fail on rows that the join was going to drop.
    pushdown_barrier = spark_partition_id() >= 0
    return typed.filter(
        assert_true(missing.isNull() & pushdown_barrier, error_message).isNull()
    )


def validate_schema(df: DataFrame, spec: TableSpec) -> None:
    """Validate eagerly, raising if a declared column is missing or mistyped, or a required column contains a null."""
    if mismatched := [
        f"{name} {dtype}"
        for name, dtype in spec.columns.items()
        if (name, dtype) not in df.dtypes
    ]:
        raise DataQualityError(f"{spec.name} lacks the columns {', '.join(mismatched)}")
    if (
        violation := df.filter(has_null(spec.required))
        .select(null_required_columns(spec))
        .first()
    ):
        raise DataQualityError(
            f"{spec.name} has a row without required columns: {violation[0]}"
        )


def null_required_columns(spec: TableSpec) -> Column:
    """Return the comma-separated names of the required columns that are null in a row, or null if there are none."""
    names = concat_ws(",", *(when(isnull(name), name) for name in spec.required))
    return nullif(names, lit(""))


def coerce_to_schema(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected by whether they fit types such as ``varchar(256)`` or ``decimal(18,0)``.

    Valid rows are cast: numbers are rounded half away from zero, and strings are never truncated.
    Rejected rows keep their original values, with the first failing column named in ``offending_column``.
    """
    offending = coalesce(
        *(
            when(_overflows(col(name), dtype), name)
            for name, dtype in spec.columns.items()
        )
    )
    checked = df.select(*spec.columns, offending.alias("offending_column"))
    valid = conform_to_schema(
        checked.filter(isnull("offending_column")), varchar_to_string(spec)
    )
    return valid, drop_nulls(checked, "offending_column")


def varchar_to_string(spec: TableSpec) -> TableSpec:
    """Return the spec with ``varchar(n)`` replaced by ``string``, which is how Parquet stores it."""
    return spec.with_columns(
        **{
            name: _BOUNDED_TEXT.sub("string", dtype)
            for name, dtype in spec.columns.items()
        }
    )


def _overflows(value: Column, dtype: str) -> Column:
    if varchar_match := _BOUNDED_TEXT.fullmatch(dtype):
        return length(value) > int(varchar_match[1])
    return value.isNotNull() & value.try_cast(dtype).isNull()
