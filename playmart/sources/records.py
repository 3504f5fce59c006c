"""Format-independent type conversion and validation of parsed records.

The JSON and CSV parsers return one row per record: ``file_path``, ``line_no``, the typed columns,
and ``problems`` and ``raw_line``, which are null for a valid record. A single pass over the input
thus produces both the rows to load and the rows to reject.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode_outer,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from playmart.functions.numbers import to_number
from playmart.functions.text import is_blank
from playmart.sources.lines import POSITION_COLUMNS
from playmart.specs import Field

# Error reports truncate invalid values to this length. They also include the full raw line.
MAX_PREVIEW_CHARS = 16


def is_valid() -> Column:
    """Return whether a parsed record is well-formed and all its numeric fields converted successfully."""
    return isnull("raw_line")


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, with their ``file_path`` and ``line_no``."""
    return parsed.filter(is_valid()).drop("problems", "raw_line")


def get_validation_errors(parsed: DataFrame) -> DataFrame:
    """Return one error row per malformed line and one per failed numeric conversion."""
    return parsed.filter(~is_valid()).select(
        *POSITION_COLUMNS, inline("problems"), "raw_line"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    parse a line once per field. A generator acts as an optimization barrier.
    """
    return explode_outer(array(value))


def convert_fields(
    lines: DataFrame, is_well_formed: Column, raw_values: Mapping[Field, Column]
) -> DataFrame:
    """Convert each line's raw field strings to typed columns and record any validation errors."""
    numeric_columns = {
        field: f"_{field.column}" for field in raw_values if field.type != "string"
    }
    raw = lines.select(
        *POSITION_COLUMNS,
        "line_text",
        (~is_well_formed).alias("_malformed"),
        *(value.alias(f.column) for f, value in raw_values.items()),
    )
    converted = raw.withColumns(
        {
            name: to_number(col(field.column), field.type)
            for field, name in numeric_columns.items()
        }
    )

    checks = [(col("_malformed"), build_problem("malformed"))]
    for field, name in numeric_columns.items():
        checks.append(
            (
                isnull(name) & ~is_blank(col(field.column)),
                build_problem("bad_number", field),
            )
        )
    validated = converted.withColumn(
        "_invalid", evaluate_once(reduce(or_, (failed for failed, _ in checks)))
    )
    problems = array_compact(
        array(*(when(failed, problem) for failed, problem in checks))
    )
    return validated.select(
        *POSITION_COLUMNS,
        *(
            (
                col(numeric_columns[field]).alias(field.column)
                if field in numeric_columns
                else field.column
            )
            for field in raw_values
        ),
        when(col("_invalid"), problems).alias("problems"),
        when(col("_invalid"), col("line_text")).alias("raw_line"),
    )


def build_problem(reason: str, field: Field | None = None) -> Column:
    """Build a ``problems`` entry describing why a line or one of its field values is invalid."""
    null_string = lit(None).cast("string")
    return struct(
        (lit(field.key) if field else null_string).alias("field_name"),
        (lit(field.type) if field else null_string).alias("field_type"),
        (substring(field.column, 1, MAX_PREVIEW_CHARS) if field else null_string).alias(
            "raw_value"
        ),
        lit(reason).alias("reason"),
    )
