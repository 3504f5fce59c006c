"""Audit and profile source files before loading them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    array_sort,
    btrim,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    when,
)
from pyspark.sql.types import MapType, StringType

from playmart.operators.joins import lookup_join
from playmart.sources.csv_records import parse_csv
from playmart.sources.json_records import parse_json_objects, filter_record_lines
from playmart.sources.lines import CSV_EXTENSIONS, is_data_file
from playmart.sources.records import is_valid
from playmart.specs import Field

STRING_MAP_TYPE = MapType(StringType(), StringType())

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# Group 1 captures everything before the next string value or the next digits of a number. Both patterns are
# anchored to the end of the previous match, so they stop at a malformed string and the line stays malformed.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}'
)
_NEXT_DIGITS_PATTERN = rf'\G((?:[^"1-9]++|{_JSON_STRING_PATTERN})*+)\d++'


def audit_csv(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count lines, valid records and invalid records per file, and flag the files a load would read."""
    line_counts = lines.groupBy("file_path").agg(count("*").alias("line_count"))
    record_counts = (
        parse_csv(lines, fields)
        .groupBy("file_path")
        .agg(
            count_if(is_valid()).alias("valid_records"),
            count_if(~is_valid()).alias("invalid_records"),
        )
    )
    file_stats = line_counts.select(
        "file_path", is_data_file(CSV_EXTENSIONS).alias("is_data_file"), "line_count"
    )
    return lookup_join(file_stats, record_counts, ["file_path"], "left").fillna(0)


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of each top-level key in the JSON data files, with presence and non-null line counts.

    Spark's schema inference gives no counts and fails on keys that differ only in case, both of which
    this report needs to show. Keys with mixed types or only null values are reported as ``string``.
    """
    value_type = infer_json_type(col("value"))
    return (
        explode_members(count_line_shapes(lines))
        .groupBy("json_key")
        .agg(
            common_json_type(value_type).alias("inferred_type"),
            F.sum("lines").alias("lines_present"),
            F.sum(when(value_type.isNotNull(), col("lines")).otherwise(0)).alias(
                "lines_filled"
            ),
        )
    )


def count_line_shapes(lines: DataFrame) -> DataFrame:
    """Group JSON records by shape and return each shape's parsed ``members`` and ``lines`` count.

    Normalizing string values to empty and numbers to 1 or 1.1 leaves few distinct lines to parse.
    """
    shape = regexp_replace(
        regexp_replace("line_text", _NEXT_STRING_VALUE_PATTERN, '$1""'),
        _NEXT_DIGITS_PATTERN,
        r"$1\1",
    )
    shape_counts = (
        filter_record_lines(lines)
        .groupBy(shape.alias("line_text"))
        .agg(count("*").alias("lines"))
    )
    return parse_json_objects(shape_counts, col("line_text"), STRING_MAP_TYPE)


def explode_members(df: DataFrame) -> DataFrame:
    """Explode ``members`` into one row per ``json_key``, keeping the last ``value`` for duplicate keys."""
    exploded_df = df.withColumn(
        "json_key", explode(array_distinct(map_keys("members")))
    )
    reverse_index = array_position(reverse(map_keys("members")), col("json_key")).cast(
        "int"
    )
    return exploded_df.withColumn(
        "value", element_at(map_values("members"), -reverse_index)
    )


def infer_json_type(value: Column) -> Column:
    """Infer the type of a normalized value from :func:`count_line_shapes`; return null for null input."""
    return (
        when(value == "", "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(btrim(value, lit("-0123456789")) == "", "bigint")
        .when(value.isNotNull(), "double")
    )


def common_json_type(value_type: Column) -> Column:
    """Build an aggregate expression that widens all observed types to a common type."""
    distinct_types = array_sort(collect_set(value_type))
    common_type = when(array_size(distinct_types) == 1, distinct_types[0]).when(
        distinct_types == lit(["bigint", "double"]), "double"
    )
    return common_type.otherwise("string")
