"""Parse records from JSON Lines files (one JSON object per line).

Spark's JSON reader rejects ``"39"`` in a numeric column, yet accepts single quotes and trailing text
after the object. Members are therefore parsed as strings under strict syntax and cast afterwards.
Unknown keys are ignored, missing keys become null, and duplicate keys resolve to the last value.
"""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    isnotnull,
    length,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from playmart.functions.text import ascii_lower, is_blank
from playmart.sources.lines import JSON_EXTENSIONS, is_data_file
from playmart.sources.records import convert_fields, evaluate_once
from playmart.specs import Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated so that it cannot collide with a key in the input.
_SENTINEL_KEY = uuid.uuid4().hex
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches up to and including the next bracket or comma outside a string.
_NEXT_DELIMITER_PATTERN = (
    rf'(?s)\G(?:[^"{{}}\[\],]++|{_QUOTED_STRING_PATTERN})*+[{{}}\[\],]'
)
_UNQUOTED_MEMBER_PATTERN = (
    rf"(?s)\A\s*+[{{,]\s*+({_QUOTED_STRING_PATTERN})\s*+:\s*+([-\d\[{{](?:.*\S)?)"
)
_JSON_PATH_PATTERN = re.compile(
    r"\$(?:\.(?P<dotted>[^.\[]+)|\['(?P<quoted>[^']+)'\])(?P<nested>[.\[].*)?"
)


def parse_json(
    lines: DataFrame, fields: Sequence[Field], any_case: bool = False
) -> DataFrame:
    """Parse the non-blank lines of the JSON data files, reading each field from its top-level key."""
    if not any_case:
        return parse_json_paths(lines, fields, json_paths(fields))
    text = _preserve_raw_values(
        {field.key: field.type for field in fields}, any_case=True
    )
    objects = parse_json_objects(
        filter_record_lines(lines), text, MapType(StringType(), StringType())
    )
    raw_keys = map_keys("members")
    lowercase_keys = when(
        array_join(raw_keys, "").rlike("[A-Z]"), transform(raw_keys, ascii_lower)
    ).otherwise(raw_keys)
    reversed_members = objects.withColumns(
        {"_keys": reverse(lowercase_keys), "_values": reverse(map_values("members"))}
    )
    field_keys = lit([field.key.lower() for field in fields])
    field_values = transform(
        field_keys,
        lambda key: get("_values", array_position("_keys", key).cast("int") - 1),
    )
    raw_values = {field: get("_texts", index) for index, field in enumerate(fields)}
    return convert_fields(
        reversed_members.withColumn("_texts", evaluate_once(field_values)),
        isnotnull("members"),
        raw_values,
    )


def parse_json_paths(
    lines: DataFrame, fields: Sequence[Field], paths: Sequence[str]
) -> DataFrame:
    """Parse like :func:`parse_json`, but read the n-th field from the n-th JSON path.

    A path is ``$.key`` or ``$['key']``, and may refer to a nested value, as in ``$.player.queue[0]``.
    """
    if len(paths) != len(fields):
        raise ValueError(f"{len(paths)} JSON paths cannot fill {len(fields)} columns")
    path_parts = [_split_path(path) for path in paths]
    keys = dict.fromkeys([*(key for key, _ in path_parts), _SENTINEL_KEY])
    text = _preserve_raw_values(
        {key: field.type for field, (key, _) in zip(fields, path_parts)}
    )
    objects = parse_json_objects(
        filter_record_lines(lines),
        text,
        StructType([StructField(key, StringType()) for key in keys]),
    )
    raw_values = {
        field: _extract_member(key, nested_path)
        for field, (key, nested_path) in zip(fields, path_parts)
    }
    return convert_fields(objects, isnotnull("members"), raw_values)


def json_paths(fields: Sequence[Field]) -> list[str]:
    """Return the JSON path of each field's top-level key."""
    return [f"$['{field.key}']" for field in fields]


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of the JSON data files."""
    return lines.filter(is_data_file(JSON_EXTENSIONS) & ~is_blank(col("line_text")))


def parse_json_objects(
    lines: DataFrame, text: Column, member_type: DataType
) -> DataFrame:
    """Parse ``text`` into a ``members`` column, which is null unless the text is exactly one JSON object.

    ``from_json`` stops reading after the first value. Wrapping the line in an array and checking for
    a sentinel as the second element forces it to validate the whole line.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":1}}]'))
    parsed = lines.withColumn(
        "_values", from_json(wrapped, ArrayType(member_type), _STRICT_JSON_OPTIONS)
    )
    is_single_object = (array_size("_values") == 2) & get("_values", 1)[
        _SENTINEL_KEY
    ].isNotNull()
    return parsed.select(
        *lines.columns,
        evaluate_once(when(is_single_object, get("_values", 0))).alias("members"),
    )


def _preserve_raw_values(
    types_by_key: Mapping[str, str], any_case: bool = False
) -> Column:
    """Add string copies of a line's numbers, arrays and objects if parsing could reformat any of them.

    Spark re-serializes these values when reading them as strings, which would turn the title ``1.50``
    into ``1.5`` and change the last digits of a long id. Apart from integers and double fields, such
    values are rare, so a cheap regex check guards the expensive rewrite.
    """
    flags = "(?i)" if any_case else ""
    double_key_lookbehinds = "".join(
        f'(?<!"{re.escape(key)}":)'
        for key, data_type in types_by_key.items()
        if data_type == "double"
    )
    needs_rewrite_pattern = rf':(?!"){flags}(?:{double_key_lookbehinds}\s*+-?\d++\.|\s*+(?:[\[{{]|-0|-?[\d.]++[eE]))'
    line = col("line_text")
    return when(
        line.rlike(needs_rewrite_pattern),
        array_join(transform(_split_members(line), _append_stringified_member), ""),
    ).otherwise(line)


def _split_members(line: Column) -> Column:
    """Split the line before each comma or brace that ends a top-level member."""

    def build_state(depth: Column, offset: Column, split_offsets: Column) -> Column:
        return struct(depth, offset, split_offsets).cast(
            "struct<depth:int,read:int,cuts:array<int>>"
        )

    def consume_token(acc: Column, token: Column) -> Column:
        delimiter = right(token, lit(1))
        offset = acc["read"] + length(token)
        split_offsets = when(
            (acc["depth"] == 1) & delimiter.isin(",", "}"),
            array_append(acc["cuts"], offset - 1),
        )
        depth_delta = (
            when(delimiter.isin("{", "["), 1).when(delimiter == ",", 0).otherwise(-1)
        )
        return build_state(
            acc["depth"] + depth_delta, offset, coalesce(split_offsets, acc["cuts"])
        )

    def split_at_offsets(acc: Column) -> Column:
        starts = array_prepend(acc["cuts"], 0)
        ends = array_append(acc["cuts"], length(line))
        return zip_with(
            starts, ends, lambda start, stop: substring(line, start + 1, stop - start)
        )

    tokens = regexp_extract_all(line, lit(_NEXT_DELIMITER_PATTERN), 0)
    return aggregate(
        tokens, build_state(lit(0), lit(0), array()), consume_token, split_at_offsets
    )


def _append_stringified_member(member: Column) -> Column:
    """Append a string-valued duplicate that overrides the member. The original is still syntax-checked."""
    key, value = (
        regexp_extract(member, _UNQUOTED_MEMBER_PATTERN, group) for group in (1, 2)
    )
    quoted_value = btrim(to_json(array(value)), lit("[]"))
    return when(key == "", member).otherwise(
        concat(member, lit(","), key, lit(":"), quoted_value)
    )


def _split_path(path: str) -> tuple[str, str | None]:
    path_match = _JSON_PATH_PATTERN.fullmatch(path)
    if not path_match:
        raise ValueError(f"{path!r} is not a JSON path such as $.key or $['key']")
    return path_match["dotted"] or path_match["quoted"], path_match["nested"]


def _extract_member(key: str, nested_path: str | None) -> Column:
    value = col("members")[key]
    return get_json_object(value, "$" + nested_path) if nested_path else value
