"""Read JSON using a schema inferred from all lines, including nested keys.

Spark's built-in inference fails on keys that differ only in case, and treats a line containing an
array of objects as multiple records.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    explode,
    from_json,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from playmart.sources.audit import (
    STRING_MAP_TYPE,
    common_json_type,
    infer_json_type,
    explode_members,
    count_line_shapes,
)
from playmart.sources.json_records import parse_json_objects, filter_record_lines
from playmart.sources.lines import POSITION_COLUMNS
from playmart.sources.records import evaluate_once, build_problem
from playmart.storage.scratch import materialize

# More fields than this means keys are being used as data, so one column per key is not useful.
MAX_FIELDS = 10_000

_SCALAR_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}
_RESERVED_COLUMNS = (*POSITION_COLUMNS, "problems", "raw_line")

# The path of keys to a value; None represents array elements.
type KeyPath = tuple[str | None, ...]


class InferredSchema:
    """The inferred type and the column or field name of every key in a set of JSON lines.

    Keys that are valid SQL identifiers are used as is. Invalid characters become ``_``, and names that
    differ only in case get a numeric suffix, except the lowercase one: ``year``, ``Year_2``, ``YEAR_3``.
    """

    def __init__(self, lines: DataFrame):
        self._kinds = _infer_types(lines)
        keys_by_parent = defaultdict(list)
        for *parent, key in self._kinds:
            keys_by_parent[tuple(parent)] += [] if key is None else [key]
        self._names = {
            parent: _names(keys, () if parent else _RESERVED_COLUMNS)
            for parent, keys in keys_by_parent.items()
        }

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into records. A line is valid if it is a single JSON object, regardless of its values."""
        objects = parse_json_objects(
            filter_record_lines(lines), col("line_text"), STRING_MAP_TYPE
        )
        is_malformed = isnull("members")
        problems = when(is_malformed, array(build_problem("malformed"))).alias(
            "problems"
        )
        error_columns = (
            problems,
            when(is_malformed, col("line_text")).alias("raw_line"),
        )
        if not self._kinds:
            return objects.select(*POSITION_COLUMNS, *error_columns)
        record = from_json("line_text", self._type((), renamed=False)).cast(
            self._type((), renamed=True)
        )
        parsed = objects.withColumn(
            "_record", evaluate_once(when(~is_malformed, record))
        )
        return parsed.select(*POSITION_COLUMNS, "_record.*", *error_columns)

    def column(self, *keys: str) -> Column:
        """Return the parsed column at this exact key path, or a null literal if no line contains it."""
        if keys not in self._kinds:
            return lit(None)
        return col(
            ".".join(
                f"`{self._names[keys[:depth]][key]}`" for depth, key in enumerate(keys)
            )
        )

    def _type(self, path: KeyPath, renamed: bool) -> DataType:
        if names := self._names.get(path):
            fields = (
                (name if renamed else key, self._type((*path, key), renamed))
                for key, name in names.items()
            )
            return StructType([StructField(*field) for field in fields])
        if self._kinds.get(path) == "array":
            return ArrayType(self._type((*path, None), renamed))
        return _SCALAR_TYPES.get(self._kinds.get(path), StringType())


def _infer_types(lines: DataFrame) -> dict[KeyPath, str]:
    """Infer the value type at each key path, one nesting level at a time."""
    objects = count_line_shapes(lines).select(
        array().cast("array<string>").alias("path"), "members"
    )
    values = _explode_member_paths(objects)
    types_by_path = {}
    while True:
        values = materialize(values.distinct())
        level_types_df = values.groupBy("path").agg(
            common_json_type(infer_json_type(col("value"))).alias("kind")
        )
        level_types = {
            tuple(path): json_type
            for path, json_type in level_types_df.limit(MAX_FIELDS + 1).collect()
        }
        types_by_path |= level_types
        if len(types_by_path) > MAX_FIELDS:
            raise ValueError(f"the lines have more than {MAX_FIELDS} different keys")
        if not {"struct", "array"} & set(level_types.values()):
            return types_by_path
        typed_values = values.join(broadcast(level_types_df), "path")
        objects = typed_values.filter(col("kind") == "struct").withColumn(
            "members", from_json("value", STRING_MAP_TYPE)
        )
        elements = typed_values.filter(col("kind") == "array").select(
            array_append("path", lit(None).cast("string")),
            explode(from_json("value", "array<string>")),
        )
        values = _explode_member_paths(objects).union(elements)


def _explode_member_paths(objects: DataFrame) -> DataFrame:
    return explode_members(objects).select(
        array_append("path", col("json_key")).alias("path"), "value"
    )


def _names(keys: Iterable[str], reserved: Iterable[str]) -> dict[str, str]:
    names, used_names = {}, set(reserved)
    for key in sorted(
        keys, key=lambda key: (not key.isidentifier(), key.lower(), key.swapcase())
    ):
        sanitized = re.sub(r"\W|\A(?=\d|\Z)", "_", key, flags=re.ASCII)
        candidates = chain(
            [sanitized], (f"{sanitized}_{suffix}" for suffix in count(2))
        )
        names[key] = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(names[key].lower())
    return names
