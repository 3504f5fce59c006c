"""Wildcard pattern joins that use n-gram blocking to avoid comparing every value with every pattern.

Spark plans a pattern-match condition as a nested loop join. Here, a literal pattern resolves to its own
text. A wildcard pattern produces *blocking keys* that every matching value must share: the byte n-grams
of its literal segments, and its length if it has no ``%``. It is joined only to the values that share its
most selective blocking key, and those candidates are then verified. Candidates are not capped, so the
result is exact.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    elt,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_like,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from playmart.functions.patterns import SPECIAL_CHARACTER, is_literal_pattern, to_regex
from playmart.operators.conform import drop_nulls
from playmart.operators.duplicates import first_per_key
from playmart.operators.joins import broadcast_bytes, broadcast_limit, lookup_join
from playmart.storage.scratch import materialize

# N-gram widths in bytes. Each literal segment uses the largest width that does not exceed its length.
GRAM_WIDTHS = (1, 2, 3, 4, 6, 10)

# Wraps each column's text so that prefix and suffix matches become ordinary n-grams.
# A value containing this character only produces extra candidates; the result is unaffected.
_BOUNDARY_MARKER = "\x1f"

_BROADCAST_BYTES_PER_BLOCKING_KEY = 64


def resolve_patterns(
    patterns_df: DataFrame,
    values_df: DataFrame,
    column_map: Mapping[str, str],
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Resolve patterns to their matching values so that the result can be used in an equi-join.

    ``column_map`` maps each pattern column to the ``values_df`` column that must match it. ``join_keys``
    must be equal on both sides. The result has the columns of ``patterns_df`` plus the mapped value
    columns. A wildcard row appears once per distinct combination of matching values. A literal row
    appears once with its own text, whether or not that text exists in ``values_df``.

    Eagerly reads each input once. If there are no wildcards, ``values_df`` is never read.
    """
    literal_df, candidates_df = pattern_candidates(
        patterns_df, values_df, column_map, join_keys
    )
    if candidates_df is None:
        return literal_df
    is_match = reduce(
        and_,
        (
            regexp_like(value_column, f"_regex_{name}")
            for name, value_column in column_map.items()
        ),
    )
    return literal_df.unionByName(
        candidates_df.filter(is_match).select(*literal_df.columns)
    )


def pattern_candidates(
    patterns_df: DataFrame,
    values_df: DataFrame,
    column_map: Mapping[str, str],
    join_keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Return the resolved literal rows and the unverified pattern-value pairs (None if there are no wildcards)."""
    has_wildcard = ~reduce(and_, (is_literal_pattern(col(name)) for name in column_map))
    segments = _literal_runs(list(column_map))
    length_keys = (
        when(
            ~col(name).contains("%"),
            _length_blocking_key(lit(index), _unescaped_length(col(name)), join_keys),
        )
        for index, name in enumerate(column_map, start=1)
    )
    ngram_keys = flatten(
        transform(segments, lambda segment: _ngram_hashes(segment, join_keys))
    )
    wildcard_exprs = {
        "_clues": array_distinct(
            concat(ngram_keys, array_compact(array(*length_keys)))
        ),
        "_widths": aggregate(
            segments,
            lit(0),
            lambda acc, segment: acc.bitwiseOR(_bit_mask(_gram_width(segment))),
        ),
        **{f"_regex_{name}": to_regex(col(name)) for name in column_map},
    }
    annotated_df = drop_nulls(patterns_df, *column_map, *join_keys).withColumns(
        {
            "_pattern": monotonically_increasing_id(),
            **{name: when(has_wildcard, expr) for name, expr in wildcard_exprs.items()},
        }
    )
    observation = Observation()
    size_bytes = (
        broadcast_bytes(annotated_df, "_clues IS NOT NULL")
        + F.sum(array_size("_clues")) * _BROADCAST_BYTES_PER_BLOCKING_KEY
    )
    materialized_df = materialize(
        annotated_df.observe(
            observation, size_bytes.alias("bytes"), bit_or("_widths").alias("widths")
        )
    )

    literal_values = {
        value_column: col(name) for name, value_column in column_map.items()
    }
    literal_df = (
        materialized_df.filter(isnull("_widths"))
        .select(*patterns_df.columns)
        .withColumns(literal_values)
    )
    if not observation.get["widths"]:
        return literal_df, None

    wildcard_df = materialized_df.filter(isnotnull("_widths"))
    widths = [width for width in GRAM_WIDTHS if observation.get["widths"] >> width & 1]
    can_broadcast = observation.get["bytes"] <= broadcast_limit(
        patterns_df.sparkSession
    )
    with_join_hint = F.broadcast if can_broadcast else lambda df: df.hint("merge")

    pattern_keys_df = wildcard_df.withColumn("_clue", explode("_clues")).drop("_clues")
    distinct_df = (
        drop_nulls(values_df, *column_map.values(), *join_keys)
        .select(*column_map.values(), *join_keys)
        .distinct()
    )
    matched_df = materialize(
        _with_matching_blocking_keys(
            distinct_df,
            join_keys,
            widths,
            pattern_keys_df.select("_clue"),
            can_broadcast,
        )
    )
    value_keys_df = matched_df.select(
        *column_map.values(), explode("_clues").alias("_clue")
    )

    key_counts_df = value_keys_df.groupBy("_clue").agg(count("*").alias("_count"))
    pattern_key_counts_df = lookup_join(
        pattern_keys_df, with_join_hint(key_counts_df), ["_clue"], "left"
    )
    rarest_keys_df = first_per_key(
        pattern_key_counts_df, ["_pattern"], struct("_count", "_clue")
    )
    return literal_df, value_keys_df.join(with_join_hint(rarest_keys_df), "_clue")


def _with_matching_blocking_keys(
    values_df: DataFrame,
    join_keys: Sequence[str],
    widths: Sequence[int],
    pattern_keys_df: DataFrame,
    broadcast: bool,
) -> DataFrame:
    """Return the values that share a blocking key with any pattern, with the shared keys in ``_clues``.

    Each value generates several blocking keys per byte, so a numeric ID replaces its text when they are shuffled.
    """
    columns = [name for name in values_df.columns if name not in join_keys]
    matched_keys = collect_set("_clue").alias("_clues")
    if broadcast:
        matched_df = _explode_blocking_keys(values_df, columns, join_keys, widths).join(
            F.broadcast(pattern_keys_df), "_clue", "semi"
        )
        return matched_df.groupBy(*values_df.columns).agg(matched_keys)
    indexed_df = materialize(
        values_df.withColumn("_value", monotonically_increasing_id())
    )
    matched_df = lookup_join(
        _explode_blocking_keys(indexed_df, columns, join_keys, widths),
        pattern_keys_df.distinct(),
        ["_clue"],
    )
    return indexed_df.join(matched_df.groupBy("_value").agg(matched_keys), "_value")


def _explode_blocking_keys(
    values_df: DataFrame,
    columns: Sequence[str],
    join_keys: Sequence[str],
    widths: Sequence[int],
) -> DataFrame:
    """Explode each value into one row per blocking key (``_clue``). Width 0 denotes the column length keys."""
    width, start = col("_width"), col("_start")
    text_df = values_df.select(
        "*", _concat_with_boundaries(columns).cast("binary").alias("_text")
    )
    text_df = text_df.withColumn("_width", explode(lit([0, *widths])))
    max_start = when(width == 0, len(columns)).otherwise(F.length("_text") - width + 1)
    positions_df = text_df.filter(max_start >= 1).withColumn(
        "_start", explode(sequence(lit(1), max_start))
    )
    length_key = _length_blocking_key(start, F.length(elt(start, *columns)), join_keys)
    return positions_df.withColumn(
        "_clue",
        when(width == 0, length_key).otherwise(
            _ngram_hash(col("_text"), start, width, join_keys)
        ),
    )


def _literal_runs(columns: Sequence[str]) -> Column:
    """Split patterns into literal segments. A lone boundary marker matches every value, so it is only a fallback."""
    segments = array_except(
        split(_concat_with_boundaries(columns), SPECIAL_CHARACTER),
        lit(["", _BOUNDARY_MARKER]),
    )
    return (
        when(array_size(segments) > 0, segments)
        .otherwise(lit([_BOUNDARY_MARKER]))
        .cast("array<binary>")
    )


def _concat_with_boundaries(columns: Sequence[str]) -> Column:
    return concat_ws(_BOUNDARY_MARKER, lit(""), *columns, lit(""))


def _unescaped_length(pattern: Column) -> Column:
    return F.length(regexp_replace(pattern, r"(?s)\\(.?)", "$1"))


def _length_blocking_key(
    column_index: Column, length: Column, join_keys: Sequence[str]
) -> Column:
    return xxhash64(*join_keys, column_index, length)


def _gram_width(segment: Column) -> Column:
    return coalesce(
        *(when(F.length(segment) >= width, width) for width in reversed(GRAM_WIDTHS))
    )


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1), bit)


def _ngram_hashes(segment: Column, join_keys: Sequence[str]) -> Column:
    width = _gram_width(segment)
    return transform(
        sequence(lit(1), F.length(segment) - width + 1),
        lambda start: _ngram_hash(segment, start, width, join_keys),
    )


def _ngram_hash(
    data: Column, start: Column, width: Column, join_keys: Sequence[str]
) -> Column:
    return xxhash64(*join_keys, substring(data, start, width))
