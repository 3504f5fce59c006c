"""Skew-tolerant equi-joins that let Spark split hot keys across tasks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, equal_null, expr

from playmart.operators.conform import drop_nulls
from playmart.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.playmart.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 << 20
# The driver JVM holds a broadcast as rows, as a hash table and as blocks, and a query builds several at once.
_HEAP_PER_BROADCAST_BYTE = 32

# Per-row and per-value overhead in a broadcast hash table, excluding string and binary contents.
_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 16
_TEXT_BYTES = {
    "string": "2L * octet_length(`{0}`)",
    "binary": "2L * octet_length(`{0}`)",
    "array<string>": f"2L * octet_length(array_join(`{{0}}`, '')) + {_BYTES_PER_VALUE}L * size(`{{0}}`)",
}


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to ``lookup`` on identically named join keys.

    Adaptive query execution broadcasts a lookup that turns out to be small, and otherwise splits skewed
    partitions, but only if both sides come directly from a shuffle. A lookup that was just grouped by
    the join keys reuses that shuffle, which silently disables skew handling. Null-safe equality gives
    the join different key expressions, forcing a separate shuffle.
    """
    if how in ("semi", "anti"):
        lookup = lookup.select(*keys).distinct()
    if not nulls_match:
        lookup = drop_nulls(lookup, *keys)
        rows = drop_nulls(rows, *keys) if how in ("inner", "semi") else rows
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def shuffle_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join, for two tables that both grow with the input.

    Spark estimates table size from compressed files and ignores the rows added by ``explode``, so it may
    otherwise broadcast a table that is hundreds of times larger than estimated.
    """
    return lookup_join(rows, lookup.hint("merge"), keys, how, nulls_match)


def bucket_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_key_fraction: float = 0.01
) -> DataFrame:
    """Join a stored table that is bucketed by ``key`` to ``lookup``, without shuffling the table.

    Each bucket is read by one task, so a hot key such as a hit song would cause a straggler. Keys with
    more than ``hot_key_fraction`` of the rows are therefore read separately, by many tasks. One pass over
    the key column finds at most ``1 / hot_key_fraction`` candidates, which include every hot key.
    """
    (hot_keys,) = drop_nulls(rows, key).freqItems([key], hot_key_fraction).first()
    is_hot = col(key).isin(hot_keys)
    non_skewed = rows.filter(~is_hot).join(lookup, key)
    return lookup_join(
        rows.filter(is_hot), measured(lookup.filter(is_hot)), [key]
    ).unionByName(non_skewed)


def measured(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if its measured size is within the broadcast limit.

    Adaptive query execution would make the same decision only after shuffling the entire event log.
    A larger lookup gets a sort-merge hint, regardless of its size on disk. Columns must be scalars or
    string arrays.
    """
    materialized, can_broadcast = _materialize_and_check_broadcast(lookup)
    return materialized.hint("broadcast" if can_broadcast else "merge")


def guarded(rows: DataFrame) -> DataFrame:
    """Materialize a table and add a sort-merge hint if it exceeds the broadcast limit.

    Like :func:`measured`, but for either side of a join: within the limit, Spark chooses the join strategy.
    """
    materialized, can_broadcast = _materialize_and_check_broadcast(rows)
    return materialized if can_broadcast else materialized.hint("merge")


def broadcast_bytes(rows: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate estimating the memory needed to broadcast the rows matching ``condition`` as join keys."""
    size_exprs = (
        f"coalesce({_TEXT_BYTES[dtype].format(name)}, 0)"
        for name, dtype in rows.dtypes
        if dtype in _TEXT_BYTES
    )
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(rows.columns)
    return expr(
        f"coalesce(sum(if({condition}, {' + '.join([str(fixed_bytes), *size_exprs])}, 0)), 0)"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast size limit in bytes. If not configured, a small driver heap lowers the default."""
    if configured := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(configured)
    return min(_DEFAULT_BROADCAST_LIMIT, _heap_bytes(spark) // _HEAP_PER_BROADCAST_BYTE)


def _heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def _materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, broadcast_bytes(rows).alias("bytes"))
    )
    return materialized, observation.get["bytes"] <= broadcast_limit(rows.sparkSession)
