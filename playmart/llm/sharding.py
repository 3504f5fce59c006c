"""Deterministically shuffle rows into shards, with positions that can be computed without a lookup table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.llm.documents import row_key
from playmart.operators.numbering import with_sequential_id

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudorandom permutation of the integers in ``[0, size)``.

    A Feistel network (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002) permutes a
    nearly square grid that covers the range. Out-of-range results are passed through the network
    again until they fall in range (cycle walking).
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Map an index to its shuffled position."""
        height, width = self._grid

        def apply_round(value: Column, round_number: Column) -> Column:
            right_half = value % width
            return (
                right_half * height
                + (_quotient(value, width) + self._shift(right_half, round_number))
                % height
            )

        return self._walk(index, apply_round, range(_FEISTEL_ROUNDS))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its original index."""
        height, width = self._grid

        def invert_round(value: Column, round_number: Column) -> Column:
            right_half = _quotient(value, height)
            return (
                pmod(value - self._shift(right_half, round_number), lit(height)) * width
                + right_half
            )

        return self._walk(position, invert_round, range(_FEISTEL_ROUNDS)[::-1])

    @property
    def _grid(self) -> tuple[int, int]:
        height = isqrt(self.size) + 1
        return height, self.size // height + 1

    def _shift(self, half: Column, round_number: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), round_number, half), lit(self._grid[0]))

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        rounds: Sequence[int],
    ) -> Column:
        def apply_network(value: Column) -> Column:
            return aggregate(lit(list(rounds)), value.cast("long"), round_fn)

        def reapply_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_network(value))

        # Cycle walking never revisits an out-of-range value, so the number of such values bounds the iterations.
        height, width = self._grid
        iterations = sequence(lit(1), lit(height * width - self.size))
        candidate = apply_network(start)
        return when(candidate < self.size, candidate).otherwise(
            aggregate(iterations, candidate, reapply_if_out_of_range)
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``row_number`` in ``doc_id`` order, and the ``shard`` and ``slot`` of its shuffled position.

    Position ``p`` maps to slot ``p // num_shards`` of shard ``p % num_shards``, so shard sizes differ by
    at most one row and slots are contiguous. The result depends only on the rows and the seed, not on
    the input partitioning.

    Every row gets a unique position, regardless of its text. Input columns are preserved, except that
    existing ``row_number``, ``shard`` and ``slot`` columns are replaced. Null ids are numbered last, ties
    on ``doc_id`` are broken by a content hash, and exact duplicates are ordered arbitrarily. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there has to be at least one shard")
    payload_df = docs.drop("row_number", "shard", "slot")
    keyed_df = payload_df.select("doc_id", row_key(docs), struct("*").alias("row"))
    numbered_df = with_sequential_id(
        keyed_df, "row_number", ["doc_id", "row_key"], start=0
    )
    permuted_df = numbered_df.withColumn(
        "position", Permutation(numbered_df.count(), seed).forward(col("row_number"))
    )
    shard = (col("position") % num_shards).cast("int")
    slot = _quotient(col("position"), num_shards)
    return permuted_df.select(
        "row.*", "row_number", shard.alias("shard"), slot.alias("slot")
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that :func:`assign_shards` maps to a shard and slot, given ``num_rows`` rows."""
    return Permutation(num_rows, seed).backward(slot * num_shards + shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order. Multiple tasks can write each shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
