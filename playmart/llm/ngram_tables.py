"""Hash-partitioned n-gram count tables that serve lookups from blocks of documents.

A corpus has several n-grams per word, too many to shuffle as individual rows. Instead, each row batches
all data for one sender-receiver pair: sorted keys, delta-encoded and compressed, with their counts. The
receiver aggregates them into its partition of the count table, joins each request to it, and returns the
totals in request order. Senders pre-aggregate by key, so frequent n-grams do not cause partition skew.

With very many partitions, each row would hold only a few keys. In that case requests are routed over
multiple hops, one digit of the partition id at a time, and merged at each hop.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import lengths_to_offsets, run_starts

REQUEST_SCHEMA = "sender long, receiver long, size int, gaps binary, counts binary"
_REPLY_SCHEMA = "asker long, answerer long, size int, totals binary"

_REQUEST_ARROW_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "size": pa.int32(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)
_REPLY_ARROW_SCHEMA = pa.schema(
    {
        "asker": pa.int64(),
        "answerer": pa.int64(),
        "size": pa.int32(),
        "totals": pa.binary(),
    }
)

# Key space per partition. Partitions hold about a million n-grams at any corpus size, so the collision
# probability per n-gram is about one in 250 million, until the 63-bit key space is exhausted.
_KEYS_PER_PARTITION = 1 << 48


@dataclass(frozen=True)
class Layout:
    """Routing layout with ``fan_out ** hops`` count table partitions and the same number of document blocks."""

    fan_out: int
    hops: int

    @classmethod
    def covering(cls, min_partitions: int, max_fan_out: int) -> "Layout":
        """Return the layout with the fewest hops that has at least ``min_partitions`` partitions."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_partitions)
        return cls(ceil(min_partitions ** (1 / hops)), hops)

    @property
    def partitions(self) -> int:
        """Total number of partitions."""
        return self.fan_out**self.hops

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map n-gram hashes to table keys. Each partition owns a contiguous key range."""
        return (hashes % np.uint64(self.partitions * self._span)).view(np.int64)

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows that add ``counts`` to sorted, distinct ``keys`` and request their totals."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        digits = keys // (self._span * stride) % self.fan_out
        first_receiver = sender - sender // stride % self.fan_out * stride
        rows = [
            {
                "sender": sender,
                "receiver": first_receiver + digits[start] * stride,
                "size": end - start,
                "gaps": _compress_int64(np.diff(keys[start:end], prepend=0)),
                "counts": _compress_int64(counts[start:end]),
            }
            for start, end in pairwise([*np.flatnonzero(run_starts(digits)), len(keys)])
        ]
        return pa.Table.from_pylist(rows, _REQUEST_ARROW_SCHEMA)

    @property
    def _span(self) -> int:
        return min(_KEYS_PER_PARTITION, (1 << 63) // self.partitions)


def answer_count_requests(
    requests: DataFrame, layout: Layout, hop: int = 0
) -> DataFrame:
    """Return one reply per request, to be grouped by ``asker`` and decoded with :func:`decode_reply_totals`."""

    def aggregate_and_reply(partition_requests: pa.Table) -> pa.Table:
        _, totals, inverse_indices = _merge_requests(partition_requests)
        return _build_replies(partition_requests, totals[inverse_indices])

    def forward_requests(partition_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_requests(partition_requests)
        return layout.requests(
            partition_requests["receiver"][0].as_py(), keys, counts, hop + 1
        )

    def relay_replies(partition_requests: pa.Table, replies: pa.Table) -> pa.Table:
        _, _, inverse_indices = _merge_requests(partition_requests)
        return _build_replies(
            partition_requests, decode_reply_totals(replies)[inverse_indices]
        )

    by_receiver = requests.groupBy("receiver")
    if hop == layout.hops - 1:
        return by_receiver.applyInArrow(aggregate_and_reply, _REPLY_SCHEMA)
    replies = answer_count_requests(
        by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA), layout, hop + 1
    )
    return by_receiver.cogroup(replies.groupBy("asker")).applyInArrow(
        relay_replies, _REPLY_SCHEMA
    )


def decode_reply_totals(replies: pa.Table) -> np.ndarray:
    """Return the total count for each key requested by one sender, in key order."""
    return _concat_arrays(_decompress_int64(replies.sort_by("answerer"), "totals"))


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and each input key's index into the distinct keys."""
    distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return (
        distinct_keys,
        np.bincount(inverse_indices, counts).astype(np.int64),
        inverse_indices,
    )


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = _concat_arrays(
        [np.cumsum(deltas) for deltas in _decompress_int64(requests, "gaps")]
    )
    return sum_counts_by_key(
        keys, _concat_arrays(_decompress_int64(requests, "counts"))
    )


def _build_replies(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    compressed = [
        _compress_int64(totals[start:end])
        for start, end in pairwise(lengths_to_offsets(requests["size"].to_numpy()))
    ]
    return pa.table(
        [requests["sender"], requests["receiver"], requests["size"], compressed],
        schema=_REPLY_ARROW_SCHEMA,
    )


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd after a byte shuffle that groups bytes by significance.

    The high bytes use a separate frame because the high-entropy low bytes would degrade their compression.
    """
    halves = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.reshape(2, -1)
    return b"".join(
        pa.compress(half.tobytes(), "zstd", asbytes=True) for half in halves
    )


def _decompress_int64(table: pa.Table, column: str) -> list[np.ndarray]:
    return [
        np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<i8")
        for compressed, size in zip(
            table[column].to_pylist(), table["size"].to_pylist()
        )
    ]


def _concat_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])
