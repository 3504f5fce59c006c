"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from playmart.llm.byte_bpe import ID_BYTES, ByteBpe, validate_tokenizer_definition
from playmart.llm.tasks import split_batches_by_bytes
from playmart.operators.numbering import with_sequential_id
from playmart.storage.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian
    uint32 token ids). Only a document's first chunk can be partial. A null or empty text yields just the
    EOS token. Duplicate rows each produce their own chunks, ``doc_id`` may be null, other columns are
    ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in split_batches_by_bytes(batches):
            tokenizer = tokenizer or ByteBpe(broadcast_definition.value)
            row_indices, chunks = [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = tokenizer.encode(text or "") + eos_bytes
                ends = range(len(ids) // ID_BYTES, 0, -max_tokens)[::-1]
                for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
                    row_indices.append(row_index)
                    chunks.append(
                        (
                            chunk_index,
                            start,
                            end - start,
                            ids[start * ID_BYTES : end * ID_BYTES],
                        )
                    )
            output_batch = pa.RecordBatch.from_pydict(
                dict(zip(_PIECE_SCHEMA.names, zip(*chunks))), _PIECE_SCHEMA
            )
            yield output_batch.add_column(
                0, "doc_id", batch["doc_id"].take(row_indices)
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks_df: DataFrame, max_tokens: int = 2048, lot_size: int = 40_000
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    Chunks are distributed by hash into packing groups of about ``lot_size`` rows. Each group is packed
    independently, longest chunk first. The packer receives only chunk metadata, so other columns may be
    large. All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Ties in length are broken by ``doc_id`` (nulls last) and then a row hash, so the result is
    independent of partitioning. Duplicate rows each get their own position.
    """
    materialized_df = materialize(
        chunks_df.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    num_groups = materialized_df.count() // lot_size + 1

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_chunks = group.sort_by(
            [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("content", "ascending"),
            ]
        )
        bin_ids, offsets = pack_sum_of_squares(
            sorted_chunks["length"].to_numpy(), max_tokens
        )
        sequence_ids = bin_ids * num_groups + group["lot"][0].as_py()
        return pa.table(
            {
                "number": sorted_chunks["number"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    lengths_df = materialized_df.select(
        "number", "row.doc_id", "row.length", xxhash64("row").alias("content")
    )
    assignments_df = (
        _assign_packing_groups(lengths_df, num_groups)
        .groupBy("lot")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    return materialized_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    metadata_cols = (
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids.alias("ids"), *metadata_cols)
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin id and offset within that bin.

    Follows Csirik et al., "On the sum-of-squares algorithm" (2006). Let ``n[g]`` be the number of open
    bins with remaining capacity (gap) ``g``. Each item goes into the bin that minimizes the sum of
    ``n[g] ** 2``, with ties broken by tightest fit. This keeps a wide range of gap sizes available, so
    most later items fill a bin exactly.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths have to be from 1 to {capacity}")
    open_bins = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin at each gap size. New and full bins are excluded.
    removal_cost = np.full(capacity + 1, np.inf)
    insertion_cost = np.ones(capacity + 1)
    removal_cost[capacity] = insertion_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(open_bins[gap])
        removal_cost[gap], insertion_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    bin_ids, offsets, num_bins = [], [], 0
    for length in lengths.tolist():
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = open_bins[gap].pop()
            update_costs(gap)
        if new_gap:
            open_bins[new_gap].append(bin_id)
            update_costs(new_gap)
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _assign_packing_groups(lengths_df: DataFrame, num_groups: int) -> DataFrame:
    """Assign chunks to groups round-robin in hash order, so duplicate rows cannot skew group sizes."""
    numbered_df = with_sequential_id(lengths_df, "turn", ["content"], start=0)
    return numbered_df.withColumn("lot", col("turn") % num_groups).drop("turn")
