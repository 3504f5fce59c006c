import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    pack_sum_of_squares,
)
from playmart.llm.queries import packed_sequences, tokenizer_file
from tests.helpers import collect_multiset, collect_rows, sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    hf_tokenizer = Tokenizer.from_file(path)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def pack_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids), capacity),
        ]
        for chunk_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, chunk_index, start, end - start, pack_ids(
                token_ids[start:end]
            )


def validate_and_get_sequence_lengths(placements, capacity):
    """Return the token count per sequence, asserting that its chunks are contiguous and fit within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_token_ids_match_tokenizers_library(tokenizer):
    rng = random.Random(0)
    parts = [
        *"    \n\t\r\x1c\x85\u00a0\u180e\u2003\u200b\u3000\ufeff'.é漢😀07s",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [
        " " * 100_000 + "a",
        "".join(f"{chr(code)}'s " for code in range(0xE000, 0x32000, 7)),
    ]
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert list(map(ByteBpe(tokenizer.to_str()).encode, texts)) == expected


def test_rejects_unsupported_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(no_docs, tokenizer_file("word_bpe_49k.json"))


def test_each_bin_assignment_minimizes_sum_of_squares():
    capacity, lengths, gaps = 12, np.random.default_rng(0).integers(1, 13, 300), []

    def placement_cost(bin_index, length):
        new_gaps = [*gaps, capacity]
        new_gaps[bin_index] -= length
        return (
            sum(
                count**2
                for gap, count in Counter(new_gaps).items()
                if 0 < gap < capacity
            ),
            new_gaps[bin_index],
        )

    for length, bin_index, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity)
    ):
        costs = [
            placement_cost(candidate_bin, length)
            for candidate_bin, gap in enumerate([*gaps, capacity])
            if gap >= length
        ]
        assert placement_cost(bin_index, length) == min(costs)
        gaps += [capacity] * (bin_index + 1 - len(gaps))
        assert offset == capacity - gaps[bin_index]
        gaps[bin_index] -= length
    with pytest.raises(ValueError, match="from 1 to 12"):
        pack_sum_of_squares(np.array([13]), capacity)


def test_edge_case_rows_round_trip_through_packing(odd_docs, path, tokenizer):
    packed_df = pack_chunks(tokenize_and_chunk(odd_docs, path, 512), 512, lot_size=50)
    expected = list(reference_chunks(tokenizer, EDGE_CASE_ROWS, 512))
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        expected
    )
    validate_and_get_sequence_lengths(
        collect_rows(packed_df, "sequence_id", "offset", "length"), 512
    )
    unpacked = Counter(
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in collect_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 512])
    )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected)
    assert collect_multiset(
        pack_chunks(packed_df.repartition(5), 512, lot_size=50)
    ) == collect_multiset(packed_df)


def test_empty_input(no_docs, path):
    assert pack_chunks(tokenize_and_chunk(no_docs, path)).collect() == []


def test_query_has_high_packing_efficiency(spark, generated, tokenizer):
    result_df = packed_sequences(spark, generated)
    chunks = reference_chunks(
        tokenizer, sql_rows(generated, "SELECT doc_id, text FROM documents"), 2048
    )
    assert collect_multiset(result_df.drop("sequence_id", "offset")) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    sequence_lengths = validate_and_get_sequence_lengths(
        collect_rows(result_df, "sequence_id", "offset", "length"), 2048
    )
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)
