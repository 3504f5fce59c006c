"""Vectorized tokenization and word hashing for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    segment_positions,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return segment_ids(self.bounds)


class TextBuffer:
    """A contiguous buffer of newline-terminated UTF-8 texts. Null texts are treated as empty.

    ``translation`` is an optional :meth:`bytes.translate` table applied when the buffer is built.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.bounds = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        # Pad the buffer so that the last word can be read eight bytes at a time.
        self._bytes = b"\n".join([*encoded, b"\n" * 8]).translate(translation)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self._bytes.translate(bytes(value in byte_set for value in range(256))),
            np.bool_,
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return segment_sums(self.among(byte_set), self.bounds)

    def split(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Split the texts into maximal runs of non-separator bytes. ``separators`` must include the newline."""
        edges = np.flatnonzero(np.diff(self.among(separators), prepend=True))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix64(
            (uint64_view[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )

        long_spans = np.flatnonzero(lengths > 8)
        bounds = lengths_to_offsets((lengths[long_spans] - 1) // 8)
        span_ids = long_spans[segment_ids(bounds)]
        byte_offsets = 8 * segment_positions(bounds) + 8
        tail_chunks = (
            uint64_view[spans.starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64)),
            bounds,
            np.uint64,
        )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of ``width`` words that lies within a single text."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_windows]
    starts = np.flatnonzero(text_ids[:num_windows] == text_ids[width - 1 :])
    return starts, mix64(hashes[starts])
