"""Per-document text statistics used by the quality filters."""

import string

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import count_occurrences, segment_sums
from playmart.llm.words import WHITE_SPACE, Spans, TextBuffer, window_hashes

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
)
REPEAT_WIDTH = 5

_SYMBOLS = b"#*$%&|<>"
# In UTF-8, every byte of a character after the first falls in this range.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for each text. Lines are split on ``\\n``, and lines without words are ignored."""
    texts = TextBuffer(column)
    words = texts.split()
    lines = _lines_with_words(texts, words)
    distinct_line_counts = segment_sums(
        1 / count_occurrences(texts.hashes(lines), lines.owners),
        lines.bounds,
        np.float64,
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.bounds)
        - texts.count(WHITE_SPACE + _UTF8_CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": lines.counts - np.rint(distinct_line_counts).astype(np.int64),
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": lines.counts,
        "n_digits": texts.count(string.digits.encode()),
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
    }


def _lines_with_words(texts: TextBuffer, words: Spans) -> Spans:
    lines = texts.split(b"\n")
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    starts = lines.starts[has_words]
    return Spans(starts, lines.ends[has_words], np.searchsorted(starts, texts.bounds))


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    text_indices = words.owners
    ngram_starts, ngram_hashes = window_hashes(
        texts.hashes(words), text_indices, REPEAT_WIDTH
    )
    repeated_starts = ngram_starts[
        count_occurrences(ngram_hashes, text_indices[ngram_starts]) > 1
    ]
    in_repeated_ngram = np.zeros(len(text_indices), np.bool_)
    for offset in range(REPEAT_WIDTH):
        in_repeated_ngram[repeated_starts + offset] = True
    return segment_sums(in_repeated_ngram, words.bounds)
