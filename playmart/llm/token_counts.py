"""Count tokens for a unigram tokenizer (Kudo, "Subword regularization", 2018) without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces in a text, ordered by end position. The Viterbi
recurrence tracks only the best score and its token count, so it needs no lattice or backtracking.
The counts match those of the ``tokenizers`` library's unigram model with the same vocabulary.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from playmart.llm.tasks import split_batches_by_bytes

SPACE_MARK = "▁"

# Unigram tokenizers score an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log-probabilities. ``SPACE_MARK`` represents a space and is prepended to each text.

    With ``byte_fallback``, an unknown character produces one token per UTF-8 byte. Otherwise, consecutive
    unknown characters merge into a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False


def read_vocabulary(model_file: str, scores_from_ranks: bool = False) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model. The model's Unicode normalization, if any, is not applied.

    BPE models rank pieces by frequency but have no probabilities. ``scores_from_ranks`` derives them
    from the ranks using Zipf's law, giving a unigram tokenizer with the same pieces.
    """
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in reserved_checks)
    ]
    if scores_from_ranks:
        zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32).tolist()
    else:
        scores = map(model.get_score, regular_ids)
    return Vocabulary(
        dict(zip(model.id_to_piece(regular_ids), scores)),
        any(map(model.is_byte, piece_ids)),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row of ``docs``.

    Null or empty texts have zero tokens, and texts are never truncated. Ties between segmentations are
    broken by the longest last piece, then the one before it, and so on. Duplicate rows produce duplicate
    results, ``doc_id`` may be null, other columns are ignored, and empty input produces empty output.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in split_batches_by_bytes(batches):
            counter = counter or ViterbiCounter(Vocabulary(*broadcast_vocabulary.value))
            counts = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        count_batch_tokens, "doc_id long, n_tokens long"
    )


class ViterbiCounter:
    """Count the tokens in each text's highest-scoring segmentation.

    If no piece crosses a word boundary, words are segmented independently and their counts are cached.
    Single-precision scores are summed without rounding error, so this does not affect tie-breaking.
    """

    def __init__(self, vocabulary: Vocabulary):
        scores = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in vocabulary.scores.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        can_split_words = " " in scores and not any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._split = (
            re.compile(r" (?<=[^ ] )").split if can_split_words else lambda text: [text]
        )
        self._after_space = WordCache(
            lambda word: self._best_count(" " + word)
        ).__getitem__

    def count(self, texts: Sequence[str | None]) -> list[int]:
        """Return the token count for each text."""
        normalized_texts = [(text or "").replace(SPACE_MARK, " ") for text in texts]
        self._admit({" "}.union(*normalized_texts) - self._alphabet)
        return [
            sum(map(self._after_space, self._split(text))) if text else 0
            for text in normalized_texts
        ]

    def _admit(self, unknown_chars: set[str]) -> None:
        """Add unknown characters to the automaton so that a match ends at every position.

        A token count of zero marks characters that merge with adjacent unknowns into a single token.
        """
        for character in unknown_chars:
            num_tokens = (
                len(character.replace(" ", SPACE_MARK).encode())
                if self._byte_fallback
                else 0
            )
            self._automaton.add_word(character, (1, self._unknown_score, num_tokens))
        if unknown_chars:
            self._alphabet |= unknown_chars
            self._automaton.make_automaton()

    def _best_count(self, text: str) -> int:
        # Indexed by each prefix's last character position. The sentinel at index -1 represents the empty prefix.
        scores = [-inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        ends_in_unknown = [False] * (len(text) + 1)
        # Matches with the same end position arrive longest first, so the strict comparison keeps the longest on ties.
        for end, (length, score, num_tokens) in self._automaton.iter(text):
            prev_end = end - length
            score += scores[prev_end]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[prev_end] + (
                    num_tokens or not ends_in_unknown[prev_end]
                )
                ends_in_unknown[end] = not num_tokens
        return counts[-2]


class WordCache(dict):
    """Memoize an expensive per-word function, since most words occur repeatedly.

    The cache is cleared on a miss once its keys exceed ``capacity`` characters in total.
    """

    def __init__(self, compute: Callable[[str], object], capacity: int = 8_000_000):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._characters = 0

    def __missing__(self, word: str) -> object:
        if self._characters > self._capacity:
            self.clear()
            self._characters = 0
        self._characters += len(word)
        value = self[word] = self._compute(word)
        return value
