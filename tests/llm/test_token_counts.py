import random
from collections import Counter

import pytest
from tokenizers import Tokenizer, models

from playmart.llm.queries import tokenizer_file, unigram_token_counts
from playmart.llm.token_counts import (
    SPACE_MARK,
    ViterbiCounter,
    Vocabulary,
    WordCache,
    count_tokens,
    read_vocabulary,
)
from tests.helpers import collect_multiset, sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(
        tokenizer_file("piece_bpe_32k.model"), scores_from_ranks=True
    )


def reference_token_counts(vocabulary, texts):
    """Return the token count of each text using the tokenizers library's Unigram model."""
    min_score = min(vocabulary.scores.values())
    reserved = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{value:02X}>" for value in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    return [
        len(tokenizer.encode(f" {text}".replace(" ", SPACE_MARK)).ids) if text else 0
        for text in texts
    ]


def expected_rows(vocabulary, rows):
    return Counter(
        zip(
            (row[0] for row in rows),
            reference_token_counts(vocabulary, [row[1] for row in rows]),
        )
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "letters", ["abé", "ab" + SPACE_MARK], ids=["within words", "across words"]
)
def test_counts_match_tokenizers_library_with_tied_scores(letters, byte_fallback):
    rng = random.Random(4)
    for _ in range(30):
        stems = ["".join(rng.choices(letters, k=rng.randint(0, 3))) for _ in range(40)]
        pieces = (SPACE_MARK * rng.randint(0, 2) + stem for stem in stems)
        vocabulary = Vocabulary(
            {piece: -float(rng.randint(1, 3)) for piece in pieces if piece},
            byte_fallback,
        )
        texts = [
            "".join(rng.choices("aaabbé  漢" + SPACE_MARK, k=rng.randint(0, 25)))
            for _ in range(100)
        ]
        assert ViterbiCounter(vocabulary).count(texts) == reference_token_counts(
            vocabulary, texts
        )


def test_word_cache_is_cleared_when_full():
    cache_misses = []
    cache = WordCache(lambda word: cache_misses.append(word) or len(word), capacity=4)
    assert [cache[word] for word in ("ab", "ab", "cde", "f", "ab")] == [2, 2, 3, 1, 2]
    assert cache_misses == ["ab", "cde", "f", "ab"]


def test_edge_case_rows_match_reference(odd_docs, vocabulary):
    assert collect_multiset(count_tokens(odd_docs, vocabulary)) == expected_rows(
        vocabulary, EDGE_CASE_ROWS
    )


def test_empty_input(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).collect() == []


def test_query_matches_reference_token_counts(spark, generated, vocabulary):
    rows = sql_rows(generated, "SELECT doc_id, text FROM documents")
    assert collect_multiset(unigram_token_counts(spark, generated)) == expected_rows(
        vocabulary, rows
    )
