import math
import random
from collections import Counter

import pytest

from playmart.llm import backoff
from playmart.llm.backoff import backoff_scores
from playmart.llm.ngram_tables import Layout
from playmart.llm.queries import BACKOFF_SCORES_SQL, language_model_scores
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)


def count_ngrams(text, order):
    words = split_words(text)
    spans = (
        (start, start + width)
        for width in range(order + 1)
        for start in range(len(words))
    )
    return Counter(tuple(words[start:end]) for start, end in spans if end <= len(words))


def reference_scores(rows, order, corpus=None):
    counts = Counter()
    for row in rows if corpus is None else corpus:
        counts.update(count_ngrams(row[1], order))
    for doc_id, text, *_ in rows:
        words, backoffs, score = split_words(text), 0, 0.0
        held_out = count_ngrams(text, order) if corpus is None else Counter()
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while len(ngram) > 1 and counts[ngram] == held_out[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            score += math.log10(
                max(counts[ngram] - held_out[ngram], 1)
                / max(counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
            )
        score += backoffs * math.log10(0.4)
        yield doc_id, len(words), backoffs, score, (
            10 ** (-score / len(words)) if words else None
        )


def make_repetitive_rows(seed):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(0, 60), vocabulary=12))
        for doc_id in range(80)
    ]


def test_leave_one_out_scores_match_reference_on_edge_cases(odd_docs):
    assert_same_rows(
        collect_rows(backoff_scores(odd_docs)),
        list(reference_scores(EDGE_CASE_ROWS, 3)),
    )


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 100), (3, 6), (4, 3)])
def test_scores_are_independent_of_block_size_and_fan_out(spark, order, max_fan_out):
    rows = make_repetitive_rows(order)
    scored_df = backoff_scores(
        make_documents_df(spark, rows),
        order=order,
        block_bytes=700,
        max_fan_out=max_fan_out,
    )
    assert_same_rows(collect_rows(scored_df), list(reference_scores(rows, order)))


@pytest.mark.parametrize(
    "corpus", [make_repetitive_rows(5), []], ids=["other", "empty"]
)
def test_uses_only_ngram_counts_from_separate_corpus(spark, corpus):
    rows = [*make_repetitive_rows(6), (99, "never seen before")]
    scored_df = backoff_scores(
        make_documents_df(spark, rows), make_documents_df(spark, corpus)
    )
    assert_same_rows(collect_rows(scored_df), list(reference_scores(rows, 3, corpus)))


@pytest.mark.parametrize("separate", [False, True])
def test_duplicate_rows_are_fully_counted_but_deduplicated_before_block_scoring(
    spark, monkeypatch, separate
):
    rows = make_repetitive_rows(7)
    input_counts = []
    original_score_blocks = backoff._score_blocks
    rows_with_duplicates = [*rows, *[(None, rows[0][1])] * 500]

    def score_blocks_spy(distinct_df, *args):
        input_counts.append(distinct_df.count())
        return original_score_blocks(distinct_df, *args)

    monkeypatch.setattr(backoff, "_score_blocks", score_blocks_spy)
    docs = make_documents_df(spark, rows_with_duplicates)
    scored_df = backoff_scores(docs, docs if separate else None)
    assert_same_rows(
        collect_rows(scored_df),
        list(
            reference_scores(
                rows_with_duplicates, 3, rows_with_duplicates if separate else None
            )
        ),
    )
    assert input_counts == [(len(rows) + 1) * (1 + separate)]


def test_empty_input_returns_no_rows(no_docs):
    assert backoff_scores(no_docs).collect() == []


def test_large_corpus_layout_uses_two_hops():
    assert Layout.covering(25_000_000, 16_384) == Layout(fan_out=5000, hops=2)


def test_query_matches_reference_sql_and_scans_input_once(spark, generated):
    result = language_model_scores(spark, generated)
    assert_matches_sql(result, generated, BACKOFF_SCORES_SQL)
    assert get_final_plan(result).count("FileScan") == 1
