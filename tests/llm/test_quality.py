import random
from collections import Counter

import numpy as np
import pytest

from playmart.llm.outliers import chi_square_quantile, robust_estimates, with_distance
from playmart.llm.quality import evaluate_quality
from playmart.llm.queries import TEXT_STATISTICS_SQL, quality_verdicts
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    collect_multiset,
    make_df,
    collect_rows,
    override_conf,
    sql_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_rows_have_expected_counts_and_verdicts(odd_docs):
    result_df = evaluate_quality(odd_docs)
    assert collect_multiset(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (row[0], *reference_counts(row[1])) for row in EDGE_CASE_ROWS
    )
    for row in result_df.collect():
        assert (
            row.base_failed
            == (row.doc_id in (20, 21, 22, 23, 24, 25, 27))
            == (row.distance is None)
        )
        assert row.kept == (not row.base_failed)


def test_empty_input(no_docs):
    assert evaluate_quality(no_docs).collect() == []


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    rng = random.Random(2)

    def make_table_text():
        return generate_text(rng, rng.randint(80, 300)).replace(" ", " | ")

    rows = [
        (doc_id, generate_text(rng, rng.randint(80, 300)), "en", "news")
        for doc_id in range(40)
    ]
    rows += [(doc_id, make_table_text(), "en", "tables") for doc_id in range(100, 140)]
    duplicate_text = make_table_text()
    outliers = [
        (doc_id, duplicate_text, "en", "news") for doc_id in range(200, 300)
    ] + [(300, generate_text(rng, 200), "en", "tables")]
    result_df = evaluate_quality(make_documents_df(spark, rows + outliers))
    assert sorted(
        collect_rows(result_df.filter("NOT kept"), "doc_id", "base_failed")
    ) == [(row[0], False) for row in outliers]


def test_robust_estimates_recover_inlier_mean_and_covariance(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    # These are multivariate outliers: neither coordinate is extreme on its own.
    points = np.vstack(
        [
            rng.multivariate_normal([5, -2], covariance, 4500),
            rng.normal([7.5, -3.5], 0.1, (500, 2)),
        ]
    )
    points_df = make_df(
        spark,
        "lang string, x double, y double",
        [(None, *point) for point in points.tolist()],
    )
    with override_conf(spark, LARGE_DATA_CONF):
        estimates_df = robust_estimates(
            points_df.repartition(4), ["lang"], {"x": 0.01, "y": 0.01}
        )
        distances = dict(
            collect_rows(
                with_distance(points_df, estimates_df, ["lang"], ["x", "y"]),
                "x",
                "distance",
            )
        )
    (estimate,) = estimates_df.collect()
    whitening_matrix = np.array(
        [[estimate.whiten_0_0, 0], [estimate.whiten_1_0, estimate.whiten_1_1]]
    )
    assert [estimate.centre_0, estimate.centre_1] == pytest.approx([5, -2], abs=0.2)
    assert np.linalg.inv(whitening_matrix.T @ whitening_matrix) == pytest.approx(
        covariance, rel=0.3
    )
    is_outlier = np.array([distances[x] for x in points[:, 0]]) > 4
    assert is_outlier[4500:].all() and is_outlier[:4500].mean() < 0.002


def test_chi_square_quantiles_match_published_tables():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.999, 7),
    ] == pytest.approx([3.841, 24.322], abs=1e-3)


def test_query_matches_reference_sql_and_labels(spark, generated):
    result_df = quality_verdicts(spark, generated)
    assert_matches_sql(
        result_df.drop("kept", "distance"), generated, TEXT_STATISTICS_SQL
    )
    verdicts = dict(collect_rows(result_df.filter("NOT base_failed"), "doc_id", "kept"))
    for quality in (0, 1):
        labelled_rows = sql_rows(
            generated, f"SELECT doc_id FROM labels WHERE quality = {quality}"
        )
        assert (
            np.mean(
                [
                    verdicts[doc_id] == quality
                    for (doc_id,) in labelled_rows
                    if doc_id in verdicts
                ]
            )
            > 0.95
        )
