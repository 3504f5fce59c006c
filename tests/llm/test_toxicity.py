"""Tests for toxicity classification. All offensive words and phrases are made up."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from playmart.llm import convnet
from playmart.llm.queries import toxicity_scores
from playmart.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    train_classifier,
    training_sample,
)
from tests.helpers import collect_multiset, make_df, collect_rows, sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def surround_with_random_text(rng, phrase, max_words=15):
    return f"{generate_text(rng, rng.randint(0, max_words), 200)} {phrase} {generate_text(rng, rng.randint(0, max_words), 200)}"


def hash_texts(texts):
    return [convnet.hash_words(pa.array([text]))[0] for text in texts]


def test_gradients_match_finite_differences():
    rng = random.Random(0)
    texts = [generate_text(rng, 12, 8) for _ in range(6)]
    labels = np.array([0, 1] * 3)
    model = convnet.train(hash_texts(texts), labels, epochs=1)
    hashes, offsets = convnet.hash_words(pa.array(texts))

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.score(pa.array(texts)))).mean()

    for parameter, gradient in zip(
        model.parameters, model.gradients(model.rows(hashes), offsets, labels)
    ):
        max_grad_index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        parameter.flat[max_grad_index] += 1e-4
        assert (compute_loss() - baseline_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_grad_index], rel=0.05
        )
        parameter.flat[max_grad_index] -= 1e-4


def test_wide_filters_learn_toxic_phrase_made_of_non_toxic_words():
    rng = random.Random(1)
    texts = [
        surround_with_random_text(
            rng,
            "soggy turnip" if n % 2 else f"turnip {generate_text(rng, 3, 200)} soggy",
        )
        for n in range(2400)
    ]
    labels = np.arange(2400) % 2
    model = convnet.train(hash_texts(texts[:2000]), labels[:2000])
    assert ((model.score(pa.array(texts[2000:])) > 0.5) == labels[2000:]).mean() > 0.97


def test_score_uses_full_text_and_is_independent_of_batching(spark):
    rng = random.Random(2)
    rows = [
        (n, surround_with_random_text(rng, "grobnak " * 3 * (n % 4 == 0)))
        for n in range(400)
    ]
    model = train_classifier(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    long_text = generate_text(rng, 200_000)
    texts = [f"{long_text} GROBNAK!", long_text, "grobnak", None, "grobnak", ""]
    scores = model.score(pa.array(texts))
    assert list(scores >= 0.7) == [True, False] * 3
    assert scores == pytest.approx(
        [model.score(pa.array([text or ""]))[0] for text in texts], abs=1e-5
    )


def test_training_sample_respects_text_and_byte_limits(spark):
    rows = [(n, f"{n:04} " * (20 if n % 2 else 2)) for n in range(400)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(400)])
    sample_df = training_sample(
        make_documents_df(spark, rows), labels_df, max_texts=30, max_bytes=1000
    )
    assert Counter(
        (row.toxic, len(row.text.split())) for row in sample_df.collect()
    ) == {(0, 2): 30, (1, 20): 10}


def test_training_sample_removes_near_duplicates(spark):
    text = generate_text(random.Random(3), 500)
    near_duplicates_df = make_documents_df(
        spark, [(n, f"{text} {n}") for n in range(300)]
    )
    assert (
        training_sample(
            near_duplicates_df,
            make_labels_df(spark, [(n, 1) for n in range(300)]),
            1000,
            10**7,
        ).count()
        == 1
    )


def test_thresholds_are_calibrated_per_language(spark):
    examples = [
        ("low", 0.305, 1),
        ("low", 0.1, 0),
        (None, 0.855, 0),
        (None, 1.0, 1),
        ("usual", 0.9, 1),
    ] * 20
    examples += [("few", 0.2, 1)]
    score_rows = [
        (n, lang, 8 * n, score) for n, (lang, score, _) in enumerate(examples)
    ]
    scores_df = make_df(
        spark, "doc_id bigint, lang string, text_key bigint, score double", score_rows
    )
    thresholds_df = calibrate_thresholds(
        scores_df,
        make_labels_df(spark, [(n, row[2]) for n, row in enumerate(examples)]),
    )
    assert dict(collect_rows(thresholds_df)) == {
        "low": 0.3,
        None: 0.86,
        "usual": 0.7,
        "few": 0.7,
    }


def test_calibration_uses_all_labelled_texts_outside_training_sample(spark):
    rng = random.Random(4)
    rows = [
        (n, surround_with_random_text(rng, "grobnak " * 3 * (n % 2)))
        for n in range(600)
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(600)])
    model = train_classifier(docs_df, labels_df, max_texts=150)
    training_texts = {
        row.text
        for row in training_sample(docs_df, labels_df, 150, 6_000_000).collect()
    }

    # Every text scores 0.975, so all three non-toxic texts of a language are needed to raise its threshold above that.
    model = replace(model, weights=0 * model.weights, bias=np.log([39.0]))
    held_out_texts = sorted({text for _, text in rows} - training_texts)[:240]
    lang_by_text = {
        text: f"lang{index // 3}" for index, text in enumerate(held_out_texts)
    } | dict.fromkeys(training_texts, "trained")
    multilingual_df = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(n, *row) for n, row in enumerate(lang_by_text.items())],
    )
    result_df = classify_toxicity(
        multilingual_df, multilingual_df.select("doc_id", lit(0).alias("toxic")), model
    )
    assert dict(collect_rows(result_df, "lang", "threshold")) == dict.fromkeys(
        lang_by_text.values(), 0.98
    ) | {"trained": 0.7}


@pytest.mark.parametrize(
    "known",
    [[], [(0, 0), (1, None), (None, 1), (20, 0), (26, 0), (28, 1), (28, 0), (99, 1)]],
)
def test_edge_case_rows_have_valid_scores_and_default_threshold(spark, odd_docs, known):
    result_df = classify_toxicity(odd_docs, make_labels_df(spark, known))
    assert collect_multiset(result_df, "doc_id", "lang") == Counter(
        (row[0], row[2]) for row in EDGE_CASE_ROWS
    )
    scores = dict(collect_rows(result_df, "doc_id", "score"))
    assert all(0 < score < 1 for score in scores.values())
    assert (scores[20], scores[29]) == pytest.approx((scores[21], scores[-(2**63)]))
    assert set(collect_rows(result_df, "threshold")) == {(0.7,)}


def test_empty_input(spark, no_docs):
    assert classify_toxicity(no_docs, make_labels_df(spark, [(1, 1)])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.7) for row in result)
    labels = dict(sql_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
