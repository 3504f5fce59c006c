"""Toxicity filtering with a convolutional classifier trained on labelled documents and per-language thresholds."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from playmart.llm.convnet import ConvNet, hash_words, train
from playmart.llm.documents import drop_documents, row_key
from playmart.llm.minhash import ShingleSets, SimilarityConfig
from playmart.llm.tasks import map_text_batches
from playmart.operators.duplicates import first_per_key
from playmart.operators.joins import lookup_join, measured
from playmart.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.7

# Hold out one in N labelled texts from training, so that even a small input has calibration data.
_CALIBRATION_MODULUS = 8
_THRESHOLD_STEPS = 100
# Regularization weight: the penalty, in misclassifications, per unit of distance from the default threshold.
_RELUCTANCE = 10

_MINHASH_COLUMNS = ("minimum_1", "minimum_2", "minimum_3", "minimum_4")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5_000,
    max_bytes: int = 6_000_000,
    seed: int = 0,
) -> ConvNet:
    """Train a classifier on the texts in ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training runs in a single task on :func:`training_sample`, bounded by ``max_texts`` and ``max_bytes``.
    With no labels, every text scores about 0.12.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, targets, text_keys = [], [], []
        for batch in batches:
            texts += (
                hash_words(batch["text"].slice(index, 1))[0]
                for index in range(len(batch))
            )
            targets += batch["toxic"].to_pylist()
            text_keys += batch["text_key"].to_pylist()
        model = replace(
            train(texts, np.array(targets, int), seed=seed), trained_on=text_keys
        )
        yield pa.record_batch({"arrays": [pickle.dumps(vars(model))]})

    sample = (
        training_sample(docs, labels, max_texts, max_bytes)
        .repartition(1)
        .sortWithinPartitions("text_key")
    )
    model_rows = sample.mapInArrow(fit_partition, "arrays binary").collect()
    return (
        ConvNet(**pickle.loads(model_rows[0].arrays))
        if model_rows
        else train([], np.empty(0, int), seed=seed)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample whole labelled texts in hash order, up to ``max_texts`` texts and ``max_bytes`` bytes per class.

    Texts that share a MinHash value are deduplicated within each class. Otherwise a large cluster of
    near-duplicates would dominate the sample and make all of its words look predictive. Null labels and
    null ids are ignored, and a text with conflicting labels is treated as toxic.
    """
    texts = docs.select(
        "doc_id",
        "text",
        _text_key(),
        coalesce(octet_length("text"), lit(0)).alias("bytes"),
    )
    signatures = map_text_batches(
        texts,
        _compute_minhashes,
        ", ".join(f"{name} long" for name in _MINHASH_COLUMNS),
    )
    eligible = _join_labels(signatures, labels).filter(
        ~_is_calibration_text(col("text_key")) & (col("bytes") <= max_bytes)
    )
    deduplicated = eligible.groupBy("text_key", "bytes", *_MINHASH_COLUMNS).agg(
        F.max("toxic").alias("toxic")
    )
    for name in _MINHASH_COLUMNS:
        deduplicated = first_per_key(
            deduplicated, [name, "toxic"], xxhash64("text_key")
        )
    deduplicated = materialize(deduplicated.drop(*_MINHASH_COLUMNS))

    is_sampled = lit(False)
    for label in (0, 1):
        candidates = (
            deduplicated.filter(col("toxic") == label)
            .orderBy("text_key")
            .limit(max_texts)
            .collect()
        )
        if sample_size := sum(
            total <= max_bytes for total in accumulate(row.bytes for row in candidates)
        ):
            is_sampled |= (col("toxic") == label) & (
                col("text_key") <= candidates[sample_size - 1].text_key
            )
    sample = docs.select(_text_key(), "text").join(
        broadcast(deduplicated.filter(is_sampled)), "text_key"
    )
    return sample.dropDuplicates(["text_key"])


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return each row's identifiers, ``lang``, ``text_key`` and a ``score`` in [0, 1] based only on its full text."""
    texts = docs.select("doc_id", row_key(docs), "lang", _text_key(), "text")
    return map_text_batches(
        texts, lambda column: {"score": model.score(column)}, "score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, trained_on: Sequence[int] = ()
) -> DataFrame:
    """Select the ``threshold`` for each ``lang`` that minimizes errors on its held-out labelled texts.

    Each distinct labelled text counts once, unless its ``text_key`` is in ``trained_on``.
    Thresholds are regularized towards ``DEFAULT_THRESHOLD``, so a language with few labels stays
    close to the default. Ties resolve to the highest threshold.
    """
    training_keys = scores.sparkSession.createDataFrame(
        pa.table({"text_key": pa.array(trained_on, pa.int64())})
    )
    holdout = _join_labels(
        scores.join(broadcast(training_keys), "text_key", "anti"), labels
    )
    texts = holdout.groupBy("lang", "text_key").agg(
        F.max("score").alias("score"), F.max("toxic").alias("toxic")
    )
    score_bins = texts.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("level")
    )
    # Raising the threshold past a bin adds a false negative per toxic text and removes a false positive per clean one.
    error_deltas = score_bins.agg(F.sum(2 * col("toxic") - 1).alias("change"))
    grid = (
        error_deltas.select("lang")
        .distinct()
        .withColumn("level", explode(lit(list(range(_THRESHOLD_STEPS)))))
    )
    lower_bins = (
        Window.partitionBy("lang")
        .orderBy("level")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    threshold = col("level") / _THRESHOLD_STEPS
    cost = coalesce(F.sum("change").over(lower_bins), lit(0)) + _RELUCTANCE * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    costs = error_deltas.unionByName(grid, allowMissingColumns=True).withColumn(
        "cost", F.round(cost, 6)
    )
    candidates = costs.filter(col("level").between(1, _THRESHOLD_STEPS - 1))
    return candidates.groupBy("lang").agg(
        min_by(threshold, struct("cost", -threshold)).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Return each document's identifiers, ``lang``, ``score``, per-language ``threshold`` and ``rejected`` flag.

    If ``model`` is omitted, one is trained on ``docs`` and ``labels``. Scores at or above the threshold
    are rejected. Null text is scored as empty, and text is never truncated. A null language forms its
    own group, and languages without labels use ``DEFAULT_THRESHOLD``. Duplicate rows get the same
    result, ids may be null, other columns are ignored, and empty input produces empty output.
    """
    model = model or train_classifier(docs, labels)
    scores = materialize(score_toxicity(docs, model))
    thresholds = measured(calibrate_thresholds(scores, labels, model.trained_on))
    joined = lookup_join(scores, thresholds, ["lang"], "left", nulls_match=True)
    with_thresholds = joined.withColumn(
        "threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD))
    )
    return with_thresholds.withColumn(
        "rejected", col("score") >= col("threshold")
    ).drop("text_key")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Drop the rows rejected by :func:`classify_toxicity`, preserving all columns."""
    return drop_documents(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    return lookup_join(
        df,
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        ["doc_id"],
    )


def _compute_minhashes(texts: pa.Array) -> dict[str, np.ndarray]:
    return dict(
        zip(
            _MINHASH_COLUMNS,
            ShingleSets(texts, SimilarityConfig.shingle_words)
            .minima(len(_MINHASH_COLUMNS))
            .T,
        )
    )


def _text_key() -> Column:
    """Hash the text so that duplicates share a key and cannot leak across the training/calibration split."""
    return xxhash64(coalesce("text", lit(""))).alias("text_key")


def _is_calibration_text(text_key: Column) -> Column:
    return pmod(text_key, lit(_CALIBRATION_MODULUS)) == 0
