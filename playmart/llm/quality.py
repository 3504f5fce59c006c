"""Quality filtering: fixed rules for short or repetitive texts, followed by per-group outlier detection."""

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from playmart.llm.documents import IDENTITY_COLUMNS, drop_documents, row_key
from playmart.llm.outliers import chi_square_quantile, robust_estimates, with_distance
from playmart.llm.tasks import map_text_batches
from playmart.llm.text_statistics import STATISTICS, text_statistics
from playmart.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Feature name -> (SQL expression, standard deviation floor). The transforms make each distribution
# roughly symmetric, and no feature scales with text length.
_OUTLIER_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "line_length": ("ln(n_words / n_lines)", 0.6),
    "symbols": ("sqrt(n_symbols / n_words)", 0.05),
    "digits": ("sqrt(n_digits / word_chars)", 0.1),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.08),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    tail_probability: float = 1e-6,
) -> DataFrame:
    """Return each row's identity and group columns, text statistics, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEATED_PERCENT`` percent of its words are in repeated 5-grams. The remaining documents are
    used to fit a robust estimate per group, and are kept unless their Mahalanobis distance is above the
    threshold that normally distributed data exceeds with probability ``tail_probability``.

    Texts are not truncated. Null or empty texts fail the base rules, and rows that fail them have a null
    distance. A null language or source is a valid group key, and the only document in a group is never
    an outlier. A distance equal to the threshold passes. Duplicate rows get the same result, ``doc_id``
    may be null, other columns are ignored, and empty input produces empty output.
    """
    texts_df = docs.select("doc_id", row_key(docs), *group_cols, "text")
    stats_df = materialize(
        map_text_batches(
            texts_df, text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
        )
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    features = {
        name: when(~base_failed, expr(formula))
        for name, (formula, _) in _OUTLIER_FEATURES.items()
    }
    features_df = stats_df.withColumns({"base_failed": base_failed, **features})

    std_floors = {name: std_floor for name, (_, std_floor) in _OUTLIER_FEATURES.items()}
    scored_df = with_distance(
        features_df,
        robust_estimates(features_df.filter(~base_failed), group_cols, std_floors),
        group_cols,
        list(std_floors),
    )
    passes_quality = ~base_failed & (
        col("distance")
        <= sqrt(chi_square_quantile(1 - tail_probability, len(std_floors)))
    )
    return scored_df.select(
        *IDENTITY_COLUMNS,
        *group_cols,
        *STATISTICS,
        "base_failed",
        passes_quality.alias("kept"),
        "distance",
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return drop_documents(docs, evaluate_quality(docs).filter(~col("kept")))
