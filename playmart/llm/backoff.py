"""Document scoring with a stupid-backoff n-gram model (Brants et al., "Large language models in MT", 2007).

A word's score is its relative frequency given its context. If the n-gram is unseen, the model drops the
first context word and applies a constant discount, backing off as far as the unigram frequency.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    try_divide,
)

from playmart.llm.arrays import count_occurrences, segment_positions, segment_sums
from playmart.llm.documents import IDENTITY_COLUMNS, row_key
from playmart.llm.ngram_tables import (
    REQUEST_SCHEMA,
    Layout,
    answer_count_requests,
    sum_counts_by_key,
    decode_reply_totals,
)
from playmart.llm.tasks import map_text_batches
from playmart.llm.words import TextBuffer, window_hashes
from playmart.operators.joins import lookup_join, measured
from playmart.storage.scratch import materialize

# Per-document overhead in a block, excluding the text.
_BYTES_PER_ROW = 32
_DEDUP_KEY = (*IDENTITY_COLUMNS, "scored")
_SCORES_SCHEMA = (
    "doc_id long, row_key long, n_words long, n_backoffs long, log10_score double"
)


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = 4 << 20,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    The model counts every n-gram of up to ``order`` words in ``corpus``, with no count cutoff. Without a corpus,
    scoring is leave-one-out over the rows of ``docs``, since a document would always match its own
    n-grams. Words are split on ASCII whitespace, and the first words of a text use the shorter
    contexts available. An unseen word gets a count of 1. ``n_backoffs`` is the number of times ``discount``
    was applied.

    Texts are compressed and shuffled once into blocks of about ``block_bytes``, which bounds task memory
    unless a single text is larger. Identical texts are spread across blocks by their ids, and duplicate rows
    enter a block once, with a count. A block sends requests to at most ``max_fan_out`` partitions of the
    count table. Neither option changes the result.

    A null or empty text has score 0 and a null perplexity. Duplicate rows are separate documents that contribute
    to each other's counts. Ids may be null, other columns are ignored, and empty input gives empty output.
    """
    rows = _with_roles(docs, counted=corpus is None, scored=True)
    if corpus is not None:
        rows = rows.unionByName(_with_roles(corpus, counted=True, scored=False))
    row_counts = materialize(
        rows.groupBy(*_DEDUP_KEY, "bytes").agg(count("*").alias("copies"))
    )
    is_duplicate = col("copies") > 1
    total_bytes, num_duplicate_keys = row_counts.agg(
        F.sum(col("bytes") + _BYTES_PER_ROW), count_if(is_duplicate)
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    layout = Layout.covering(
        max((total_bytes or 0) // block_bytes + 1, parallelism), max_fan_out
    )

    if num_duplicate_keys:
        distinct_scores = _score_blocks(
            _collapse_duplicates(rows, row_counts.filter(is_duplicate)),
            layout,
            order,
            discount,
        )
        scored = lookup_join(
            rows.filter("scored").select(*IDENTITY_COLUMNS),
            distinct_scores,
            IDENTITY_COLUMNS,
            nulls_match=True,
        )
    else:
        scored = _score_blocks(rows, layout, order, discount)
    return scored.drop("row_key").withColumn(
        "perplexity", F.pow(10, try_divide(-col("log10_score"), "n_words"))
    )


def _collapse_duplicates(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Deduplicate the rows listed in ``repeats``, scaling ``counted`` by their copies. No other text is shuffled."""
    joined = lookup_join(
        rows,
        measured(repeats.select(*_DEDUP_KEY, "copies")),
        _DEDUP_KEY,
        "left",
        nulls_match=True,
    )
    deduplicated = (
        joined.filter(isnotnull("copies"))
        .distinct()
        .withColumn("counted", col("counted") * col("copies"))
    )
    return joined.filter(isnull("copies")).unionByName(deduplicated).drop("copies")


def _score_blocks(
    rows: DataFrame, layout: Layout, order: int, discount: float
) -> DataFrame:
    """Hash-partition distinct rows into blocks, join their n-grams to the count table, and sum scores per document."""

    def build_requests(block: pa.Table) -> pa.Table:
        ngrams = _BlockNgrams(block, order, layout)
        return layout.requests(block["block"][0].as_py(), ngrams.keys, ngrams.counts)

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        scores = _BlockNgrams(block, order, layout).scores(
            decode_reply_totals(replies), discount
        )
        return pa.table(
            {name: block[name] for name in IDENTITY_COLUMNS} | scores
        ).filter(block["scored"])

    with_block_id = rows.withColumn("block", pmod("row_key", lit(layout.partitions)))
    blocks = map_text_batches(
        with_block_id, _compress_texts, "compressed binary"
    ).groupBy("block")
    replies = answer_count_requests(
        blocks.applyInArrow(build_requests, REQUEST_SCHEMA), layout
    ).groupBy("asker")
    return blocks.cogroup(replies).applyInArrow(score_block, _SCORES_SCHEMA)


class _BlockNgrams:
    """The exploded n-grams of a block: distinct ``keys`` with the ``counts`` that the block adds to the model.

    Includes the empty n-gram, which occurs once per word, so its total is the word count of the corpus.
    """

    def __init__(self, block: pa.Table, order: int, layout: Layout):
        texts = TextBuffer(_decompress_texts(block))
        self._words = texts.split()
        doc_weights = block["counted"].to_numpy()
        self._owners = self._words.owners
        self._counted = doc_weights > 0
        word_hashes = texts.hashes(self._words)
        self._firsts, ngram_hashes = zip(
            *(window_hashes(word_hashes, self._owners, n) for n in range(1, order + 1))
        )

        word_weights = doc_weights[self._owners]
        counts = np.concatenate(
            [[word_weights.sum()], *(word_weights[starts] for starts in self._firsts)]
        )
        keys = layout.keys(np.concatenate([np.zeros(1, np.uint64), *ngram_hashes]))
        self.keys, self.counts, key_indices = sum_counts_by_key(keys, counts)
        self._positions = np.split(
            key_indices[1:], np.cumsum([len(starts) for starts in self._firsts[:-1]])
        )

    def scores(self, totals: np.ndarray, discount: float) -> dict[str, np.ndarray]:
        """Return each document's word count, backoff count and log score, given corpus-wide totals for ``keys``."""
        doc_indices = self._owners
        offsets = self._words.bounds
        max_orders = np.minimum(segment_positions(offsets) + 1, len(self._firsts))
        # Count of the (n-1)-gram context in other documents, indexed by its start position.
        context_counts = np.maximum(totals[0] - self._words.counts * self._counted, 1)[
            doc_indices
        ]
        frequencies = 1 / context_counts
        matched_orders = np.ones(len(doc_indices), np.int64)
        for n, (starts, key_indices) in enumerate(
            zip(self._firsts, self._positions), start=1
        ):
            own_counts = (
                count_occurrences(key_indices.astype(np.uint64), doc_indices[starts])
                * self._counted[doc_indices[starts]]
            )
            other_counts = totals[key_indices] - own_counts
            matched_starts = starts[other_counts > 0]
            (
                frequencies[matched_starts + n - 1],
                matched_orders[matched_starts + n - 1],
            ) = (other_counts[other_counts > 0] / context_counts[matched_starts], n)
            context_counts[starts] = other_counts
        backoffs = segment_sums(max_orders - matched_orders, offsets)
        log_scores = segment_sums(
            np.log10(frequencies), offsets, np.float64
        ) + backoffs * np.log10(discount)
        return {
            "n_words": self._words.counts,
            "n_backoffs": backoffs,
            "log10_score": log_scores,
        }


def _with_roles(docs: DataFrame, counted: bool, scored: bool) -> DataFrame:
    role_columns = (
        lit(counted).cast("long").alias("counted"),
        lit(scored).alias("scored"),
    )
    text = coalesce("text", lit("")).cast("binary")
    key_columns = (col("doc_id").cast("long"), row_key(docs.select("doc_id", "text")))
    return docs.select(
        *key_columns, text.alias("text"), length(text).alias("bytes"), *role_columns
    )


def _compress_texts(texts: pa.Array) -> dict[str, list[bytes]]:
    """Compress texts with zstd. The shuffle codec has no entropy coding and would leave them about 50% larger."""
    return {
        "compressed": [
            pa.compress(text, "zstd", asbytes=True) for text in texts.to_pylist()
        ]
    }


def _decompress_texts(block: pa.Table) -> pa.Array:
    pairs = zip(block["compressed"].to_pylist(), block["bytes"].to_pylist())
    return pa.array(
        [
            pa.decompress(compressed, size, "zstd", asbytes=True)
            for compressed, size in pairs
        ],
        pa.large_binary(),
    )
