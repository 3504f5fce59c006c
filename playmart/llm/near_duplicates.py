"""Near-duplicate detection using MinHash LSH, with sequential Bayesian verification of candidates.

1. Compute a signature per text, and deduplicate texts with identical shingle sets to one representative.
2. Treat representatives that share an LSH band as candidates. Compare their hashes in batches, pruning
   a pair once the posterior rules it out. The remaining pairs form *candidate components*.
3. Shuffle only the texts in those components, and verify the remaining pairs in each on their full shingle sets.

Steps 2 and 3 never enumerate all pairs of a group; see :mod:`playmart.llm.linking`. Large groups of similar
texts that fall below the threshold, such as templated documents, are pruned using each text's unique shingles.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from playmart.llm.documents import IDENTITY_COLUMNS, replicate_documents, row_key
from playmart.llm.linking import PairTest, find_components_within_groups
from playmart.llm.minhash import ShingleSets, SimilarityConfig, prune_candidate_pairs
from playmart.llm.tasks import map_text_batches
from playmart.operators.joins import guarded, lookup_join, measured
from playmart.storage.scratch import materialize, materialize_result

# When sizing slices, a text gets one extra unit of weight per this many bytes.
_BYTES_PER_WEIGHT = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_size: int = 512,
) -> DataFrame:
    """Return the identity columns, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Near-duplicate pairs form connected components. Each is identified by its smallest ``doc_id``, and that
    document is kept. There are no false positives, and false negatives are bounded by ``similarity``. The
    threshold is inclusive. ``slice_size`` limits how many documents a task compares at once and does
    not affect the result.

    Texts are never truncated. Null texts and texts with no words match nothing and are kept. Null ids
    sort last, and ties on id are broken by content hash. Duplicate rows get the same result,
    extra columns are ignored, and empty input produces empty output.
    """
    return materialize_result(
        docs.sparkSession, lambda: _flag_duplicates(docs, similarity, slice_size)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per :func:`find_near_duplicates` component, even if it has exact duplicates."""
    return replicate_documents(
        docs, find_near_duplicates(docs, similarity), F.max("kept")
    )


def _flag_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, slice_size: int
) -> DataFrame:
    texts = docs.select("doc_id", row_key(docs), "text")
    sketches = guarded(_compute_sketches(texts, similarity))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *IDENTITY_COLUMNS)
    representative = min_by(
        struct(*IDENTITY_COLUMNS, "n_shingles", "weight", "signature"), sort_key
    ).alias("first")
    sets = sketches.filter(col("n_shingles") > 0).groupBy("digest").agg(representative)
    sets = guarded(
        sets.select(monotonically_increasing_id().alias("node"), "digest", "first.*")
    )

    linked = lookup_join(
        _find_components(texts, sets, similarity, slice_size), sets, ["node"]
    )
    linked = guarded(linked.select("digest", "component", sort_key.alias("rank")))
    component_keys = lookup_join(
        linked,
        linked.groupBy("component").agg(F.min("rank").alias("keeper")),
        ["component"],
    )
    keys_by_digest = sets.select("digest", sort_key.alias("keeper")).unionByName(
        component_keys.select("digest", "keeper")
    )
    labelled = lookup_join(
        sketches,
        keys_by_digest.groupBy("digest").agg(F.min("keeper").alias("keeper")),
        ["digest"],
        "left",
    )
    canonical_key = coalesce("keeper", sort_key)
    result_cols = (
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )
    return labelled.select(*IDENTITY_COLUMNS, "n_shingles", *result_cols)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(column: pa.Array) -> dict[str, np.ndarray | list[bytes]]:
        sets = ShingleSets(column, similarity.shingle_words)
        return {
            "n_shingles": sets.sizes,
            "digest": [digest.tobytes() for digest in sets.digests()],
            "signature": [
                signature.tobytes() for signature in sets.signatures(similarity.hashes)
            ],
        }

    weighted = texts.withColumn(
        "weight", floor(octet_length("text") / _BYTES_PER_WEIGHT) + 1
    )
    return map_text_batches(
        weighted, sketch_batch, "n_shingles long, digest binary, signature binary"
    )


def _find_components(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, slice_size: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``sets`` that has a verified match."""
    band_width = similarity.band_hashes
    bands = sets.withColumn(
        "start",
        explode(lit(list(range(1, similarity.bands * band_width + 1, band_width)))),
    )
    bucket_id = xxhash64("start", substring("signature", "start", band_width))
    buckets = bands.select(bucket_id.alias("group"), "node", lit(1).alias("weight"))
    signatures = sets.select("node", "n_shingles", "signature")
    candidate_filter = partial(_find_candidate_nodes, texts, sets, similarity)
    candidate_components = find_components_within_groups(
        buckets, signatures, _signature_test(similarity), candidate_filter, slice_size
    )

    candidates = measured(
        lookup_join(
            candidate_components,
            sets.select("node", *IDENTITY_COLUMNS, "weight"),
            ["node"],
        )
    )
    candidate_texts = (
        lookup_join(texts, candidates, IDENTITY_COLUMNS, nulls_match=True)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    members = candidates.select(col("component").alias("group"), "node", "weight")
    # Signatures are too wide to broadcast. A sort-merge join adds them without shuffling the texts again.
    items = materialize(candidate_texts.join(signatures.hint("merge"), "node"))
    return find_components_within_groups(
        materialize(members),
        items,
        _exact_test(similarity),
        candidate_filter,
        slice_size,
    )


def _find_candidate_nodes(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, nodes: DataFrame
) -> DataFrame:
    """Filter ``nodes`` to those that may match another input node, and add an ``active`` flag.

    A shingle unique to one node lowers its similarity to every other node, so a text with too many unique
    shingles cannot match. In a matching pair, the text with fewer unique shingles would still meet the
    threshold if the other had the same number. Texts that satisfy this bound are active.
    """

    def extract_shingles(column: pa.Array) -> dict[str, list[np.ndarray]]:
        return {"shingles": ShingleSets(column, similarity.shingle_words).lists()}

    selected_sets = lookup_join(
        sets.select("node", *IDENTITY_COLUMNS, "n_shingles"), nodes, ["node"], "semi"
    )
    node_texts = lookup_join(
        texts, measured(selected_sets), IDENTITY_COLUMNS, nulls_match=True
    ).select("node", "text")
    node_shingles = map_text_batches(
        node_texts, extract_shingles, "shingles array<long>"
    ).select("node", explode("shingles").alias("shingle"))
    node_ranges = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unique_counts = (
        node_ranges.filter(col("node") == col("last"))
        .groupBy("node")
        .agg(count("*").alias("own"))
    )

    size = col("n_shingles")
    num_unique = coalesce("own", lit(0))
    candidates = lookup_join(selected_sets, unique_counts, ["node"], "left").filter(
        100 * (size - num_unique) >= similarity.percent * size
    )
    return candidates.select(
        "node",
        (100 * (size - num_unique) >= similarity.percent * (size + num_unique)).alias(
            "active"
        ),
    )


def _signature_test(similarity: SimilarityConfig) -> Callable[[pa.Table], PairTest]:
    """Return a factory for pair tests that prune by set size ratio, then by signature matches."""
    min_matches = similarity.least_matches()

    def build_pair_test(table: pa.Table) -> PairTest:
        sizes = table["n_shingles"].to_numpy()
        signatures = np.frombuffer(
            b"".join(table["signature"].to_pylist()), np.uint8
        ).reshape(len(table), -1)

        def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_sizes = np.minimum(sizes[left], sizes[right])
            max_sizes = np.maximum(sizes[left], sizes[right])
            pairs = np.flatnonzero(100 * min_sizes >= similarity.percent * max_sizes)
            return pairs[
                prune_candidate_pairs(
                    signatures, left[pairs], right[pairs], min_matches
                )
            ]

        return filter_pairs

    return build_pair_test


def _exact_test(similarity: SimilarityConfig) -> Callable[[pa.Table], PairTest]:
    """Return a factory for pair tests that apply the signature test, then verify exact Jaccard similarity."""
    build_signature_test = _signature_test(similarity)

    def build_pair_test(table: pa.Table) -> PairTest:
        signature_test = build_signature_test(table)
        sets = ShingleSets(table["text"], similarity.shingle_words)

        def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = signature_test(left, right)
            return pairs[sets.similar(left[pairs], right[pairs], similarity.percent)]

        return filter_pairs

    return build_pair_test
