import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import linking
from playmart.llm.linking import spanning_links
from playmart.llm.minhash import (
    BATCH_HASHES,
    ShingleSets,
    SimilarityConfig,
    prune_candidate_pairs,
)
from playmart.llm.near_duplicates import find_near_duplicates
from playmart.llm.queries import near_duplicate_components
from tests.helpers import LARGE_DATA_CONF, collect_multiset, override_conf, sql_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(rows, percent):
    shingle_sets = [shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for row_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_index)
    labels = list(range(len(rows)))
    for (left, right), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if (
            100 * overlap
            >= percent * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            and labels[left] != labels[right]
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids_by_label = defaultdict(list)
    for row, label in zip(rows, labels):
        ids_by_label[label] += [row[0]] * (row[0] is not None)
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return Counter(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, component_ids)
    )


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def test_edge_case_rows_match_reference(odd_docs):
    assert collect_multiset(
        find_near_duplicates(odd_docs), *RESULT_COLUMNS
    ) == reference_components(EDGE_CASE_ROWS, 80)


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(("slice_size", "session"), [(512, {}), (8, LARGE_DATA_CONF)])
def test_clusters_chains_and_threshold_pairs_match_reference(
    spark, slice_size, session
):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(120)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 15))}" for _ in range(60)
    ]
    texts += [make_number_text(start, start + 104) for start in range(1000, 1200, 7)]
    texts += [
        make_number_text(0, 104),
        make_number_text(0, 89),
        make_number_text(200, 304),
        make_number_text(200, 288),
    ]
    texts += ["Two Words", "two\twords ", "two words more", "É", "é"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "TWO WORDS")]
    with override_conf(spark, session):
        result_df = find_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(percent=85), slice_size
        )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == reference_components(
        rows, 85
    )


def test_templated_documents_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    remaining_tiles = linking._remaining_tiles
    tiles_per_node = []

    def spy_remaining_tiles(candidates_df, slice_weight):
        tiles_df = remaining_tiles(candidates_df, slice_weight)
        tiles_per_node.append(tiles_df.count() / candidates_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "_remaining_tiles", spy_remaining_tiles)
    template = generate_text(rng, 104)
    texts = [
        f"{template} {generate_text(rng, rng.randint(20, 28))}" for _ in range(400)
    ]
    # Add a few near duplicates, plus an almost bare template that matches the documents with the shortest suffixes.
    texts += [f"{text} more" for text in texts[:3]] + [
        f"{template} {generate_text(rng, 5)}"
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(make_documents_df(spark, rows), slice_size=8)
    assert collect_multiset(result_df, *RESULT_COLUMNS) == reference_components(
        rows, 80
    )
    assert 0 < max(tiles_per_node) < len(rows) / 8 / 3


def test_does_not_broadcast_buckets_of_all_lsh_bands(spark, broadcasts):
    texts = [
        make_number_text(start, start + length)
        for start in range(0, 20_000, 200)
        for length in (100, 101)
    ]
    rows = list(enumerate(texts))
    assert collect_multiset(
        find_near_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_components(rows, 80)
    assert 0 < max(broadcasts) <= len(rows)


def test_cluster_of_similar_nodes_needs_one_comparison_per_node():
    compared_nodes = []

    def match_all(left, right):
        compared_nodes.extend(right)
        return np.arange(len(left))

    nodes, components = spanning_links(np.zeros(1000, int), np.arange(1000), match_all)
    assert len(compared_nodes) == len(nodes) == 999 and set(components) == {0}


def test_signature_matches_have_binomial_mean_and_variance():
    texts = [
        make_number_text(start + shift, start + shift + 94)
        for start in range(0, 200_000, 200)
        for shift in (0, 10)
    ]
    signatures = ShingleSets(pa.array(texts), 5).signatures(256)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(256 * 0.8, abs=1)
    assert matches.var() == pytest.approx(256 * 0.8 * 0.2, rel=0.15)


def test_pruning_keeps_threshold_pairs_and_drops_dissimilar_pairs_early():
    config = SimilarityConfig(percent=85)
    probabilities = np.ones(1)
    for min_matches in config.least_matches():
        for _ in range(BATCH_HASHES):
            probabilities = np.convolve(probabilities, [0.15, 0.85])
        probabilities[:min_matches] = 0
    assert 1 - probabilities.sum() < 20 * config.miss_probability

    dissimilar_signatures = np.random.default_rng(0).integers(
        0, 4, (2000, BATCH_HASHES), np.uint8
    )
    assert (
        len(
            prune_candidate_pairs(
                dissimilar_signatures,
                np.arange(1000),
                np.arange(1000, 2000),
                config.least_matches()[:1],
            )
        )
        < 10
    )


def test_query_matches_all_pairs_reference(spark, generated):
    rows = sql_rows(generated, "SELECT doc_id, text FROM documents")
    assert collect_multiset(
        near_duplicate_components(spark, generated)
    ) == reference_components(rows, 85)
