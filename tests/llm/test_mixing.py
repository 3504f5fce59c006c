import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from playmart.llm.mixing import MixConfig, fair_queue, plan_mix
from playmart.llm.queries import MIX_CONFIG, source_mix
from tests.helpers import (
    LARGE_DATA_CONF,
    collect_multiset,
    get_final_plan,
    override_conf,
    sql_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def validate_plan_and_get_deviations(plan, rows):
    """Validate the plan against the input rows and return each source's absolute deviation from target, in words."""
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= (
            3 if row.size else 0
        )
        sampled_words[row.source] += row.taken
    assert 0 <= sizes.total() - sampled_words.total() < max(row.size for row in plan)
    return [abs(sampled_words[source] - target) for source, target in targets.items()]


def make_skewed_rows():
    rng = random.Random(5)
    sources = (
        ["a"] * 10
        + ["b"] * 900
        + ["c"] * 300
        + ["d"] * 150
        + ["e"] * 140
        + [None] * 200
    )
    return [
        (doc_id, "w " * rng.randint(1, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_unused_budget_of_small_sources_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, make_skewed_rows())
    plan = plan_mix(docs, MIX_CONFIG)
    assert (
        max(validate_plan_and_get_deviations(plan.collect(), make_skewed_rows())) <= 20
    )
    with override_conf(spark, LARGE_DATA_CONF):
        repartitioned_plan = plan_mix(docs.repartition(7), MIX_CONFIG)
        assert collect_multiset(repartitioned_plan) == collect_multiset(plan)
        assert "SinglePartition" not in get_final_plan(repartitioned_plan)


def test_every_queue_prefix_respects_source_weights(spark):
    rows = [row for row in make_skewed_rows() if row[3] in ("b", "c")]
    with override_conf(spark, LARGE_DATA_CONF):
        queue = (
            fair_queue(make_documents_df(spark, rows), MixConfig({"c": 3}, share=0.5))
            .orderBy("sent")
            .collect()
        )
    assert [entry.sent for entry in queue] == list(
        accumulate(entry.size for entry in queue)
    )
    assert [entry.finish for entry in queue] == sorted(entry.finish for entry in queue)
    selected_entries = [entry for entry in queue if entry.in_budget]
    imbalances = accumulate(
        entry.size / 3 if entry.source == "c" else -entry.size
        for entry in selected_entries
    )
    assert max(map(abs, imbalances)) < 21
    source_b_doc_ids = [
        entry.doc_id for entry in selected_entries if entry.source == "b"
    ]
    assert source_b_doc_ids != sorted(source_b_doc_ids)


def test_plan_is_valid_for_edge_case_rows(odd_docs):
    validate_plan_and_get_deviations(
        plan_mix(odd_docs, MIX_CONFIG).collect(), EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert plan_mix(no_docs, MIX_CONFIG).collect() == []


@pytest.mark.parametrize("weights", [(), (1, 0), {"a": -1}])
def test_rejects_empty_or_non_positive_weights(weights):
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights)


def test_query_meets_targets_within_max_document_size(spark, generated):
    plan = source_mix(spark, generated).collect()
    deviations = validate_plan_and_get_deviations(
        plan, sql_rows(generated, "SELECT doc_id, text, lang, source FROM documents")
    )
    assert max(deviations) <= max(row.size for row in plan)
