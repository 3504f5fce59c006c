from collections import Counter

import pytest

import corpus_pipeline
from playmart.llm.mixing import plan_mix
from playmart.llm.queries import MIX_CONFIG
from playmart.storage.scratch import materialize
from tests.helpers import collect_multiset, collect_rows, sql_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.llm.test_near_duplicates import reference_components

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_IDS = Counter(row[0] for row in EDGE_CASE_ROWS)


def ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id"))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", [20, 21, 22, 23, 24, 25, 27]),
        ("toxicity", []),
        ("near_duplicates", [28, 28, 29]),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, generated, odd_docs, stage, dropped
):
    filtered_df = materialize(STAGES[stage](spark, odd_docs, generated))
    assert filtered_df.dtypes == odd_docs.dtypes and collect_multiset(
        filtered_df
    ) <= collect_multiset(odd_docs)
    assert ids(filtered_df) == EDGE_CASE_IDS - Counter(dropped)


def test_mixing_replicates_rows_as_planned_and_packing_includes_every_copy(
    spark, generated, odd_docs
):
    mixed_df = materialize(STAGES["mixing"](spark, odd_docs, generated))
    assert (
        mixed_df.dtypes == odd_docs.dtypes
        and collect_multiset(mixed_df).keys() <= collect_multiset(odd_docs).keys()
    )
    assert ids(mixed_df) == Counter(
        row.doc_id
        for row in plan_mix(odd_docs, MIX_CONFIG).collect()
        for _ in range(row.copies)
    )
    assert ids(
        STAGES["packing"](spark, mixed_df, generated).filter("piece = 0")
    ) == ids(mixed_df)


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, generated, no_docs, stage):
    assert STAGES[stage](spark, no_docs, generated).collect() == []


def test_each_stage_receives_previous_stage_output(spark, generated, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            assert dict(docs_df.dtypes) == DOCUMENT_SCHEMA
            stage_inputs[name] = collect_rows(docs_df, "doc_id", "text")
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*stage) for stage in STAGES.items()]
    )
    packed_df = corpus_pipeline.run(spark, generated)
    all_ids, high_quality_ids, non_toxic_ids, deduped_ids, mixed_ids = (
        Counter(row[0] for row in rows) for rows in stage_inputs.values()
    )
    assert (
        all_ids > high_quality_ids > non_toxic_ids > deduped_ids
        and deduped_ids.keys() > mixed_ids.keys()
        and max(mixed_ids.values()) in (2, 3)
    )
    assert ids(packed_df.filter("piece = 0")) == mixed_ids
    assert deduped_ids.keys() == {
        row[2] for row in reference_components(stage_inputs["near_duplicates"], 80)
    }

    toxicity_labels = dict(sql_rows(generated, "SELECT doc_id, toxic FROM labels"))
    outcomes = Counter(
        (toxicity_labels.get(doc_id), doc_id in non_toxic_ids)
        for doc_id in high_quality_ids
    )
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
