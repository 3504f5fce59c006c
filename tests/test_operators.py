import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from playmart.functions.ordering import ascending_sort_key
from playmart.operators import merge
from playmart.operators import graph
from playmart.operators.conform import (
    coerce_to_schema,
    conform_to_schema,
    drop_incomplete,
)
from playmart.operators.duplicates import (
    GroupingSpec,
    drop_exact_duplicates,
    distinct_in_groups,
    first_per_key,
    top_per_key,
)
from playmart.operators.frames import report_frame, union_all, union_distinct
from playmart.operators.graph import connected_components, page_rank
from playmart.operators.numbering import (
    sort_with_salt,
    stable_id,
    with_sequential_id,
    with_surrogate_id,
)
from playmart.specs import TableSpec
from tests.helpers import (
    LARGE_DATA_CONF,
    collect_multiset,
    get_broadcast_row_counts,
    get_final_plan,
    make_df,
    collect_rows,
    override_conf,
    get_shuffle_keys,
)

USER_SCHEMA = "id int, name string, level string"


def test_union_aligns_batches_by_column_name(spark):
    batches = [
        make_df(spark, "a int, b string", [(1, None), (2, "x")]),
        make_df(spark, "a int", [(1,)]),
    ]
    assert collect_multiset(union_all(batches)) == Counter({(1, None): 2, (2, "x"): 1})
    assert collect_multiset(union_distinct(batches)) == Counter([(1, None), (2, "x")])


def test_grouped_union_deduplicates_across_batches_missing_key_column(spark):
    keyed_df = make_df(
        spark, "a int, b string", [(1, None), (1, ""), (2, "x"), (2, "x"), (None, None)]
    )
    result_df = union_distinct(
        [keyed_df, make_df(spark, "a int", [(1,), (3,)]), keyed_df.limit(0), keyed_df],
        GroupingSpec(["b"], ["b"]),
    )
    assert collect_multiset(result_df) == Counter(
        [(1, None), (1, ""), (2, "x"), (3, None), (None, None)]
    )
    assert "a" not in get_shuffle_keys(result_df)


@pytest.mark.parametrize("rows_per_task", [1, 4, 100])
@pytest.mark.parametrize("copies", [0, 2])
def test_distinct_in_groups_matches_distinct(spark, copies, rows_per_task):
    string_rows = [
        (1.0, 1, name) for name in (None, "", " ", "a", "A", "\u00e9", "e\u0301")
    ]
    numeric_rows = [(length, 2, "a") for length in (None, 0.0, -0.0, float("nan"))]
    null_key_rows = [(None, None, None), (1.0, None, "a")]
    df = make_df(
        spark,
        "length double, id int, name string",
        (string_rows + numeric_rows + null_key_rows) * copies,
    )
    result_df = distinct_in_groups(
        df, GroupingSpec(["id"], ["name", "id"]), rows_per_task
    )
    assert result_df.schema == df.schema
    assert sorted(map(repr, collect_rows(result_df))) == sorted(
        map(repr, collect_rows(df.distinct()))
    )


def test_distinct_in_groups_colocates_groups_and_scales_partition_count(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(500 * num_partitions).selectExpr("id", "id div 10 AS visit")
    result_df = distinct_in_groups(
        df, GroupingSpec(["visit"], ["visit"]), rows_per_task=500
    )
    group_partitions = set(collect_rows(result_df, "visit", spark_partition_id()))
    assert (
        len(group_partitions) == 50 * num_partitions
        and len({partition_id for _, partition_id in group_partitions})
        == num_partitions
    )


def test_distinct_in_groups_splits_skewed_group_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id div 10) AS visit"
    )
    with override_conf(spark, LARGE_DATA_CONF):
        result_df = distinct_in_groups(
            skewed_df, GroupingSpec(["visit"], ["visit"]), rows_per_task=500
        )
        partition_sizes = collect_multiset(result_df, spark_partition_id())
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) <= 500


def test_empty_report_preserves_schema(spark):
    assert report_frame(spark, {"rows": "bigint"}, []).dtypes == [("rows", "bigint")]


def test_first_per_key_prefers_non_null_sort_value(spark):
    df = make_df(spark, USER_SCHEMA, [(1, None, "a"), (1, "z", "b"), (None, "q", "c")])
    assert collect_multiset(
        first_per_key(df, ["id"], ascending_sort_key("name"))
    ) == Counter([(1, "z", "b"), (None, "q", "c")])


def test_top_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_per_key(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
    assert collect_multiset(top_df) == Counter(
        [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )


def test_drop_exact_duplicates_removes_only_identical_rows_with_non_null_key(spark):
    df = make_df(
        spark,
        "id int, name string",
        [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")],
    )
    assert collect_multiset(drop_exact_duplicates(df, ["id"])) == Counter(
        [(1, "a"), (1, "b"), (None, "c"), (None, "c")]
    )


def test_merge_operators_resolve_key_conflicts(spark):
    target_df = make_df(
        spark,
        USER_SCHEMA,
        [(1, "old", "free"), (1, "twin", "free"), (None, "keyless", "free")],
    )
    source_df = make_df(spark, USER_SCHEMA, [(1, "new", None), (2, "fresh", "paid")])
    unchanged_row = (None, "keyless", "free")
    inserted_row = (2, "fresh", "paid")
    assert collect_rows(merge.filter_new_rows(target_df, source_df, ["id"])) == [
        inserted_row
    ]
    assert collect_rows(merge.delete_matching(target_df, source_df, ["id"])) == [
        unchanged_row
    ]
    assert collect_multiset(merge.upsert_rows(target_df, source_df, ["id"])) == Counter(
        [(1, "new", None), unchanged_row, inserted_row]
    )
    assert collect_multiset(
        merge.upsert_columns(target_df, source_df, ["id"], ["level"])
    ) == Counter([(1, "old", None), (1, "twin", None), unchanged_row, inserted_row])


def test_strict_conform_fails_on_null_in_pruned_required_column(spark):
    spec = TableSpec("people", {"name": "string", "id": "bigint"}, required=("id",))
    df = make_df(spark, USER_SCHEMA, [(None, "a", "free")])
    assert conform_to_schema(df, spec).dtypes == [("name", "string"), ("id", "bigint")]
    with pytest.raises(
        SparkRuntimeException, match="people has a row without required columns: id"
    ):
        conform_to_schema(df, spec, strict=True).select("name").collect()


def test_strict_conform_ignores_rows_dropped_by_upstream_join(spark):
    spec = TableSpec("people", {"id": "int", "name": "string"}, required=("name",))
    joined_df = make_df(spark, "id int, name string", [(1, "a"), (2, None)]).join(
        make_df(spark, "id int", [(1,)]), "id"
    )
    assert collect_rows(conform_to_schema(joined_df, spec, strict=True)) == [(1, "a")]


def test_coercion_rejects_values_that_do_not_fit_target_type(spark):
    spec = TableSpec("narrow", {"name": "varchar(2)", "size": "decimal(3,0)"})
    rows = [
        ("😀😀", 2.5),
        ("a", -2.5),
        (None, None),
        ("ab ", 1.0),
        ("a", 999.5),
        ("b", float("nan")),
    ]
    valid_df, rejected_df = coerce_to_schema(
        make_df(spark, "name string, size double", rows), spec
    )
    assert collect_multiset(valid_df) == Counter(
        [("😀😀", Decimal(3)), ("a", Decimal(-3)), (None, None)]
    )
    assert collect_multiset(rejected_df, "name", "offending_column") == Counter(
        [("ab ", "name"), ("a", "size"), ("b", "size")]
    )


def test_sequential_ids_match_global_row_number(spark):
    rng = random.Random(1)
    values = [
        rng.choice([500, None, rng.randrange(1000), rng.randrange(1000)])
        for _ in range(3000)
    ]
    with override_conf(spark, LARGE_DATA_CONF):
        numbered_df = with_sequential_id(
            make_df(spark, "n int", [(n,) for n in values]), "id", ["n"], start=10
        )
    expected = sorted(values, key=lambda n: (n is None, n))
    assert sorted(collect_rows(numbered_df)) == list(enumerate(expected, start=10))


def test_salted_sort_distributes_identical_rows_across_partitions(spark):
    with override_conf(spark, LARGE_DATA_CONF):
        sorted_df = sort_with_salt(
            spark.range(0, 16_000, numPartitions=16).select((col("id") * 0).alias("n")),
            ["n"],
        )
        partition_sizes = collect_multiset(sorted_df, spark_partition_id())
    assert max(partition_sizes.values()) <= 4000


def test_surrogate_ids_are_unique_and_independent_of_input_order(spark):
    df = spark.range(1000).repartition(4, "id")
    ascending_df, descending_df = (
        df.sortWithinPartitions(order("id")) for order in (asc, desc)
    )
    ids = dict(collect_rows(with_surrogate_id(ascending_df, "key", start=50)))
    assert len(ids) == 1000 and min(ids) >= 50
    assert ids == dict(collect_rows(with_surrogate_id(descending_df, "key", start=50)))


def test_stable_ids_do_not_collide_for_similar_keys(spark):
    keys = [
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    ids = {
        row[0]
        for row in collect_rows(
            make_df(spark, "x string, y string", keys), stable_id(col("x"), col("y"))
        )
    }
    assert len(ids) == len(keys) and {len(digest) for digest in ids} == {32}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(300, 599))]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    components = {
        node: {node}
        for source, target in edges
        if source != target
        for node in (source, target)
    }
    for source, target in edges:
        if source != target:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        make_df(spark, "one int, other int", [*edges, (950, 950), (951, None)])
    )
    assert collect_multiset(result_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("c", "end", 2),
        ("start", "a", 1),
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(["a", "b", "c", "start", "end"], 1 / 5)
    for _ in range(3):
        contributions = dict.fromkeys(scores, scores["end"] / 5)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.1 / 5 + 0.9 * contribution
            for node, contribution in contributions.items()
        }
    with override_conf(spark, LARGE_DATA_CONF):
        ranks_df = page_rank(
            make_df(spark, "source string, target string, weight int", edges),
            iterations=3,
            damping=0.9,
        )
    assert dict(collect_rows(ranks_df)) == pytest.approx(scores)


def test_page_rank_does_not_broadcast_scores_or_edges(spark, broadcasts):
    ranks_df = page_rank(
        spark.range(100).selectExpr("id", "(id + 1) % 100", "1"), iterations=2
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        dict.fromkeys(range(100), 0.01)
    )
    assert broadcasts + get_broadcast_row_counts(ranks_df) == []


def test_page_rank_is_unchanged_when_high_degree_node_is_split(spark, monkeypatch):
    edges_df = (
        spark.range(1, 50)
        .selectExpr("0L", "id", "id")
        .union(spark.range(1, 30).selectExpr("id", "0L", "1L"))
    )
    unsplit_scores = dict(collect_rows(page_rank(edges_df, iterations=2)))
    monkeypatch.setattr(graph, "_EDGES_PER_SLICE", 7)
    assert dict(collect_rows(page_rank(edges_df, iterations=2))) == pytest.approx(
        unsplit_scores
    )


def test_drop_incomplete_treats_nan_and_null_as_missing(spark):
    rows = [
        (1, "NaN", 0.0),
        (2, "", float("inf")),
        (3, "a", float("nan")),
        (4, "a", None),
        (5, None, 1.0),
    ]
    df = make_df(spark, "id int, name string, size double", rows)
    assert sorted(collect_rows(drop_incomplete(df))) == rows[:2]
    assert sorted(collect_rows(drop_incomplete(df, ["size"]), "id")) == [
        (1,),
        (2,),
        (5,),
    ]
