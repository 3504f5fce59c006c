import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, md5, overlay, substring

from playmart.operators import joins
from playmart.operators.edit_join import join_within_edits
from playmart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    bucket_join,
    lookup_join,
    measured,
)
from playmart.operators.pattern_join import pattern_candidates, resolve_patterns
from playmart.specs import TableSpec
from tests.helpers import (
    LARGE_DATA_CONF,
    collect_multiset,
    get_final_plan,
    reference_pattern_match,
    make_df,
    collect_rows,
    override_conf,
)


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [(1, "a", "x"), (1, "a", "y")]),
        ("inner", True, [(1, "a", "x"), (1, "a", "y"), (None, "c", "z")]),
        (
            "left",
            False,
            [(1, "a", "x"), (1, "a", "y"), (0, "b", None), (None, "c", None)],
        ),
        ("semi", False, [(1, "a")]),
        ("anti", False, [(0, "b"), (None, "c")]),
        ("anti", True, [(0, "b")]),
    ],
)
def test_lookup_join(spark, how, nulls_match, expected):
    df = make_df(spark, "key int, value string", [(1, "a"), (0, "b"), (None, "c")])
    lookup_df = make_df(
        spark, "key int, detail string", [(1, "x"), (1, "y"), (None, "z")]
    )
    assert collect_multiset(
        lookup_join(df, lookup_df, ["key"], how, nulls_match)
    ) == Counter(expected)


def test_lookup_join_splits_skewed_key_with_aggregated_lookup(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(90_000).groupBy((col("id") % 50_000).alias("key")).count()
    skew_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with override_conf(spark, skew_conf):
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, lookup_df, ["key"]))
        assert "skew=true" not in get_final_plan(skewed_df.join(lookup_df, "key"))


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000_000, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
@pytest.mark.parametrize("text", ["x" * 2000, ["x" * 500] * 4], ids=["text", "list"])
def test_lookup_join_broadcasts_based_on_in_memory_size(spark, text, limit, join):
    lookup_df = spark.range(100).withColumn("text", lit(text))
    with override_conf(spark, {**LARGE_DATA_CONF, BROADCAST_LIMIT_SETTING: str(limit)}):
        assert join in get_final_plan(
            lookup_join(spark.range(10), measured(lookup_df), ["id"])
        )


@pytest.mark.parametrize("store", ["measured", "guarded"])
def test_table_over_limit_is_not_broadcast_despite_small_file_size(spark, store):
    wide_df = spark.range(100).withColumn("text", lit("x" * 2000))
    with override_conf(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert "Broadcast" not in get_final_plan(
            lookup_join(spark.range(100_000), getattr(joins, store)(wide_df), ["id"])
        )


@pytest.mark.parametrize(
    ("heap", "limit"), [(768 << 20, 24 << 20), (64 << 30, 128 << 20)]
)
def test_broadcast_limit_scales_with_heap_size_unless_configured(
    spark, monkeypatch, heap, limit
):
    monkeypatch.setattr(joins, "_heap_bytes", lambda _: heap)
    assert joins.broadcast_limit(spark) == limit
    with override_conf(spark, {BROADCAST_LIMIT_SETTING: str(1 << 30)}):
        assert joins.broadcast_limit(spark) == 1 << 30


def random_text(rng, alphabet, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def make_wildcard_pattern(rng, text):
    """Generate a random wildcard pattern that is likely to match the text."""
    return "".join(
        rng.choices([c, "_", "%", "\\" + c, c + "%"], [24, 1, 1, 1, 1])[0] for c in text
    )


@pytest.mark.parametrize(("patterns", "session"), [(128, {}), (1024, LARGE_DATA_CONF)])
@pytest.mark.parametrize("width", [1, 2])
def test_pattern_join_matches_brute_force(spark, patterns, session, width):
    rng = random.Random(width)
    texts = [
        (random_text(rng, "aaabbé😀%\\\x1f", 14), random_text(rng, "ab", 2))
        for _ in range(150)
    ]
    value_rows = [*texts, *texts[:20], (None, "a"), ("", None)]
    pattern_rows = [
        (make_wildcard_pattern(rng, a), make_wildcard_pattern(rng, b))
        for a, b in rng.choices(texts, k=patterns)
    ]
    pattern_rows += [
        ("%", "%"),
        ("%", "%"),
        ("__", "_"),
        ("%a%", "a"),
        ("a\\", "\\"),
        (None, "%"),
        ("", ""),
    ]
    column_mapping = dict([("p1", "v1"), ("p2", "v2")][:width])

    values_df = make_df(spark, "v1 string, v2 string", value_rows)
    with override_conf(spark, session):
        resolved_df = resolve_patterns(
            make_df(spark, "p1 string, p2 string", pattern_rows),
            values_df,
            column_mapping,
        )
        joined_df = lookup_join(values_df, resolved_df, list(column_mapping.values()))
        plan = get_final_plan(joined_df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert collect_multiset(joined_df) == Counter(
            (*value, *pattern)
            for value in value_rows
            for pattern in pattern_rows
            if all(map(reference_pattern_match, value[:width], pattern))
        )


def count_candidates_and_matches(patterns_df, titles_df, join_keys=()):
    """Return the number of candidate pairs and the number of matching pairs."""
    _, candidates_df = pattern_candidates(
        patterns_df, titles_df, {"song": "title"}, join_keys
    )
    return (
        candidates_df.count(),
        resolve_patterns(patterns_df, titles_df, {"song": "title"}, join_keys).count(),
    )


@pytest.mark.parametrize("length", [4, 8, 12])
def test_pattern_join_prunes_candidates_with_long_common_suffix(spark, length):
    """Blocking on the common suffix would produce 400 million candidate pairs."""
    token = concat(
        lpad(F.hex("id"), 4, "0"),
        substring(md5(col("id").cast("string")), 1, length - 4),
    )
    titles_df = spark.range(20_000).select(
        concat(lit("A "), token, lit(" (Extended Album Version)")).alias("title")
    )
    patterns_df = spark.range(20_000).select(
        concat(lit("%"), token, lit("% (Extended Album Version)")).alias("song")
    )
    candidate_count, match_count = count_candidates_and_matches(patterns_df, titles_df)
    assert match_count == 20_000 and candidate_count < 21_000


def test_wildcard_only_patterns_block_on_length_or_join_key(spark):
    titles_df = spark.range(1, 301).selectExpr("id", "repeat('é', int(id)) AS title")
    assert count_candidates_and_matches(
        titles_df.selectExpr("repeat('_', int(id)) AS song"), titles_df
    ) == (300, 300)
    assert count_candidates_and_matches(
        titles_df.selectExpr("id", "'%' AS song"), titles_df, ["id"]
    ) == (300, 300)


def test_bucket_join_uses_bucketed_scan_and_joins_skewed_key_separately(spark, db):
    spec = TableSpec("plays", {"id": "bigint", "song": "bigint"}).laid_out(
        bucket_by=("song",), sort_by=("song",)
    )
    db.replace(
        spec,
        spark.range(9000).selectExpr(
            "id", "if(id % 3 = 0, 7, nullif(id % 1000, 1)) AS song"
        ),
    )
    songs_df = spark.range(1, 1500).selectExpr("id % 900 AS song", "id AS record")
    with override_conf(spark, LARGE_DATA_CONF):
        joined_df = bucket_join(db.table("plays"), songs_df, "song")
        skewed_scan, non_skewed_scan = (
            line
            for line in get_final_plan(joined_df).splitlines()
            if "FileScan" in line and ".plays[" in line
        )
    assert "Bucketed: true" in non_skewed_scan and "Bucketed: false" in skewed_scan
    assert collect_multiset(joined_df, "id", "song", "record") == collect_multiset(
        db.table("plays").join(songs_df, "song"), "id", "song", "record"
    )


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize(
    ("max_edits", "block_size"), [(0, 64), (1, 64), (2, 64), (3, 64), (1, 1), (2, 2)]
)
def test_edit_join_matches_brute_force(spark, max_edits, block_size):
    rng = random.Random(max_edits)
    left_rows, right_rows = (
        {(rng.randrange(2), random_text(rng, "aaébè😀", 9)) for _ in range(300)}
        for _ in range(2)
    )
    joined_df = join_within_edits(
        make_df(spark, "key int, one string", [*left_rows, (0, None), (None, "a")]),
        "one",
        make_df(spark, "key int, other string", [*right_rows, (0, None), (None, "a")]),
        "other",
        ["key"],
        max_edits,
        block_size,
    )
    pairs = (
        (left_key, left, right, edit_distance(left, right))
        for left_key, left in left_rows
        for right_key, right in right_rows
        if left_key == right_key
    )
    assert set(collect_rows(joined_df)) == {
        pair for pair in pairs if pair[3] <= max_edits
    }


def test_edit_join_prunes_candidates_with_long_common_prefix(spark):
    """Blocking on the common segments would produce billions of candidate pairs."""
    token = substring(md5(col("id").cast("string")), 1, 16)
    titles_df = spark.range(30_000).select(
        lit(1).alias("key"), concat(lit("Symphony in Three Movements, "), token)
    )
    misspelled_df = titles_df.toDF("key", "one").withColumn(
        "one", overlay("one", lit("?"), 35)
    )
    pairs_df = join_within_edits(
        misspelled_df, "one", titles_df.toDF("key", "other"), "other", ["key"], 1
    )
    assert pairs_df.distinct().count() == 30_000
