import random

import pytest
import xxhash
from pyspark.sql.functions import col

from playmart.llm.fingerprints import CELLS, compare_versions, fingerprint, subtract
from tests.helpers import get_final_plan, make_df, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns


def digests(text):
    hashes = (
        xxhash.xxh64_digest(line.encode(), seed=42)
        for line in (text or "").split("\n")
        if line
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_version_diffs_match_paragraph_set_differences(spark):
    rng = random.Random(0)
    texts = [row[1] for row in EDGE_CASE_ROWS]
    pairs = [
        *zip(texts, texts[1:]),
        (None, None),
        ("a\n\nb\na", "b\na"),
        (lines(range(5000)), lines(range(9, 9000))),
    ]
    pairs += [
        tuple(lines(rng.sample(range(size), size // 2)) for _ in range(2))
        for size in range(100)
    ]
    pairs_df = with_conflicting_columns(
        make_df(spark, "text string, other string", pairs)
    )
    compared_df = compare_versions(pairs_df, {"new": "other"})

    results = collect_rows(
        compared_df,
        "text",
        "other",
        "fingerprint",
        "new_fingerprint",
        "new_difference",
        "size",
    )
    assert len(results) == len(pairs)
    for (
        old_text,
        new_text,
        old_fingerprint,
        new_fingerprint,
        diff,
        passthrough_value,
    ) in results:
        old_hashes = digests(old_text)
        new_hashes = digests(new_text)
        assert (diff.removed, diff.added) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
        assert diff.likeness == pytest.approx(
            len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
            if old_hashes | new_hashes
            else 1
        )
        assert (old_fingerprint == new_fingerprint) == (
            old_hashes == new_hashes
        ) and passthrough_value == "extra"
        assert diff.cells >= max(CELLS, len(old_hashes ^ new_hashes))


def test_subtracting_fingerprints_recovers_small_diff_in_long_text(spark):
    old_text = lines(range(3000))
    versions = make_df(
        spark,
        "old string, new string",
        [(old_text, lines(range(1, 3002))), (old_text, lines(range(100)))],
    )
    diffs = versions.select(subtract(fingerprint(col("old")), fingerprint(col("new"))))
    (small_diff,), (large_diff,) = collect_rows(diffs)
    assert tuple(small_diff) == (
        True,
        sorted(digests(lines([0]))),
        sorted(digests(lines([3000, 3001]))),
    )
    assert not large_diff.complete
    assert "Python" not in get_final_plan(diffs)


def test_empty_input_returns_no_rows(no_docs):
    assert compare_versions(no_docs, {"same": "text"}).collect() == []
