"""Fuzzy join on edit distance, without an all-pairs comparison.

If a string is split into ``k + 1`` segments, ``k`` edits must leave one segment unchanged and close to
its original position. An equi-join on segments therefore finds every similar pair (Li, Deng, Wang and Feng,
"Pass-Join: a partition-based method for similarity joins", 2011). When many strings share a segment,
such as "Symphony No", it is removed and the same blocking step is applied to the remainder.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    overlay,
    substring,
    xxhash64,
)

from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join, measured
from playmart.storage.scratch import materialize


def join_within_edits(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    keys: Sequence[str],
    max_edits: int,
    block_size: int = 64,
) -> DataFrame:
    """Join rows with equal ``keys`` and texts within ``max_edits`` edits, adding their Levenshtein ``distance``.

    No matches are missed: blocks with more than ``block_size`` right rows are subdivided, not truncated.
    A pair appears once per matching block, so follow with an aggregation or ``distinct``.
    """
    num_segments = max_edits + 1
    # Some unchanged segment has at most `index` edits before it, which bounds how far it has
    # shifted, and at most `max_edits - index` after it, which bounds the difference in length.
    probe_alignments = [
        {"number": index, "shift": shift, "growth": shift + suffix_delta}
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        for suffix_delta in range(index - max_edits, max_edits - index + 1)
    ]
    exact_alignments = [
        {"number": index, "shift": 0, "growth": 0} for index in range(num_segments)
    ]
    columns = [*left.columns, *right.drop(*keys).columns]

    probes = materialize(left).withColumns(
        {"_block": xxhash64(*keys), "_rest": col(left_text)}
    )
    lookup = right.withColumns({"_block": xxhash64(*keys), "_rest": col(right_text)})
    candidates = []
    while True:
        probes = _split_blocks(probes, num_segments, probe_alignments)
        lookup = materialize(_split_blocks(lookup, num_segments, exact_alignments))
        splittable_counts = (
            lookup.filter(length("_rest") >= num_segments).groupBy("_block").count()
        )
        oversized_blocks = measured(
            splittable_counts.filter(col("count") > block_size).drop("count")
        )
        joinable = lookup_join(lookup, oversized_blocks, ["_block"], "anti")
        candidates.append(
            lookup_join(probes, joinable, [*keys, "_block"]).select(*columns)
        )
        if oversized_blocks.isEmpty():
            break
        probes = materialize(
            lookup_join(probes, oversized_blocks, ["_block"], "semi").distinct()
        )
        lookup = lookup_join(lookup, oversized_blocks, ["_block"], "semi")

    scored_pairs = union_all(candidates).withColumn(
        "distance", levenshtein(left_text, right_text, max_edits)
    )
    return scored_pairs.filter(col("distance") >= 0)


def _split_blocks(
    df: DataFrame, num_segments: int, alignments: list[dict[str, int]]
) -> DataFrame:
    """For each possible alignment, remove one segment from ``_rest`` and hash it into the blocking key ``_block``.

    An alignment gives the segment's index in the original string (``number``), its offset from the
    original position (``shift``), and the string's length minus the original length (``growth``).
    """
    alignment_array = from_json(
        lit(json.dumps(alignments)),
        "array<struct<number: int, shift: int, growth: int>>",
    )
    index = col("_way.number")
    shift = col("_way.shift")
    original_length = col("_length") - col("_way.growth")
    start, end = (
        (original_length * boundary / num_segments).cast("int") + shift
        for boundary in (index, index + 1)
    )
    updated_columns = {
        "_block": xxhash64(
            "_block", original_length, index, substring("_rest", start + 1, end - start)
        ),
        "_rest": overlay("_rest", lit(""), start + 1, end - start),
    }
    return (
        df.withColumn("_length", length("_rest"))
        .withColumn("_way", explode(alignment_array))
        .filter((original_length >= 0) & (start >= 0) & (end <= col("_length")))
        .withColumns(updated_columns)
        .drop("_length", "_way")
    )
