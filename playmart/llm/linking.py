"""Connected components under a pairwise test within groups, without enumerating all pairs of a group.

Each task processes a bounded-size *tile* of a group. It tests only pairs that are not yet connected
and emits at most one edge per node. A small group fits in one tile. A large group is hash-partitioned
into slices in two different ways, which connects a large cluster of similar nodes at linear cost. Nodes
left outside the group's largest component, the *unresolved* nodes, are then tested against the whole
group, so no edge is missed. If there are many, a caller-supplied filter first identifies those that
cannot be linked at all, or cannot be linked to each other.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.llm.arrays import run_starts
from playmart.operators.graph import connected_components
from playmart.operators.joins import guarded, lookup_join, shuffle_join

# Takes the left and right row indices of candidate pairs and returns the indices of the linked pairs.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Filters nodes to those that may be linked to another input node. Every edge has an ``active`` endpoint.
CandidateFilter = Callable[[DataFrame], DataFrame]

_LINKS_SCHEMA = "node long, component long"
# Up to this many slices of unresolved nodes, testing against the whole group is cheaper than filtering candidates.
_FEW_SLICES = 4


def find_components_within_groups(
    members: DataFrame,
    items: DataFrame,
    build_pair_test: Callable[[pa.Table], PairTest],
    candidate_filter: CandidateFilter,
    slice_weight: int,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    ``members`` has the columns ``group``, ``node`` and ``weight``. Each slice has a total weight of about
    ``slice_weight``. A node may belong to multiple groups. ``items`` has one row per ``node`` with the
    columns that ``build_pair_test`` needs.
    """
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), _slice_count(F.sum("weight"), slice_weight)
    )
    non_singletons = guarded(
        shuffle_join(
            members, group_stats.filter(col("size") > 1).drop("size"), ["group"]
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        joined = shuffle_join(
            tiles.select("tile", "settled", "label", "weight", "node"), items, ["node"]
        )
        sorted_tiles = joined.repartition("tile").sortWithinPartitions(
            "tile", "settled", "label"
        )
        return sorted_tiles.mapInArrow(
            lambda batches: _link_tiles(batches, build_pair_test, slice_weight),
            _LINKS_SCHEMA,
        )

    replicated = non_singletons.withColumn(
        "cut", explode(sequence(lit(1), least("slices", lit(2))))
    )
    tile_id = xxhash64("group", "cut", pmod(xxhash64("node", "group", "cut"), "slices"))
    initial_tiles = replicated.withColumns(
        {"tile": tile_id, "settled": lit(False), "label": col("node")}
    )
    components = connected_components(find_edges(initial_tiles))

    large_group_members = non_singletons.filter(col("slices") > 1)
    if large_group_members.isEmpty():
        return components
    labelled = lookup_join(
        large_group_members, components, ["node"], "left"
    ).withColumn("label", coalesce("component", "node"))
    candidates = _filter_candidate_members(
        guarded(_find_unresolved_groups(labelled)),
        candidate_filter,
        _FEW_SLICES * slice_weight,
    )
    return connected_components(
        components.unionByName(find_edges(_remaining_tiles(candidates, slice_weight)))
    )


def spanning_links(
    tiles: np.ndarray, labels: np.ndarray, pair_test: PairTest
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label that ``pair_test`` connects to a smaller one in its tile, with the smallest such label.

    Rows must be contiguous by tile, then by label. Rows sharing a label are already connected. Each iteration
    tests the first pending row of every tile against the later rows outside its component, vectorized across tiles.
    """
    row_indices = np.arange(len(tiles))
    roots = np.maximum.accumulate(np.where(run_starts(tiles, labels), row_indices, 0))
    pending = row_indices
    while len(pending):
        is_pivot = run_starts(tiles[pending])
        tile_indices = np.cumsum(is_pivot) - 1
        pivots = pending[is_pivot][tile_indices]
        disconnected = np.flatnonzero(roots[pending] != roots[pivots])
        linked = disconnected[pair_test(pivots[disconnected], pending[disconnected])]
        root_mapping = row_indices.copy()
        root_mapping[roots[pending[linked]]] = roots[pivots[linked]]
        roots = root_mapping[roots]
        is_unresolved = np.bincount(tile_indices, roots[pending] != roots[pivots]) > 0
        pending = pending[~is_pivot & is_unresolved[tile_indices]]
    min_labels = labels.copy()
    np.minimum.at(min_labels, roots, labels)
    is_relabelled = run_starts(tiles, labels) & (labels != min_labels[roots])
    return labels[is_relabelled], min_labels[roots[is_relabelled]]


def _find_unresolved_groups(labelled: DataFrame) -> DataFrame:
    """Return the members of groups that have unresolved nodes.

    ``settled`` marks the group's largest component, and ``stray_weight`` is the total weight outside it.
    """
    component_weights = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        max_by("label", struct("weight", "label")).alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
    )
    members = lookup_join(
        labelled, group_stats.filter(col("stray_weight") > 0), ["group"]
    )
    is_resolved = (col("label") == col("largest")).alias("settled")
    return members.select(
        "group", "node", "label", "weight", "stray_weight", is_resolved
    )


def _filter_candidate_members(
    members: DataFrame, candidate_filter: CandidateFilter, weight_threshold: int
) -> DataFrame:
    """Return the members that may have an edge, with an ``active`` flag.

    Groups with an unresolved weight of at most ``weight_threshold`` skip the filter, and all their members are active.
    """
    exceeds_threshold = col("stray_weight") > weight_threshold
    to_filter = members.filter(exceeds_threshold)
    passthrough = members.filter(~exceeds_threshold).withColumn("active", lit(True))
    if to_filter.isEmpty():
        return passthrough
    return guarded(
        passthrough.unionByName(
            lookup_join(to_filter, candidate_filter(to_filter.select("node")), ["node"])
        )
    )


def _remaining_tiles(hopeful: DataFrame, slice_weight: int) -> DataFrame:
    """Build tiles that pair each unresolved node with every node in its group that it may be linked to.

    A group's slices hold inactive unresolved nodes first, then active unresolved nodes, then resolved
    (``settled``) nodes. A tile is any pair of slices, except two inactive or two resolved slices.
    """
    is_resolved = col("settled")
    is_inactive = ~col("settled") & ~col("active")

    def count_slices(condition: Column) -> Column:
        return _slice_count(
            F.sum(when(condition, col("weight")).otherwise(0)), slice_weight
        )

    group_stats = hopeful.groupBy("group").agg(
        bool_or("active").alias("has_active"),
        count_slices(is_inactive).alias("passive_slices"),
        (count_slices(is_inactive) + count_slices(~is_inactive & ~is_resolved)).alias(
            "stray_slices"
        ),
        # Keep one resolved slice, even if empty, so a single unresolved slice gets a tile to compare its own nodes.
        greatest(count_slices(is_resolved), lit(1)).alias("settled_slices"),
    )
    inactive_slices = col("passive_slices")
    unresolved_slices = col("stray_slices")
    total_slices = unresolved_slices + col("settled_slices")
    start = (
        when(is_resolved, unresolved_slices)
        .when(is_inactive, 0)
        .otherwise(inactive_slices)
    )
    end = (
        when(is_resolved, total_slices)
        .when(is_inactive, inactive_slices)
        .otherwise(unresolved_slices)
    )
    other_slices = sequence(
        when(is_inactive, inactive_slices).otherwise(0),
        when(is_resolved, unresolved_slices).otherwise(total_slices) - 1,
    )
    members = lookup_join(
        hopeful,
        group_stats.filter(col("has_active") & (unresolved_slices > 0)),
        ["group"],
    )
    members = members.withColumn(
        "own", start + pmod(xxhash64("node", "group"), end - start)
    )
    paired = members.withColumn("other", explode(other_slices)).filter(
        col("own") != col("other")
    )
    return paired.withColumn(
        "tile", xxhash64("group", least("own", "other"), greatest("own", "other"))
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch],
    build_pair_test: Callable[[pa.Table], PairTest],
    slice_weight: int,
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches, 2 * slice_weight):
        nodes, components = spanning_links(
            table["tile"].to_numpy(), table["label"].to_numpy(), build_pair_test(table)
        )
        yield pa.record_batch({"node": nodes, "component": components})


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], target_weight: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables of about ``target_weight``, without splitting a tile."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        tile_starts = np.flatnonzero(run_starts(table["tile"].to_numpy()))
        split_points = tile_starts[
            run_starts(
                np.cumsum(table["weight"].to_numpy())[tile_starts] // target_weight
            )
        ]
        yield from (
            table.slice(start, end - start)
            for start, end in zip(split_points, split_points[1:])
        )
        remainder = table.slice(split_points[-1]).to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _slice_count(weight: Column, slice_weight: int) -> Column:
    return ceil(weight / slice_weight).alias("slices")
