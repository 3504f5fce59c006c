"""Iterative graph algorithms implemented as joins and aggregations over tables in the checkpoint directory."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from playmart.operators.joins import guarded, lookup_join, shuffle_join
from playmart.operators.partitions import repartition_by_workload
from playmart.storage.scratch import materialize

# A high-degree node's outgoing edges are salted into slices of about this size to spread them across tasks.
_EDGES_PER_SLICE = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with its ``component``, identified by its smallest node.

    ``edges`` has two columns. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected components in MapReduce and beyond" (2014): each iteration halves the length of a chain,
    the edge count never grows, and a node's neighbours are only aggregated, never collected into a list.
    """
    endpoint_columns = edges.columns
    links = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    links = guarded(links.filter(col("node") != col("parent")).distinct())
    while not _is_forest_of_stars(links):
        links = guarded(_small_star(_large_star(links)))
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations from uniform scores.

    ``edges`` has the columns source, target and weight. A node's score is the sum of its incoming
    contributions plus an equal share of the remaining mass, which accounts for both damping and dangling
    nodes. The remaining mass is computed while the table is written, so each iteration is a single query.

    The edges are partitioned once and cached. Each iteration shuffles the scores to the edge partitions
    and collects only that one aggregate to the driver.
    """
    weighted_edges = materialize(edges.toDF("node", "target", "weight"))
    nodes = materialize(_index_nodes(weighted_edges))
    transitions = repartition_by_workload(
        _build_transitions(weighted_edges, nodes, damping),
        ["number", "slice"],
        weighted_edges.count() + nodes.count(),
    ).persist()
    try:
        scores = _redistribute_missing_mass(
            nodes.select("number", "slices", lit(0.0).alias("received"))
        )
        received = F.sum(col("score") * col("share")).alias("received")
        for _ in range(iterations):
            salted_scores = scores.withColumn(
                "slice", explode(sequence(lit(0), col("slices") - 1))
            )
            contributions = transitions.join(
                salted_scores.hint("shuffle_hash"), ["number", "slice"]
            ).groupBy(col("to").alias("number"))
            scores = _redistribute_missing_mass(
                contributions.agg(F.max("to_slices").alias("slices"), received)
            )
    finally:
        transitions.unpersist()
    return shuffle_join(scores, nodes, ["number"]).select("node", "score")


def _index_nodes(weighted_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with an id (``number``) and its outgoing edges' ``total`` weight and count of ``slices``."""
    endpoints = weighted_edges.select("node", "weight").union(
        weighted_edges.select("target", lit(None))
    )
    num_slices = (floor(count("weight") / _EDGES_PER_SLICE) + 1).alias("slices")
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("total"), num_slices)
    return nodes.withColumn("number", monotonically_increasing_id())


def _build_transitions(
    weighted_edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability (``share``) from node ``number`` to ``to``, salted by ``slice``."""
    targets = nodes.selectExpr("node AS target", "number AS to", "slices AS to_slices")
    indexed_edges = shuffle_join(
        shuffle_join(weighted_edges, nodes, ["node"]),
        targets,
        ["target"],
        nulls_match=True,
    )
    share = (col("weight") / col("total") * damping).alias("share")
    transitions = indexed_edges.select(
        "number",
        pmod(xxhash64("to"), "slices").alias("slice"),
        "to",
        "to_slices",
        share,
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the score table.
    self_loops = nodes.selectExpr(
        "number", "0L AS slice", "number AS to", "slices AS to_slices", "0D AS share"
    )
    return transitions.unionByName(self_loops)


def _redistribute_missing_mass(contributions: DataFrame) -> DataFrame:
    """Materialize each node's incoming contributions and spread the missing mass evenly so that scores sum to 1."""
    observation = Observation()
    materialized = materialize(
        contributions.observe(
            observation, try_divide(1 - F.sum("received"), count("*")).alias("share")
        )
    )
    return materialized.select(
        "number",
        "slices",
        (col("received") + lit(observation.get["share"])).alias("score"),
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its parent's smallest parent, if there is one."""
    min_parents = (
        links.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(links, min_parents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined = lookup_join(
        links, links.groupBy("node").agg(F.min("parent").alias("lowest")), ["node"]
    )
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("links") > 1)).isEmpty()
