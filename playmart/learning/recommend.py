"""Recommendations of songs that a user has not played yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, least, lit, sequence

from playmart.functions.times import DAY_MILLIS
from playmart.learning.clustering import cluster
from playmart.learning.tastes import compute_user_embeddings
from playmart.operators.duplicates import top_per_key
from playmart.operators.joins import lookup_join, shuffle_join
from playmart.operators.numbering import with_sequential_id
from playmart.operators.partitions import repartition_by_workload
from playmart.star.events import filter_plays
from playmart.storage.scratch import materialize

# Cluster scores are smoothed towards global popularity, as if each cluster had this many extra average users.
_PRIOR_USERS = 10

_CHART_PAGE_SIZE = 10_000


def recommend_songs(
    events: DataFrame, cutoff_date: date, count: int = 10, num_clusters: int = 20
) -> DataFrame:
    """Recommend ``count`` unplayed songs per user, using only the users, songs and plays before ``cutoff_date``.

    Users are clustered by embedding, and a song's ``score`` is the estimated fraction of the user's cluster
    that listens to it. A higher ``num_clusters`` separates finer preferences, given enough users per cluster.
    """
    is_before_cutoff = col("ts") < (cutoff_date - date(1970, 1, 1)).days * DAY_MILLIS
    plays = filter_plays(events, "user_id", "artist", "song").filter(is_before_cutoff)
    user_songs = materialize(plays.select("user_id", "artist", "song").distinct())
    listener_counts = user_songs.groupBy("artist", "song").agg(
        F.count("*").alias("listeners"), (-F.count("*")).alias("fewer")
    )
    chart = with_sequential_id(listener_counts, "song_no", ["fewer", "artist", "song"])
    interactions = materialize(
        shuffle_join(user_songs, chart, ["artist", "song"]).select("user_id", "song_no")
    )

    embeddings = compute_user_embeddings(interactions)
    user_clusters = materialize(
        cluster(embeddings, ["user_id"], col("taste"), num_clusters, maxIter=15).drop(
            "taste"
        )
    )
    recommendations = top_unplayed_songs(interactions, user_clusters, chart, count)
    return shuffle_join(recommendations, chart, ["song_no"]).select(
        "user_id", "place", "artist", "song", "score"
    )


def top_unplayed_songs(
    heard: DataFrame, user_clusters: DataFrame, chart: DataFrame, count: int
) -> DataFrame:
    """Return each user's top ``count`` unplayed songs by ``score``, with the same result as scoring every song.

    ``chart`` ranks songs from 1 by ``listeners``. Songs with no plays in a cluster score in that order,
    and the rest in the order of the cluster's own chart. It is therefore enough to scan both charts
    to a depth guaranteed to contain ``count`` songs that the user has not played.
    """
    num_users = user_clusters.count()
    prior_votes = col("listeners") * _PRIOR_USERS / max(num_users, 1)
    priors = chart.select("song_no", prior_votes.alias("votes"))
    cluster_song_counts = (
        shuffle_join(heard, user_clusters, ["user_id"])
        .groupBy("cluster", "song_no")
        .count()
    )
    smoothed_counts = shuffle_join(cluster_song_counts, priors, ["song_no"]).withColumn(
        "votes", col("votes") + col("count")
    )
    cluster_charts = with_sequential_id(
        smoothed_counts.withColumn("fewer", -col("votes")),
        "line",
        ["cluster", "fewer", "song_no"],
    )

    cluster_offsets = cluster_charts.groupBy("cluster").agg(
        (F.min("line") - 1).alias("lines_before")
    )
    cluster_sizes = user_clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    members = lookup_join(
        user_clusters,
        broadcast(cluster_sizes.join(cluster_offsets, "cluster")),
        ["cluster"],
    ).drop("cluster")
    total_depth = heard.count() + count * num_users
    candidate_ranks = _chart_reach(heard, members, count, total_depth)
    cluster_positions = candidate_ranks.withColumn(
        "line", col("lines_before") + col("number")
    )
    cluster_candidates = shuffle_join(
        cluster_positions, cluster_charts.select("line", "song_no", "votes"), ["line"]
    ).drop("line")
    global_candidates = shuffle_join(
        candidate_ranks.withColumn("song_no", col("number")), priors, ["song_no"]
    )

    pair_key = ["user_id", "song_no"]
    score = F.max(col("votes") / (col("members") + _PRIOR_USERS)).alias("score")
    candidates = (
        repartition_by_workload(
            cluster_candidates.unionByName(global_candidates), pair_key, 2 * total_depth
        )
        .groupBy(*pair_key)
        .agg(score)
    )
    unplayed = candidates.join(heard.hint("merge"), pair_key, "anti")
    return top_per_key(unplayed, ["user_id"], [desc("score"), "song_no"], count)


def _chart_reach(
    heard: DataFrame, members: DataFrame, count: int, total_depth: int
) -> DataFrame:
    """Explode each user in ``members`` into chart ranks from 1 to their number of played songs plus ``count``.

    Long ranges are split into pages, which are repartitioned over enough tasks for ``total_depth`` rows.
    """
    depths = shuffle_join(
        heard.groupBy("user_id").agg((F.count("*") + count).alias("depth")),
        members,
        ["user_id"],
    )
    pages = depths.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(_CHART_PAGE_SIZE)))
    )
    ranks = sequence("first", least(col("first") + (_CHART_PAGE_SIZE - 1), "depth"))
    return repartition_by_workload(pages, ["user_id", "first"], total_depth).select(
        *members.columns, explode(ranks).alias("number")
    )
