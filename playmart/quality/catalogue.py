"""Data quality reports for the song catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from playmart.functions.text import trim_and_lower, is_blank
from playmart.operators.conform import blanks_to_null, drop_nulls
from playmart.operators.frames import union_all
from playmart.operators.graph import connected_components
from playmart.operators.joins import lookup_join


def find_duplicate_titles(records: DataFrame) -> DataFrame:
    """Return duplicate (artist name, title) pairs, which cause plays to be double-counted in joins.

    Blank strings are treated as null, and ``title_count`` is 0 for records with no title.
    """
    grouped = blanks_to_null(records).groupBy("artist_name", "title")
    counts = grouped.agg(
        count("*").alias("record_count"), count("title").alias("title_count")
    )
    return counts.filter(col("record_count") > 1)


def count_missing_locations(records: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row counting the records with no location and the artists with no location in any record."""
    per_artist = records.groupBy("artist_id").agg(
        count("*").alias("records"),
        count_if(is_blank(col("artist_location"))).alias("missing"),
    )
    counts = union_all([per_artist, artists.agg(count("*").alias("stored"))])
    return counts.agg(
        F.sum("stored").alias("stored_artist_rows"),
        coalesce(F.sum("missing"), lit(0)).alias("records_missing"),
        count("artist_id").alias("catalogue_artists"),
        count_if(isnotnull("artist_id") & (col("missing") == col("records"))).alias(
            "artists_missing"
        ),
    )


def resolve_artist_identities(records: DataFrame) -> DataFrame:
    """Group artist ids into connected components linked by shared names.

    Returns each artist id with its ``group_id`` (the smallest id in the component) and ``group_size``.
    Names are compared ignoring surrounding spaces and ASCII case. Each id is linked only to the smallest
    id with the same name, not pairwise, so a common name like "Various Artists" adds one edge per id.
    """
    records_with_id = drop_nulls(records, "artist_id")
    names = (
        records_with_id.filter(~is_blank(col("artist_name")))
        .select("artist_id", trim_and_lower(col("artist_name")).alias("name"))
        .distinct()
    )
    edges = lookup_join(
        names, names.groupBy("name").agg(F.min("artist_id").alias("namesake")), ["name"]
    )
    components = connected_components(edges.select("artist_id", "namesake")).toDF(
        "artist_id", "group_id"
    )
    artist_groups = lookup_join(
        records_with_id.select("artist_id").distinct(),
        components,
        ["artist_id"],
        "left",
    )
    members = artist_groups.withColumn("group_id", coalesce("group_id", "artist_id"))
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
