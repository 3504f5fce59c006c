"""Metrics for the load quality dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playmart.analytics.charts import top_songs
from playmart.operators.frames import union_labelled
from playmart.quality.catalogue import find_duplicate_titles, count_missing_locations
from playmart.quality.checks import count_table_rows
from playmart.quality.match_reports import build_match_funnel
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR
from playmart.specs import Star
from playmart.storage.database import Database


def build_dashboard(
    db: Database,
    star: Star = STAR,
    events_table: str = STAGING_EVENTS.name,
    records_table: str = STAGING_SONGS.name,
) -> DataFrame:
    """Return one row of ``panel``, ``label`` and ``entries`` per dashboard metric.

    The panels cover table row counts, duplicate titles, missing artist locations, the funnel
    from events to matched plays, and the ten most-played titles.
    """
    tables = {
        name: db.table(name)
        for name in (events_table, records_table, *(spec.name for spec in star))
    }
    events = tables[events_table]
    records = tables[records_table]
    artists = tables[star.artists.name]
    panels = {
        "tables": count_table_rows(tables).select("table_name", "row_count"),
        "duplicates": _unpivot_totals(
            find_duplicate_titles(records).agg(count("*").alias("groups")),
            titles="groups",
        ),
        "locations": _unpivot_totals(
            count_missing_locations(records, artists),
            artists="stored_artist_rows",
            missing="records_missing",
        ),
        "matching": _unpivot_totals(
            build_match_funnel(events, records),
            events="event_count",
            plays="play_count",
            title_matches="title_pairs",
        ),
        "top_songs": top_songs(
            tables[star.songplays.name], tables[star.songs.name], artists
        ),
    }
    return union_labelled(
        "panel",
        {panel: metrics.toDF("label", "entries") for panel, metrics in panels.items()},
    )


def _unpivot_totals(totals: DataFrame, **columns: str) -> DataFrame:
    """Unpivot a single-row report into one row per ``label=column`` argument."""
    labelled = totals.select(
        *(col(column).alias(label) for label, column in columns.items())
    )
    return labelled.unpivot([], list(columns), "label", "entries")
