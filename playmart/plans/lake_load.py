"""Data lake load: read JSON files and write a star schema as Parquet, without using a catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from playmart.plans.staging import split_rejected_records
from playmart.schemas import (
    ARTISTS,
    EVENT_FIELDS,
    LOAD_ERRORS,
    SONG_FIELDS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from playmart.session import run_concurrently
from playmart.sources.json_records import parse_json
from playmart.sources.lines import read_json_lines
from playmart.specs import Field, Star, TableSpec
from playmart.star.dimensions import (
    dim_all_users,
    dim_artists,
    dim_songs,
    dim_time_from_fact,
)
from playmart.star.fact import fact_songplays
from playmart.storage.files import read_parquet, write_parquet
from playmart.storage.folders import join_path
from playmart.storage.scratch import scratch_scope

SONG_FILES = "song_data/*/*/*/*.json"
LOG_FILES = "log_data/*/*/*.json"

_MONTHLY_LAYOUT = {"partition_by": ("year", "month"), "sort_by": ("start_time",)}

LAKE_STAR = Star(
    songplays=SONGPLAYS.with_columns(year="int", month="int").laid_out(
        **_MONTHLY_LAYOUT
    ),
    users=USERS,
    songs=SONGS.laid_out(partition_by=("year",), sort_by=("artist_id",)),
    artists=ARTISTS,
    time=TIME.laid_out(**_MONTHLY_LAYOUT),
)


@scratch_scope()
def run_lake_load(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    songs_by_artist: bool = False,
    log_root: str | None = None,
) -> None:
    """Overwrite the five tables under ``output_root`` from ``song_data`` and ``log_data`` under ``input_root``.

    Plays get sequential IDs from 1 in time order, the time dimension covers the matched plays, and
    weekdays start at Sunday = 1. Invalid records are written to ``load_errors``. Songs are partitioned by
    year and sorted by artist; ``songs_by_artist`` also partitions by artist, which creates many small files.
    Set ``log_root`` if ``log_data`` is under a different root from the songs.
    """

    def parse_source(
        source: str, lines_df: DataFrame, fields: Sequence[Field]
    ) -> DataFrame:
        errors_path = join_path(output_root, LOAD_ERRORS.name, f"source={source}")
        return split_rejected_records(
            parse_json(lines_df, fields),
            source,
            lambda df: df.write.parquet(errors_path, "overwrite"),
        )

    def write_table(spec: TableSpec, df: DataFrame) -> None:
        write_parquet(df, spec, join_path(output_root, spec.name))

    def write_fact_and_time(fact_df: DataFrame) -> None:
        dated_df = fact_df.withColumns(
            {"year": year("start_time"), "month": month("start_time")}
        )
        run_concurrently(
            spark,
            lambda: write_table(LAKE_STAR.songplays, dated_df),
            lambda: write_table(LAKE_STAR.time, dim_time_from_fact(fact_df, "sunday1")),
        )

    songs_spec = (
        SONGS.laid_out(partition_by=("year", "artist_id"))
        if songs_by_artist
        else LAKE_STAR.songs
    )
    songs_df, events_df = run_concurrently(
        spark,
        lambda: parse_source(
            "songs", read_json_lines(spark, input_root, SONG_FILES), SONG_FIELDS
        ),
        lambda: parse_source(
            "events",
            read_json_lines(spark, log_root or input_root, LOG_FILES),
            EVENT_FIELDS,
        ),
    )
    run_concurrently(
        spark,
        lambda: write_fact_and_time(fact_songplays(events_df, songs_df)),
        lambda: write_table(songs_spec, dim_songs(songs_df)),
        lambda: write_table(LAKE_STAR.artists, dim_artists(songs_df)),
        lambda: write_table(LAKE_STAR.users, dim_all_users(events_df)),
    )


def read_lake_table(
    spark: SparkSession, output_root: str, table_name: str
) -> DataFrame:
    """Read one of the five tables written by :func:`run_lake_load`."""
    return read_parquet(
        spark, getattr(LAKE_STAR, table_name), join_path(output_root, table_name)
    )
