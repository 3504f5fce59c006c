"""Streaming results must match batch results regardless of batching, input order, restarts and replays."""

import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.plans import upsert_load
from playmart.plans.lookup_tables import (
    LISTENERS_BY_TITLE,
    run_lookup_load,
    get_song_listeners,
)
from playmart.plans.upsert_load import merge_catalogue, run_upsert_load
from playmart.queries import streams
from playmart.queries.dataset import Dataset
from playmart.schemas import STAR
from playmart.storage.database import Database
from playmart.streaming import listeners, plays, staging, totals
from playmart.streaming.batches import StreamConfig, stream_events, stream_lines
from playmart.streaming.star_load import run_incremental_load, start_incremental_load
from tests.deliveries import CSV_HEADER, csv_line, log_line, song_line
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    collect_rows,
    write_files,
)


@pytest.fixture
def deliver_roughly(awkward, tmp_path):
    """Stream a table in three randomly ordered micro-batches, restarting for each and replaying the second."""

    def run_stream(table, start_query):
        source_table = pq.read_table(f"{awkward}/{table}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(source_table)), len(source_table)
        )
        input_dir = tmp_path / "inbox.parquet"
        config = StreamConfig(str(tmp_path / "checkpoint"))
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                source_table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
            start_query(str(input_dir), config).awaitTermination()
            if batch_id == 1:
                delete_checkpoint_commit(config, 1)

    return run_stream


def delete_checkpoint_commit(config, batch_id):
    """Delete a batch's commit file to simulate a failure between its writes and its checkpoint commit."""
    commits_dir = Path(config.checkpoint, "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (totals.start_user_levels, "user_levels", streams.CURRENT_LEVELS_SQL),
        (totals.start_hourly_plays, "hourly_plays", streams.HOURLY_PLAYS_SQL),
        (plays.start_unique_plays, "unique_plays", streams.UNIQUE_PLAYS_SQL),
    ],
    ids=["user_levels", "hourly_plays", "unique_plays"],
)
def test_event_streams(spark, db, awkward, deliver_roughly, start, table, statement):
    deliver_roughly(
        "app_events",
        lambda input_dir, config: start(db, stream_events(spark, input_dir), config),
    )
    assert_matches_sql(db.table(table).drop("week"), awkward, statement)


def test_listening_sessions(spark, db, awkward, deliver_roughly):
    deliver_roughly(
        "app_events",
        lambda input_dir, config: plays.start_listening_sessions(
            db, stream_events(spark, input_dir), config
        ),
    )
    assert_matches_sql(
        plays.get_listening_sessions(db), awkward, streams.LISTENING_SESSIONS_SQL
    )


def test_song_totals(spark, db, awkward, deliver_roughly):
    songs_df = Dataset(spark, awkward).records
    deliver_roughly(
        "app_events",
        lambda input_dir, config: totals.start_song_totals(
            db, stream_events(spark, input_dir), songs_df, config
        ),
    )
    assert_matches_sql(
        db.table("song_totals").drop("batch"), awkward, streams.SONG_TOTALS_SQL
    )


def test_event_staging(spark, db, awkward, deliver_roughly):
    deliver_roughly(
        "event_json_lines",
        lambda input_dir, config: staging.start_event_staging(
            db, stream_lines(spark, input_dir), config
        ),
    )
    assert_matches_sql(staging.get_file_load_stats(db), awkward, streams.FILE_AUDIT_SQL)


def test_title_listeners(spark, db, awkward, deliver_roughly):
    deliver_roughly(
        "event_csv_lines",
        lambda input_dir, config: listeners.start_title_listeners(
            db, stream_lines(spark, input_dir), config
        ),
    )
    listeners_df = db.table("listeners_by_title").select(*LISTENERS_BY_TITLE.columns)
    assert_matches_sql(listeners_df, awkward, streams.TITLE_LISTENERS_SQL)


def test_incremental_load_matches_batch_upsert_load(
    spark, db, awkward, deliver_roughly
):
    dataset = Dataset(spark, awkward)
    batch_db = Database.scratch(spark)
    run_upsert_load(batch_db, dataset.song_files, dataset.log_files)
    merge_catalogue(db, dataset.song_files)
    deliver_roughly(
        "event_json_lines",
        lambda input_dir, config: start_incremental_load(db, input_dir, config),
    )
    for spec in STAR:
        columns = [column for column in spec.columns if column != "songplay_id"]
        assert collect_multiset(db.table(spec.name), *columns) == collect_multiset(
            batch_db.table(spec.name), *columns
        )
    assert set(collect_multiset(db.table("songplays"), "songplay_id").values()) == {1}


def test_out_of_order_raw_files_stream_into_existing_star_schema(db, tmp_path):
    songs_dir = write_files(tmp_path / "songs", {"a.json": [song_line()]})
    run_upsert_load(
        db,
        songs_dir,
        write_files(
            tmp_path / "old", {"a.json": [log_line("2018-10-01", lastName="Stored")]}
        ),
    )
    newer_lines = [
        log_line("2018-11-09", level="paid"),
        log_line(location="second delivery"),
        "made-up junk",
    ]
    late_lines = ["", log_line(location="first delivery")]
    for path, lines, mtime in (
        ("11/b.json", newer_lines, 2e8),
        ("11/a.json", late_lines, 1e8),
    ):
        logs_dir = write_files(tmp_path / "logs", {path: lines})
        os.utime(f"{logs_dir}/{path}", (mtime, mtime))
        run_incremental_load(
            db, logs_dir, str(tmp_path / "checkpoint"), files_per_batch=1
        )
    assert collect_rows(db.table("users"), "last_name", "level") == [("Stored", "paid")]
    assert collect_multiset(
        db.table("songplays"), "location", "file_path", "line_no"
    ) == Counter(
        [(None, None, None), (None, "11/b.json", 1), ("first delivery", "11/a.json", 2)]
    )
    assert collect_rows(db.table("quarantine"), "file_path", "line_no", "raw_line") == [
        ("11/b.json", 3, "made-up junk")
    ]


def test_late_duplicate_does_not_rewrite_tables_or_scan_for_next_id(
    db, tmp_path, monkeypatch
):
    merge_catalogue(db, write_files(tmp_path / "songs", {"a.json": [song_line()]}))
    checkpoint = str(tmp_path / "checkpoint")
    initial_logs = {"b.json": [log_line(), log_line("2018-12-01")]}
    run_incremental_load(db, write_files(tmp_path / "logs", initial_logs), checkpoint)
    files_before = {spec.name: set(db.table(spec.name).inputFiles()) for spec in STAR}

    monkeypatch.delattr(upsert_load, "next_songplay_id")
    late_logs = {
        "a.json": [
            log_line(location="first delivery"),
            log_line("2018-12-02", level="paid"),
        ]
    }
    run_incremental_load(db, write_files(tmp_path / "logs", late_logs), checkpoint)
    assert all(
        files <= set(db.table(table).inputFiles())
        for table, files in files_before.items()
    )
    assert collect_multiset(db.table("songplays"), "location") == {
        ("first delivery",): 1,
        (None,): 2,
    }
    assert len(
        collect_multiset(db.table("songplays"), "songplay_id")
    ) == 3 and collect_rows(db.table("users"), "level") == [("paid",)]


def test_raw_csv_files_stream_into_existing_lookup_table(spark, db, tmp_path):
    run_lookup_load(
        db,
        write_files(
            tmp_path / "old", {"z.csv": [CSV_HEADER, csv_line(), csv_line(userId=8)]}
        ),
    )
    input_dir = write_files(
        tmp_path / "new",
        {f"{name}.csv": [CSV_HEADER, csv_line(lastName=name)] for name in "bdca"},
    )
    lines_df = stream_lines(spark, input_dir, files_per_batch=1)
    listeners.start_title_listeners(
        db, lines_df, StreamConfig(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert collect_multiset(get_song_listeners(db, "Rain")) == Counter(
        [(7, "Ana", "d"), (8, "Ana", "Berg")]
    )


def test_late_play_merges_sessions_with_inclusive_gap_threshold(spark):
    def make_ts(minute, microsecond=0):
        return datetime(2018, 11, 4, minute // 60, minute % 60, 0, microsecond)

    intervals = [
        (1, make_ts(0), make_ts(10), 3),
        (1, make_ts(5), make_ts(6), 1),
        (1, make_ts(40), make_ts(40), 1),
        (1, make_ts(70), make_ts(70), 2),
    ]
    separate_session = (1, make_ts(100, 1000), make_ts(100, 1000), 1)
    schema = "user_id bigint, first_play timestamp_ntz, last_play timestamp_ntz, plays bigint"
    merged_df = plays.merge_intervals(
        make_df(spark, schema, [*intervals, separate_session]), gap_minutes=30
    )
    assert collect_multiset(merged_df) == Counter(
        [(1, make_ts(0), make_ts(70), 7), separate_session]
    )
