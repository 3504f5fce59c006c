"""Integration tests that run the batch jobs against files on disk. The malformed records are synthetic."""

import time
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pytest

from playmart.errors import DataQualityError
from playmart.plans import lookup_tables, maintenance, staging
from playmart.plans.backfill import run_backfill
from playmart.plans.facts_job import run_facts_job
from playmart.plans.key_repair import enforce_keys
from playmart.plans.lake_load import read_lake_table, run_lake_load
from playmart.plans.run_log import get_latest_run
from playmart.plans.scheduled_load import run_scheduled_load
from playmart.plans.table_loads import load_dimension, load_fact
from playmart.plans.upsert_load import build_play_date_filter, run_upsert_load
from playmart.plans.warehouse_load import STEPS, run_warehouse_load
from playmart.queries import sql_parts as sql
from playmart.queries.changes import cluster_star_tables
from playmart.queries.dataset import Dataset
from playmart.queries.staging import load_inferred_json
from playmart.schemas import (
    EVENT_FIELDS,
    SONG_FIELDS,
    SONGPLAYS,
    SONGS,
    STAGING_SONGS,
    STAR,
    USERS,
)
from tests.deliveries import CSV_HEADER, csv_line, log_line, song_line
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    make_events_df,
    get_final_plan,
    make_df,
    to_epoch_millis,
    make_records_df,
    collect_rows,
    override_conf,
    write_files,
)

SUNDAY_LOG_FILE = "log_data/2018/11/2018-11-04-events.json"
MONDAY_LOG_FILE = "log_data/2018/11/2018-11-05-events.json"
START_DATE = date(2018, 11, 20)


@pytest.fixture
def root(tmp_path):
    files = {
        "song_data/A/A/A/one.json": [
            song_line(),
            song_line("S2", "Snow", year=None),
            "{cut off",
        ],
        "song_data/A/A/B/two.json": [
            song_line("S3", "Hail", artist_id="A2", artist_name="Nobody Plays")
        ]
        * 2,
        SUNDAY_LOG_FILE: [
            log_line(),
            log_line("2018-11-04T11:00", song="Unknown"),
            log_line(userId="guest"),
        ],
        MONDAY_LOG_FILE: [
            log_line("2018-11-05T09:00", song="Snow", level="paid"),
            log_line(page="Home", userId=""),
        ],
        "log_data/2018/11/notes.txt": [log_line("2018-11-06")],
    }
    return write_files(tmp_path / "input", files)


def collect_star_tables(db):
    return {spec.name: collect_multiset(db.table(spec.name)) for spec in STAR}


@contextmanager
def inject_failure(db, method, call):
    """Simulate a job crash on the given call (1-based) to a database method and assert that the block raises."""
    call_counter = count(1)
    original_method = getattr(db, method)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            db,
            method,
            lambda *args: (
                1 / 0 if next(call_counter) == call else original_method(*args)
            ),
        )
        yield


def test_upsert_load_preserves_existing_rows_and_is_idempotent(
    spark, db, root, monkeypatch
):
    db.replace(
        USERS, make_df(spark, USERS.columns, [(7, "Stored", "Name", "F", "free")])
    )
    db.replace(
        SONGS, make_df(spark, SONGS.columns, [("S3", "Stored Title", "A2", 1, 1.0)])
    )
    existing_play = (
        40,
        datetime(2018, 11, 4, 10),
        7,
        "stored",
        "S1",
        "A1",
        3,
        None,
        None,
    )
    db.replace(SONGPLAYS, make_df(spark, SONGPLAYS.columns, [existing_play]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(db, "rewrite", lambda *args: 1 / 0)
        run_upsert_load(db, f"{root}/song_data", f"{root}/log_data")
    run_upsert_load(db, f"{root}/song_data", f"{root}/log_data")

    old_play, new_play = sorted(collect_rows(db.table("songplays")))
    assert (
        old_play == existing_play
        and new_play[0] > 40
        and new_play[1:5] == (datetime(2018, 11, 5, 9), 7, "paid", "S2")
    )
    assert collect_rows(db.table("users")) == [(7, "Stored", "Name", "F", "paid")]
    assert sorted(collect_rows(db.table("songs"), "title")) == [
        ("Rain",),
        ("Snow",),
        ("Stored Title",),
    ]
    assert sorted(collect_rows(db.table("time"), "hour", "weekday")) == [
        (9, 0),
        (10, 6),
        (11, 6),
    ]
    assert sorted(
        collect_rows(db.table("load_errors"), "source", "line_no", "reason")
    ) == [
        ("events", 3, "bad_number"),
        ("songs", 3, "malformed"),
    ]
    before = collect_star_tables(db)
    run_upsert_load(db, f"{root}/song_data", f"{root}/log_data")
    assert collect_star_tables(db) == before


def test_warehouse_load_stages_once_and_logs_steps(db, root):
    start_time = time.monotonic()
    row_counts = collect_multiset(
        run_warehouse_load(db, f"{root}/song_data", f"{root}/log_data")
    )
    elapsed = time.monotonic() - start_time
    assert {
        ("songs", 4, 1, 3),
        ("users", 3, 1, 2),
        ("artists", 2, 1, 1),
        ("songplays", 2, 0, 2),
    } <= set(row_counts)
    step_numbers, steps, durations = zip(*collect_rows(get_latest_run(db)))
    assert (
        (step_numbers, steps) == ((1, 2, 3, 4, 5, 6), STEPS)
        and min(durations) > 0
        and sum(durations) < elapsed
    )
    assert sorted(collect_rows(db.table("time"), "weekday")) == [(0,), (0,), (1,)]
    assert [db.definition(spec.name).spec.layout for spec in STAR] == [
        spec.layout for spec in STAR.clustered()
    ]
    assert db.describe("songplays")["statistics"]["num_rows"] == 2

    assert (
        collect_multiset(run_warehouse_load(db, "not read again", "not read again"))
        == row_counts
    )
    assert collect_rows(get_latest_run(db), "step_no") == [(4,), (5,), (6,)]
    assert db.count("run_log") == 9


def test_play_date_filter_is_pushed_down_to_parquet(spark, db):
    db.replace(
        SONGPLAYS,
        make_df(
            spark,
            SONGPLAYS.columns,
            [(day, datetime(2018, 11, day, 23)) for day in range(1, 31)],
        ),
    )
    events_df = make_events_df(
        spark, [{"ts": to_epoch_millis(f"2018-11-{day}")} for day in ("02", "20", "21")]
    )
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        filtered_df = db.table("songplays").filter(build_play_date_filter(events_df))
        assert (
            "PushedFilters: [Or(And(GreaterThanOrEqual(start_time,"
            in get_final_plan(filtered_df)
        )
    assert sorted(collect_rows(filtered_df, "songplay_id")) == [(2,), (20,), (21,)]


@pytest.mark.parametrize(
    ("method", "call"), [("_write", 2), ("_publish", 4)], ids=["staging", "publishing"]
)
def test_warehouse_load_can_be_rerun_after_partial_staging_failure(
    db, root, method, call
):
    with inject_failure(db, method, call):
        run_warehouse_load(db, f"{root}/song_data", f"{root}/log_data")
    assert not db.exists("staging_events") and db.exists("staging_songs") == (
        method == "_publish"
    )
    row_counts = set(
        collect_rows(run_warehouse_load(db, f"{root}/song_data", f"{root}/log_data"))
    )
    assert {
        ("staging_events", 4, 0, 4),
        ("songs", 4, 1, 3),
        ("users", 3, 1, 2),
        ("songplays", 2, 0, 2),
    } <= row_counts


def test_key_repair_retry_does_not_lose_or_duplicate_rows(spark, generated):
    db = Dataset(spark, generated).working_copy(*STAR)
    before = collect_star_tables(db)
    with inject_failure(db, "_publish", 4):
        enforce_keys(db)
    assert set(collect_rows(enforce_keys(db), "outcome")) == {("kept",)}
    for table, valid_rows in collect_star_tables(db).items():
        all_rows = valid_rows + collect_multiset(
            db.table(f"{table}_quarantine").drop("outcome")
        )
        assert all_rows == before[table] or table == "time" and all_rows > before[table]
    for ts, *date_parts in collect_multiset(db.table("time")) - before["time"]:
        assert date_parts == [
            ts.hour,
            ts.day,
            ts.isocalendar().week,
            ts.month,
            ts.year,
            ts.weekday(),
        ]


def test_append_prefix_appends_to_target_table_and_load_errors(db, root):
    assert staging.append_prefix(db, root, "log_data/2018/11/2018-11-04", "raw") == (
        0,
        2,
        1,
    )
    assert staging.append_prefix(db, root, "log_data/", "raw") == (2, 6, 1)
    assert staging.append_prefix(db, root, "log_data/2019/", "raw") == (6, 6, 0)
    assert collect_multiset(db.table("load_errors"), "source", "raw_value") == {
        ("raw", "guest"): 2
    }
    with pytest.raises(ValueError, match="does not have the columns"):
        staging.append_prefix(db, root, "song_data/", "raw")
    with pytest.raises(ValueError, match="neither logs nor songs"):
        staging.append_prefix(db, root, "trips/", "raw")


def test_schema_inference_preserves_json_field_values(spark, data_dir):
    expected_sql = f"""
        SELECT 'songs' AS source, song_id, NULL::VARCHAR AS level, NULL::VARCHAR AS player_level
        FROM {sql.extract_json_fields("song_json_lines", SONG_FIELDS, files=sql.LAKE_SONG_FILES)} WHERE well_formed UNION ALL
        SELECT 'events', NULL, level, if(well_formed, line_text, NULL) ->> '$.player.level'
        FROM {sql.extract_json_fields("event_json_lines", EVENT_FIELDS, files=sql.LAKE_LOG_FILES)} WHERE well_formed
    """
    loaded_df = load_inferred_json(spark, data_dir)
    assert_matches_sql(
        loaded_df.select("source", "song_id", "level", "player_level"),
        data_dir,
        expected_sql,
    )


def test_staged_timestamps_are_read_as_epoch_millis(db, root):
    staging.stage_events(db, f"{root}/log_data")
    expected = collect_multiset(staging.read_staged_events(db))
    staging.stage_events(db, f"{root}/log_data", ts_as_time=True)
    assert collect_multiset(staging.read_staged_events(db)) == expected


def test_lake_load_writes_and_overwrites_partitioned_tables(spark, root, tmp_path):
    lake_dir = tmp_path / "lake"
    run_lake_load(spark, root, str(lake_dir))
    assert list(lake_dir.glob("songs/year=1999/*.parquet"))
    run_lake_load(spark, root, str(lake_dir), songs_by_artist=True)
    assert list(lake_dir.glob("songs/year=1999/artist_id=A2/*.parquet"))
    for subdir in (
        "songplays/year=2018/month=11",
        "time/year=2018/month=11",
        "users",
        "artists",
    ):
        assert len(list((lake_dir / subdir).glob("part-*.gz.parquet"))) == 1

    tables = {
        spec.name: read_lake_table(spark, str(lake_dir), spec.name) for spec in STAR
    }
    assert sorted(collect_rows(tables["songplays"], "songplay_id", "song_id")) == [
        (1, "S1"),
        (2, "S2"),
    ]
    assert sorted(collect_rows(tables["time"], "day", "weekday")) == [(4, 1), (5, 2)]
    assert sorted(collect_rows(tables["songs"], "song_id", "year")) == [
        ("S1", 1999),
        ("S2", None),
        ("S3", 1999),
    ]
    assert collect_rows(tables["users"], "user_id", "level") == [(7, "paid")]
    assert tables["artists"].count() == 2
    assert spark.read.parquet(str(lake_dir / "load_errors")).count() == 2


def test_scheduled_load_supports_daily_append_and_full_refresh(db, root):
    db.create_missing(SONGPLAYS)
    for _ in range(2):
        run_scheduled_load(db, root, root, date(2018, 11, 5), START_DATE)
    assert collect_rows(db.table("songplays"), "song_id") == [("S2",), ("S2",)]
    assert len(collect_multiset(db.table("songplays"), "songplay_id")) == 2
    report_df = run_scheduled_load(
        db, root, root, START_DATE, START_DATE, mode="replace"
    )
    assert sorted(collect_rows(db.table("songplays"), "song_id")) == [("S1",), ("S2",)]
    assert ("time", "start_time", 3, 0) in collect_rows(report_df)


@pytest.mark.parametrize("prefix", ["trips", "", None])
def test_stage_prefix_rejects_unknown_source(db, root, prefix):
    with pytest.raises(ValueError, match="neither logs nor songs"):
        staging.stage_prefix(db, root, prefix, START_DATE, START_DATE)


def test_missing_fact_table_is_logged_and_not_created(spark, db, caplog):
    events_df = make_events_df(spark, [])
    records_df = make_records_df(spark, [])
    assert load_fact(db, events_df, records_df) == ("songplays", None, None)
    assert "songplays does not exist" in caplog.text and not db.exists("songplays")
    with pytest.raises(ValueError, match="not one of the dimensions"):
        load_dimension(db, "albums", events_df, records_df)
    with pytest.raises(ValueError, match="load mode"):
        load_dimension(db, "songs", events_df, records_df, "merge")


def test_backfill_overwrites_only_target_date(db, root, tmp_path):
    write_files(
        tmp_path / "input", {"log_data/2018/11/resent/2018-11-05.json": [log_line()]}
    )
    run_backfill(db, f"{root}/log_data", START_DATE, START_DATE)
    assert collect_multiset(db.table("daily_events"), "log_date") == {
        (date(2018, 11, 4),): 2,
        (date(2018, 11, 5),): 2,
        (None,): 1,
    }
    write_files(
        tmp_path / "input", {SUNDAY_LOG_FILE: [], MONDAY_LOG_FILE: [log_line()] * 3}
    )
    run_backfill(db, root, date(2018, 11, 5), START_DATE, prefix="log_data")
    assert collect_multiset(db.table("daily_events"), "log_date") == {
        (date(2018, 11, 4),): 2,
        (date(2018, 11, 5),): 3,
        (None,): 1,
    }


def test_stage_sample_loads_only_manifest_files(db, root, tmp_path):
    report_df = staging.stage_sample(
        db, "songs", f"{root}/song_data", SONG_FIELDS, str(tmp_path / "list"), files=1
    )
    assert collect_rows(report_df) == [(1, "A/A/A/one.json", 2)]
    assert sorted(collect_rows(db.table("sample_songs"), "song_id")) == [
        ("S1",),
        ("S2",),
    ]


def test_rows_failing_type_coercion_are_quarantined(spark, db):
    records_df = make_records_df(spark, [{"title": "x" * 257}, {"title": "x"}])
    staging.stage_coerced(db, staging.NARROW_STAGING_SONGS, records_df)
    assert collect_rows(db.table("staging_songs"), "title") == [("x",)]
    assert collect_rows(
        db.table("staging_songs_rejected"), "title", "offending_column"
    ) == [("x" * 257, "title")]


def test_lookup_load_upserts_second_batch(db, tmp_path):
    first_batch = {
        "a.csv": [
            CSV_HEADER,
            csv_line(itemInSession=10, song="Lost"),
            csv_line(userId=8, sessionId=4),
            "cut,off",
        ],
        "b.CSV": [
            CSV_HEADER,
            csv_line(itemInSession=10),
            csv_line(itemInSession=2),
            csv_line(artist=None),
        ],
    }
    assert (
        lookup_tables.run_lookup_load(db, write_files(tmp_path / "first", first_batch))
        == 4
    )
    second_batch = {"a.csv": [CSV_HEADER, csv_line(itemInSession=2, song="Snow")]}
    assert (
        lookup_tables.run_lookup_load(
            db, write_files(tmp_path / "second", second_batch)
        )
        == 1
    )

    assert collect_rows(lookup_tables.get_song_at_position(db, 3, 10)) == [
        ("The Owls", "Rain", 200.5)
    ]
    playlist_df = lookup_tables.get_session_playlist(db, user_id=7, session_id=3)
    assert collect_rows(playlist_df, "item_in_session", "song_title") == [
        (2, "Snow"),
        (10, "Rain"),
    ]
    assert collect_multiset(lookup_tables.get_song_listeners(db, "Rain")) == Counter(
        [(7, "Ana", "Berg"), (8, "Ana", "Berg")]
    )


def test_facts_job_fails_on_empty_input_without_overwriting_output(db, tmp_path):
    valid_dir = write_files(
        tmp_path / "good", {"q1.csv": ["header", "1,x,5,10,member", "2,x,6,30,member"]}
    )
    run_facts_job(db, valid_dir, "usertype", "tripduration", "facts")
    with pytest.raises(DataQualityError, match="trips has no rows"):
        run_facts_job(
            db,
            write_files(tmp_path / "bad", {"q2.csv": ["header", "junk"]}),
            destination="facts",
        )
    assert collect_rows(db.table("facts")) == [("member", 30.0, 10.0, 20.0)]


def test_reset_tables_preserves_staging_unless_included(spark, db):
    db.replace(STAGING_SONGS, make_records_df(spark, [{}]))
    db.replace(
        SONGS.with_columns(extra="int"),
        make_df(spark, {**SONGS.columns, "extra": "int"}, [{}]),
    )
    maintenance.reset_tables(db)
    assert [dict(db.table(spec.name).dtypes) for spec in STAR] == [
        spec.columns for spec in STAR
    ]
    assert (db.count("songs"), db.count("staging_songs")) == (0, 1)
    maintenance.reset_tables(db, include_staging=True)
    assert (db.count("staging_events"), db.count("staging_songs")) == (0, 0)


def test_clustered_fact_table_preserves_rows_and_colocates_by_song(spark, generated):
    fact_df = cluster_star_tables(spark, generated)
    assert_matches_sql(fact_df.drop("slice_no"), generated, "FROM prior_songplays")
    song_ids, slice_numbers = zip(*collect_multiset(fact_df, "song_id", "slice_no"))
    assert len(set(song_ids)) == len(song_ids) and len(set(slice_numbers)) > 1
