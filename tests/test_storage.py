import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from playmart.errors import DataQualityError
from playmart.session import run_concurrently, clone_session
from playmart.specs import Field, TableSpec
from playmart.storage import changes, compaction, files
from playmart.storage.database import Database
from playmart.storage.folders import ManagedFolder
from playmart.storage.scratch import materialize, scratch_folder, scratch_scope
from tests.helpers import (
    LARGE_DATA_CONF,
    collect_multiset,
    get_final_plan,
    make_df,
    collect_rows,
    override_conf,
)

PEOPLE = TableSpec(
    "people", {"id": "bigint", "name": "string"}, key=("id",), required=("id",)
)
BUCKETED = PEOPLE.laid_out(bucket_by=("id",), sort_by=("id",))
SORTED = PEOPLE.laid_out(sort_by=("id",))
PARTITIONED = PEOPLE.laid_out(partition_by=("name",))


def make_people_df(spark, *rows):
    return make_df(spark, PEOPLE.columns, rows)


def generate_people_df(spark, num_rows):
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        f"id * 7919 % {num_rows} AS id", "md5(string(id)) AS name"
    )


def local_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("spec", [PEOPLE, BUCKETED, SORTED, PARTITIONED])
def test_changes_preserve_table_layout_and_are_idempotent(spark, db, spec):
    db.replace(spec, make_people_df(spark, (1, "a"), (2, "b")))
    for _ in range(2):
        changes.insert_ignore(
            db, PEOPLE, make_people_df(spark, (1, "ignored"), (3, "c"))
        )
        changes.upsert_rows(db, PEOPLE, make_people_df(spark, (2, "B")))
    changes.delete_keys(db, PEOPLE, make_people_df(spark, (3, None), (None, None)))
    assert collect_multiset(db.table("people")) == Counter([(1, "a"), (2, "B")])
    assert db.definition("people").spec.layout == spec.layout


def test_failed_rewrite_preserves_existing_table(spark, db):
    db.replace(PEOPLE, generate_people_df(spark, 100))
    failing_df = db.table("people").withColumn(
        "name", expr("if(id = 99, raise_error('stopped'), 'new')")
    )
    with pytest.raises(Exception, match="stopped"):
        db.rewrite(PEOPLE, failing_df)
    assert collect_multiset(db.table("people")) == collect_multiset(
        generate_people_df(spark, 100)
    )
    db.rewrite(PEOPLE, db.table("people").filter("id < 10"))
    assert db.count("people") == 10


def test_opening_database_recovers_from_crash_between_drop_and_rename(spark, db):
    db.replace(PEOPLE, make_people_df(spark, (1, "a")))
    spark.sql(
        f"ALTER TABLE {db.qualified('people')} RENAME TO {db.qualified('people__next')}"
    )
    assert collect_rows(Database(spark, db.name).table("people")) == [(1, "a")]


@pytest.mark.parametrize("spec", [PEOPLE, BUCKETED, SORTED, PARTITIONED])
def test_tables_missing_from_catalog_are_recovered_from_storage(spark, db, spec):
    db.replace(spec, make_people_df(spark, (1, "old")))
    db.rewrite(spec, make_people_df(spark, (2, "007")))
    db.create_missing(spec.named("nobody"))
    reopened_db = Database(spark, f"reopened_{uuid.uuid4().hex}", db.location)
    reopened_db.append(spec, make_people_df(spark, (3, "008")))
    assert collect_multiset(reopened_db.table("people")) == Counter(
        [(2, "007"), (3, "008")]
    )
    assert reopened_db.definition("people") == db.definition("people")
    assert reopened_db.count("nobody") == 0


def test_cleanup_only_deletes_directories_from_current_run(spark, db):
    db.replace(PEOPLE, make_people_df(spark, (0, "earlier run")))
    previous_run_files = local_files(db.table("people"))
    reopened_db = Database(spark, db.name)
    for person_id in range(1, 5):
        reopened_db.rewrite(PEOPLE, make_people_df(spark, (person_id, "later run")))
    assert all(path.exists() for path in previous_run_files)
    assert len(reopened_db.superseded_folders()) == 2


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_replace_partition_preserves_other_partitions(spark, db):
    db.replace(PARTITIONED, make_people_df(spark, (1, "a"), (2, "b"), (3, "c")))
    db.replace_partition(PARTITIONED, "a", make_people_df(spark, (4, None)))
    db.replace_partition(PARTITIONED, "b", make_people_df(spark))
    assert collect_multiset(db.table("people")) == Counter([(4, "a"), (3, "c")])


def test_writes_with_older_schema_preserve_added_columns(spark, db):
    db.replace(PEOPLE, make_people_df(spark, (1, "a")))
    evolved_spec = PEOPLE.with_columns(note="string")
    db.add_missing_columns(evolved_spec)
    db.append(evolved_spec, make_df(spark, evolved_spec.columns, [(2, "b", "kept")]))
    db.append(PEOPLE, make_people_df(spark, (3, "c")))
    changes.upsert_columns(
        db, PEOPLE, make_people_df(spark, (2, "B"), (4, "d")), ["name"]
    )
    assert collect_multiset(db.table("people")) == Counter(
        [(1, "a", None), (2, "B", "kept"), (3, "c", None), (4, "d", None)]
    )


def test_rejects_path_traversal_in_table_name(db):
    with pytest.raises(ValueError, match="not a valid"):
        db.recreate(PEOPLE.named("../people"))


def test_point_lookup_uses_bucket_pruning(spark, db):
    db.replace(BUCKETED, generate_people_df(spark, 1000))
    assert len(db.table("people").inputFiles()) == db.buckets
    assert f"SelectedBucketsCount: 1 out of {db.buckets}" in get_final_plan(
        db.table("people").filter("id = 5").distinct()
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, db):
    with override_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        db.replace(
            BUCKETED, generate_people_df(spark, 40_000).withColumn("id", col("id") * 0)
        )
    assert len(db.table("people").inputFiles()) >= 4


def test_sorted_table_files_have_disjoint_key_ranges(spark, db):
    with override_conf(spark, LARGE_DATA_CONF):
        db.replace(SORTED, generate_people_df(spark, 1000))
    ranges = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in local_files(db.table("people"))
    )
    assert len(ranges) > 1 and sum(ranges, []) == list(range(1000))


def test_compaction_merges_files_and_records_statistics(spark, db):
    for _ in range(2):
        db.append(
            PEOPLE,
            generate_people_df(spark, 100).union(make_people_df(spark, (None, "x"))),
        )
    original_rows = collect_multiset(db.table("people"))
    compaction.compact_and_analyze(db, "people", ["id"])
    assert collect_multiset(db.table("people")) == original_rows
    assert len(db.table("people").inputFiles()) == 1
    assert compaction.read_column_statistics(db, "people", "id") == (
        "id",
        202,
        2,
        0,
        99,
    )


def test_large_file_does_not_prevent_small_file_compaction(spark, db):
    high_entropy_expr = (
        "concat_ws('', transform(sequence(1, 10), n -> sha2(string(id * 10 + n), 512)))"
    )
    db.append(
        PEOPLE,
        spark.range(0, 45_000, numPartitions=1).selectExpr(
            "id", f"{high_entropy_expr} AS name"
        ),
    )
    db.append(PEOPLE, generate_people_df(spark, 2).coalesce(2))
    compaction.compact_and_analyze(db, "people")
    assert (
        min(path.stat().st_size for path in local_files(db.table("people"))) > 1 << 20
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (1, ""), (2, None), (None, "b"), (None, None)]]
)
def test_compaction_avoids_shuffle_for_default_layout(spark, db, monkeypatch, rows):
    for _ in range(3):
        db.append(PEOPLE, make_people_df(spark, *rows))
    plans, original_rewrite = [], db.rewrite

    def rewrite_spy(spec, df):
        plans.append(get_final_plan(df))
        original_rewrite(spec, df)

    monkeypatch.setattr(db, "rewrite", rewrite_spy)
    compaction.compact(db, "people")
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert collect_multiset(db.table("people")) == Counter(rows * 3)
    assert len(db.table("people").inputFiles()) == 1


def test_compaction_rewrites_large_and_small_files_to_advisory_size(spark, db):
    db.append(PEOPLE, generate_people_df(spark, 80_000))
    db.append(PEOPLE, generate_people_df(spark, 400).repartition(40))
    with override_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        compaction.compact(db, "people")
    sizes = [path.stat().st_size for path in local_files(db.table("people"))]
    assert 3 <= len(sizes) <= 8 and max(sizes) <= 1 << 20
    assert db.count("people") == 80_400


def test_compaction_merges_pending_upserts_into_single_file(spark, db):
    db.append(PEOPLE, generate_people_df(spark, 100))
    db.upsert(PEOPLE, make_people_df(spark, (1, "z"), (None, "y")))
    compaction.compact(db, "people")
    assert len(db.table("people").inputFiles()) == 1 and db.count("people") == 101


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with override_conf(spark, {codec_key: "gzip", open_cost_key: "2m"}):
        clone = clone_session(spark, {open_cost_key: "1k"})
        assert (
            clone.conf.get(codec_key),
            clone.conf.get(open_cost_key),
            spark.conf.get(open_cost_key),
        ) == ("gzip", "1k", "2m")


@pytest.mark.parametrize("spec", [PEOPLE, BUCKETED, PARTITIONED])
def test_upserts_do_not_rewrite_base_files_until_compaction(spark, db, spec):
    db.replace(spec, make_people_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    base_files = spark.table(db.qualified("people")).inputFiles()
    db.upsert(PEOPLE, make_people_df(spark, (1, "z"), (3, "y")))
    db.upsert(PEOPLE, make_people_df(spark, (3, "x"), (None, "w")))
    expected = Counter([(1, "z"), (2, "c"), (3, "x"), (None, "w")])
    assert spark.table(db.qualified("people")).inputFiles() == base_files
    assert (
        collect_multiset(
            Database(spark, f"reopened_{uuid.uuid4().hex}", db.location).table("people")
        )
        == expected
    )
    compaction.compact(db, "people")
    assert (
        collect_multiset(spark.table(db.qualified("people")))
        == collect_multiset(db.table("people"))
        == expected
    )


def test_pending_upsert_does_not_hide_later_append(spark, db):
    db.replace(PEOPLE, make_people_df(spark, (1, "a")))
    db.upsert(PEOPLE, make_people_df(spark, (1, "b")))
    db.append(PEOPLE, make_people_df(spark, (1, "c")))
    assert collect_multiset(db.table("people")) == Counter([(1, "b"), (1, "c")])


def test_append_invalidates_cached_table_metadata(spark, db):
    db.replace(PEOPLE, make_people_df(spark, (1, "a")))
    db.remember("people", "next_id", 2)
    assert db.recall("people", "next_id") == 2
    db.append(PEOPLE, make_people_df(spark, (9, "b")))
    assert db.recall("people", "next_id") is None


def test_clone_empty_copies_table_definition_and_replaces_existing_clone(spark, db):
    db.replace(BUCKETED, make_people_df(spark, (1, "a")))
    for _ in range(2):
        clone_spec = db.clone_empty("people", "work")
        assert db.count("work") == 0 and db.definition("work").spec == db.definition(
            "people"
        ).spec.named("work")
        db.append(clone_spec, make_people_df(spark, (2, "b")))
    assert collect_rows(db.table("people")) == [(1, "a")]


def test_write_parquet_overwrites_all_partitions_and_validates_input(spark, tmp_path):
    path = str(tmp_path / "out")
    with override_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        files.write_parquet(make_people_df(spark, (1, "old")), PARTITIONED, path)
        files.write_parquet(
            make_people_df(spark, (2, "new"), (3, None)), PARTITIONED, path
        )
    stored_df = files.read_parquet(spark, PARTITIONED, path)
    assert collect_multiset(stored_df) == Counter([(2, "new"), (3, None)])
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in local_files(stored_df)
    } == {"GZIP"}
    with pytest.raises(DataQualityError, match="without required columns: id"):
        files.write_parquet(make_people_df(spark, (None, "a")), PARTITIONED, path)
    with pytest.raises(DataQualityError, match="lacks the columns id bigint"):
        files.write_parquet(
            make_df(spark, "id string, name string", []), PARTITIONED, path
        )
    assert files.read_parquet(spark, PARTITIONED, path).count() == 2


def test_quoted_csv_round_trips_special_characters(spark, tmp_path):
    fields = (Field("personId", "id", "bigint"), Field("name", "name"))
    names = [
        ' a, "b" ',
        "back\\slash\\",
        '\\"',
        '""',
        '"',
        "\t",
        "#é😀",
        "null",
        "a\rb",
        "a\x00b",
        None,
    ]
    rows = [*enumerate(names), (None, None)]
    files.write_quoted_csv(
        make_people_df(spark, *rows).coalesce(1), fields, str(tmp_path)
    )
    assert collect_multiset(
        files.read_quoted_csv(spark, fields, str(tmp_path))
    ) == Counter(rows)
    csv_lines = (
        next(tmp_path.glob("part-*.csv")).read_text(encoding="utf-8").splitlines()
    )
    assert (
        csv_lines[:2] == ['"personId","name"', '"0"," a, ""b"" "']
        and csv_lines[-1] == '"",""'
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = urlparse(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ).path
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in local_files(materialize(spark.range(3)))
    )
    with scratch_scope():
        (scratch_files,) = run_concurrently(
            spark, lambda: local_files(materialize(spark.range(3)))
        )
    assert scratch_files and not any(path.exists() for path in scratch_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)
