"""Test reading and parsing source files. The malformed lines are synthetic test data."""

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from playmart.sources.audit import infer_json_schema
from playmart.sources.csv_records import parse_csv
from playmart.sources.inference import InferredSchema
from playmart.sources.json_records import parse_json, parse_json_paths
from playmart.sources.lines import (
    LINES,
    list_files,
    pack_archive,
    read_lines,
    read_listed_lines,
)
from playmart.sources.manifest import list_first_files, read_manifest, write_manifest
from playmart.sources.records import get_validation_errors, filter_valid_records
from playmart.specs import Field
from tests.helpers import (
    LARGE_DATA_CONF,
    collect_multiset,
    get_final_plan,
    make_df,
    collect_rows,
    override_conf,
    write_files,
)

FIELDS = (Field("songId", "song_id"), Field("year", "year", "int"))

SPECIAL_CHARACTER_FILES = {
    "a b+c%20.json": ["1", "", "3"],
    "day=1/[x]{y}.json": ["é😀 "],
    "é/deep/er/z.json": ["z"],
}


def make_lines_df(spark, path, lines):
    return make_df(
        spark,
        LINES.columns,
        [(path, line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


def expected_numbered_lines(files):
    return Counter(
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, start=1)
    )


def test_reads_directory_recursively_with_special_characters_in_paths(spark, tmp_path):
    root = write_files(
        tmp_path / "my root",
        SPECIAL_CHARACTER_FILES | {".hidden.json": ["x"], ".cache/a.json": ["x"]},
    )
    assert collect_multiset(read_lines(spark, root)) == expected_numbered_lines(
        SPECIAL_CHARACTER_FILES
    )
    assert collect_multiset(
        read_lines(spark, f"file://{root}/")
    ) == expected_numbered_lines(SPECIAL_CHARACTER_FILES)
    assert collect_multiset(list_files(spark, root)) == Counter(
        (path,) for path in SPECIAL_CHARACTER_FILES
    )
    assert collect_multiset(
        read_listed_lines(spark, root, list(SPECIAL_CHARACTER_FILES))
    ) == expected_numbered_lines(SPECIAL_CHARACTER_FILES)


def test_read_lines_accepts_single_file_as_root(spark, tmp_path):
    root = write_files(tmp_path, {"one.csv": ["a", "b"], "other.csv": ["c"]})
    assert collect_multiset(
        read_lines(spark, f"{root}/one.csv")
    ) == expected_numbered_lines({"one.csv": ["a", "b"]})


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    files = {
        "big.json": [f"line {n}" * (n % 7) for n in range(5000)],
        "small.json": ["only"],
    }
    with override_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "8k"}
    ):
        lines_df = read_lines(spark, write_files(tmp_path, files))
        assert collect_multiset(lines_df) == expected_numbered_lines(files)
        assert collect_rows(lines_df.filter("line_text = 'line 4999'")) == [
            ("big.json", 5000, "line 4999")
        ]


@pytest.mark.parametrize(
    ("glob", "expected"),
    [
        ("logs/*/*.json", ["logs/11/a.json"]),
        ("logs/11/a*.json", ["logs/11/a.json"]),
        ("logs/**", ["logs/11/a.json", "logs/11/a/b.json", "logs/a.json"]),
        ("logs/12/*.json", []),
    ],
)
def test_glob_matches_same_files_in_directory_and_archive(
    spark, tmp_path, glob, expected
):
    paths = ["logs/11/a.json", "logs/11/a/b.json", "logs/a.json", "logs2/11/a.json"]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(paths, ["x"]))
    archive = str(tmp_path / "in.parquet")
    pack_archive(spark, input_dir, archive)
    for root in (input_dir, archive):
        assert (
            sorted(row.file_path for row in read_lines(spark, root, glob).collect())
            == expected
        )


def test_read_lines_raises_when_spark_would_skip_data_files(spark, tmp_path):
    allowed_paths = ["logs/a.json", "_SUCCESS", "_notes/readme.txt", ".cache/_d.json"]
    root = write_files(
        tmp_path, dict.fromkeys([*allowed_paths, "_b.json", "old/_x/c.json"], ["{}"])
    )
    with pytest.raises(ValueError, match=": _b.json, old/_x/c.json$"):
        read_lines(spark, root)
    assert read_lines(spark, root, "logs/**").count() == 1


def test_read_lines_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "absent"), "logs/*.json")


@pytest.mark.parametrize("any_case", [False, True])
def test_parse_json_requires_exactly_one_object_per_line(spark, any_case):
    malformed = [
        '{"year": 1',
        '{"year": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "3",
        '""',
        "{'year': 1}",
    ]
    malformed += [
        '{"year": 1,}',
        '{"year": NaN}',
        '{"year": 01}',
        '{"other": [1,,2]}',
        '{"songId": "a\tb"}',
    ]
    malformed += [
        '{},{"end of the delivered line":1}] junk',
        '{"songId": {"a": 01}}',
        '{"songId": [1}',
        '{"year": -0x}',
    ]
    parsed = parse_json(
        make_lines_df(spark, "a.json", [" {} ", "", " \t", *malformed]),
        FIELDS,
        any_case,
    )
    assert collect_rows(filter_valid_records(parsed)) == [("a.json", 1, None, None)]
    assert collect_multiset(
        get_validation_errors(parsed), "reason", "raw_line"
    ) == Counter(("malformed", line) for line in malformed)


@pytest.mark.parametrize(
    ("any_case", "expected"),
    [
        (False, [None, "b", None, "7", "[true]", None]),
        (True, ["a", "c", None, "7", "[true]", None]),
    ],
)
def test_parse_json_uses_last_matching_top_level_key(spark, any_case, expected):
    lines = [
        '{"SONGID": "a"}',
        '{"songId": "a", "songId": "b", "SongId": "c"}',
        '{"songId": "a", "songId": null}',
    ]
    lines += ['{"songId": 7}', '{"songId": [true]}', '{"nested": {"songId": "a"}}']
    records = filter_valid_records(
        parse_json(make_lines_df(spark, "a.json", lines), FIELDS, any_case)
    )
    assert [row.song_id for row in records.orderBy("line_no").collect()] == expected


def test_reports_each_invalid_number_with_truncated_value(spark):
    fields = (*FIELDS, Field("size", "size", "double"))
    line = '{"year": "some time in the nineties", "size": true}'
    assert collect_multiset(
        get_validation_errors(
            parse_json(make_lines_df(spark, "a.json", [line]), fields)
        )
    ) == Counter(
        [
            ("a.json", 1, "year", "int", "some time in the", "bad_number", line),
            ("a.json", 1, "size", "double", "true", "bad_number", line),
        ]
    )


@pytest.mark.parametrize("any_case", [False, True])
def test_parse_json_preserves_raw_numeric_literals(spark, any_case):
    fields = (*FIELDS, Field("id", "id", "bigint"), Field("size", "size", "double"))
    lines = [
        '{"songId": 1.50, "id" : 9007199254740993.0}',
        '{"id": 12345678.5}',
        '{"size":1e999}',
        '{"id": 01.5}',
    ]
    parsed = parse_json(
        make_lines_df(spark, "a.json", [*lines, json.dumps({"songId": lines[0]})]),
        fields,
        any_case,
    )
    assert collect_multiset(filter_valid_records(parsed), "song_id", "id") == Counter(
        [("1.50", 2**53 + 1), (lines[0], None)]
    )
    assert collect_multiset(get_validation_errors(parsed), "raw_value") == Counter(
        [("12345678.5",), ("1e999",), (None,)]
    )


@pytest.mark.parametrize("any_case", [False, True])
def test_string_field_preserves_raw_json_value(spark, any_case):
    values = [
        '{"year":1.50,"x":1}',
        "[1.50, 2]",
        "-0",
        "1E2",
        '[{"a": "],\\"}\\u00e9😀"},\t[ ]]',
    ]
    values.append(json.dumps([1] * 10_000))
    lines = [f'{{"other": [{{}}], "songId" : {value} , "year": 7}}' for value in values]
    lines += ['{"songId": [1], "songId": "last"}', '{"year":{"year":1.5}}']
    parsed = parse_json(make_lines_df(spark, "a.json", lines), FIELDS, any_case)
    assert collect_multiset(filter_valid_records(parsed), "song_id", "year") == Counter(
        [*((value, 7) for value in values), ("last", None)]
    )
    assert collect_rows(get_validation_errors(parsed), "raw_value") == [
        ('{"year":1.5}',)
    ]


def test_inferred_schema_includes_all_top_level_and_nested_keys(spark):
    lines = [
        '{"year": 1, "YEAR": "x", "player": {"volume": 1, "Volume": true}, "line_no": 1.5, "a.b": {}, "m": 1}'
    ]
    lines += [
        '{"player": {"queue": [{"id": 1}, {"id": 2.5}]}, "none": [], "m": "n/a"}',
        "[{}]",
        "{} {}",
    ]
    lines_df = make_lines_df(spark, "a.json", lines)
    schema = InferredSchema(lines_df)
    records = filter_valid_records(schema.parse(lines_df))
    assert dict(records.drop("file_path", "line_no").dtypes) == {
        "line_no_2": "double",
        "m": "string",
        "none": "array<string>",
        "player": "struct<queue:array<struct<id:double>>,volume:bigint,Volume_2:boolean>",
        "year": "bigint",
        "YEAR_2": "string",
        "a_b": "string",
    }
    columns = (
        schema.column("YEAR"),
        schema.column("player", "Volume"),
        schema.column("Year"),
        "m",
        "player.queue.id",
    )
    first, second = collect_rows(records.orderBy("line_no"), *columns)
    assert first == ("x", True, None, "1", None) and second == (
        None,
        None,
        None,
        "n/a",
        [1, 2.5],
    )
    assert collect_multiset(
        get_validation_errors(schema.parse(lines_df)), "line_no", "reason"
    ) == Counter([(3, "malformed"), (4, "malformed")])


def test_json_paths_map_to_columns_by_position(spark):
    lines_df = make_lines_df(
        spark, "a.json", ['{"track.id": "a", "album": {"years": [1999, 2001]}}']
    )
    parsed = parse_json_paths(lines_df, FIELDS, ["$['track.id']", "$.album.years[1]"])
    assert collect_rows(parsed, "song_id", "year") == [("a", 2001)]
    with pytest.raises(ValueError, match="cannot fill"):
        parse_json_paths(lines_df, FIELDS, ["$.a"])
    with pytest.raises(ValueError, match="not a JSON path"):
        parse_json_paths(lines_df, FIELDS, ["$.a", "year"])


def test_filtered_load_parses_each_line_once(spark, generated):
    parsed = parse_json(
        read_lines(spark, f"{generated}/song_json_lines.parquet"), FIELDS
    )
    assert (
        get_final_plan(
            filter_valid_records(parsed).filter("year > 0 AND song_id IS NULL")
        ).count("from_json")
        == 1
    )


def test_parse_csv_handles_quoting_and_reports_invalid_lines(spark):
    valid_cases = {'"a, ""b""",1': ('a, "b"', 1), ' a\\ ,"39.0"': (" a\\ ", 39)}
    valid_cases |= {'12" mix,': ('12" mix', None), '"", ': (None, None)}
    invalid_lines = ["a", "a,1,", '"a,1', '"a"b,1', 'a,"1', 'a,"1,234.0"']
    parsed = parse_csv(
        make_lines_df(spark, "a.CSV", ["header,1", "", *valid_cases, *invalid_lines]),
        FIELDS,
    )
    assert collect_multiset(filter_valid_records(parsed), "song_id", "year") == Counter(
        valid_cases.values()
    )
    assert collect_multiset(get_validation_errors(parsed), "raw_line") == Counter(
        (line,) for line in invalid_lines
    )


def test_long_fields_are_not_truncated(spark):
    text = 'a,"\\' * 50_000
    parsed_csv = parse_csv(
        make_lines_df(
            spark, "a.csv", ["header", '"' + text.replace('"', '""') + '",1']
        ),
        FIELDS,
    )
    json_lines_df = make_lines_df(
        spark, "a.json", [json.dumps({"songId": text, "year": 1})]
    )
    assert (
        collect_rows(parsed_csv, "song_id", "year")
        == collect_rows(parse_json(json_lines_df, FIELDS), "song_id", "year")
        == [(text, 1)]
    )
    assert infer_json_schema(json_lines_df).count() == 2


def test_schema_inference_uses_json_literal_syntax(spark):
    lines = [
        '{"n1": 10, "x": -2, "e": 1e2, "q": "1", "m": 1, "b": true, "s": {"a": "}"}, '
        '"l": [], "z": null, "d": "", "d": 0}',
        '{"n1" : 123456789012345678901234567890, "x": 0.50, "q": "{\\"a\\": 1}", '
        '"m": "1", "N1": "true", "b": null}',
        '{"n1": 007}',
        '{"n1": "bad \\escape"}',
    ]
    assert {
        row[0]: row[1:]
        for row in collect_rows(
            infer_json_schema(make_lines_df(spark, "a.json", lines))
        )
    } == {
        "n1": ("bigint", 2, 2),
        "N1": ("string", 1, 1),
        "x": ("double", 2, 2),
        "e": ("double", 1, 1),
        "q": ("string", 2, 2),
        "m": ("string", 2, 2),
        "b": ("boolean", 2, 1),
        "s": ("struct", 1, 1),
        "l": ("array", 1, 1),
        "z": ("string", 1, 0),
        "d": ("bigint", 1, 1),
    }


def test_manifest_lists_first_data_files_in_single_document(spark, tmp_path):
    root = write_files(
        tmp_path / "in",
        dict.fromkeys(["b.json", "a/z.json", "B.json", "a.txt", "c.json"], ["{}"]),
    )
    write_manifest(list_first_files(spark, root, 3), str(tmp_path / "manifest"))
    (manifest_path,) = (tmp_path / "manifest").glob("part-*.json")
    assert json.loads(manifest_path.read_text()) == {
        "entries": [{"url": "B.json"}, {"url": "a/z.json"}, {"url": "b.json"}]
    }
    assert collect_rows(read_manifest(spark, str(manifest_path))) == [
        (1, "B.json"),
        (2, "a/z.json"),
        (3, "b.json"),
    ]
