import itertools
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from playmart.functions import times
from playmart.functions.numbers import to_number
from playmart.functions.ordering import descending_sort_key, ascending_sort_key
from playmart.functions.patterns import matches_pattern
from playmart.functions.text import blank_to_null, trim_and_lower
from tests.helpers import (
    reference_pattern_match,
    make_df,
    to_epoch_millis,
    collect_rows,
)


def apply_column_function(spark, data_type, function, values):
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, {"value": data_type}, [(v,) for v in values]),
            function(col("value")),
        )
    ]


def test_only_ascii_whitespace_is_blank(spark):
    values = ["", "  ", "\t\r\n\f\v", " a ", " ", None]
    assert apply_column_function(spark, "string", blank_to_null, values) == [
        None,
        None,
        None,
        " a ",
        " ",
        None,
    ]


def test_trim_and_lower_only_affects_spaces_and_ascii_letters(spark):
    assert apply_column_function(
        spark, "string", trim_and_lower, ["  The ÉND ", "\tX"]
    ) == ["the Énd", "\tx"]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "39": 39,
                "39.0": 39,
                "+3.9E1": 39,
                "-7": -7,
                "007": 7,
                "0.0": 0,
                "-2147483648": -(2**31),
            },
        ),
        (
            "int",
            dict.fromkeys(
                [
                    "2.5",
                    "guest",
                    "1,234.0",
                    "2147483648",
                    "1e-30",
                    "1e9999",
                    " 39",
                    "39\n",
                    "٣",
                    ".",
                ]
            ),
        ),
        (
            "bigint",
            {
                "1.54110E+12": 1_541_100_000_000,
                "9007199254740993.0": 2**53 + 1,
                str(2**63 - 1): 2**63 - 1,
            },
        ),
        (
            "bigint",
            dict.fromkeys([str(2**63), "9007199254740993.5", "1e19", "1e-999999999"]),
        ),
        (
            "bigint",
            {
                "39." + "0" * 50: 39,
                "0e-10000": 0,
                "1" + "0" * 40 + "e-40": 1,
                "0.00039e+00005": 39,
            },
        ),
        (
            "bigint",
            dict.fromkeys(
                [
                    "39.00000000000000000001",
                    "0.9999999999999999999",
                    "1e10000",
                    "0e",
                    "0.0.",
                ]
            ),
        ),
        ("double", {"1e-10000": 0.0, "1e10000": None}),
        ("double", {"1.5": 1.5, ".5": 0.5, "5.": 5.0, "-1e3": -1000.0}),
        (
            "double",
            dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "0x10", "3:45", "", "1e"]),
        ),
    ],
)
def test_number_conversion(spark, kind, expected):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(
                    spark, "string", lambda text: to_number(text, kind), expected
                ),
            )
        )
        == expected
    )


def test_timestamps_are_utc_during_session_timezone_dst_gap(spark):
    epoch_millis = [to_epoch_millis("2018-03-11T02:30:00.123"), -1, 2**62]
    assert apply_column_function(
        spark, "bigint", times.from_epoch_millis, epoch_millis
    ) == [
        datetime(2018, 3, 11, 2, 30, 0, 123000),
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        None,
    ]
    epoch_micros = apply_column_function(
        spark,
        "bigint",
        lambda value: times.to_epoch_micros(times.from_epoch_millis(value)),
        epoch_millis[:2],
    )
    assert epoch_micros == [millis * 1000 for millis in epoch_millis[:2]]


def test_weeks_start_on_monday(spark):
    epoch_millis = [
        to_epoch_millis("2018-11-04T23:59:59.999"),
        to_epoch_millis("2018-11-05"),
    ]
    assert apply_column_function(spark, "bigint", times.week_start, epoch_millis) == [
        date(2018, 10, 29),
        date(2018, 11, 5),
    ]


@pytest.mark.parametrize(
    ("numbering", "sunday"), [("monday0", 6), ("sunday0", 0), ("sunday1", 1)]
)
def test_weekday_numberings(spark, numbering, sunday):
    days = [datetime(2018, 11, 4)]
    assert apply_column_function(
        spark,
        "timestamp_ntz",
        lambda timestamp: times.weekday_number(timestamp, numbering),
        days,
    ) == [sunday]


def test_rejects_unknown_weekday_numbering(spark):
    with pytest.raises(ValueError, match="numbering"):
        times.weekday_number(col("time"), "friday0")


def test_calendar_parts_uses_iso_week_and_calendar_year(spark):
    parts = times.calendar_parts(col("time"))
    year_end_df = make_df(spark, "time timestamp_ntz", [(datetime(2018, 12, 31),)])
    assert collect_rows(year_end_df, parts["week"], parts["year"]) == [(1, 2018)]


def test_matches_pattern_agrees_with_reference_on_all_short_patterns(spark):
    patterns = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("aE%_\\", repeat=length)
    ]
    pairs = [
        *itertools.product(patterns, patterns),
        ("x\n😀", "_%_"),
        ("😀", "__"),
        ("a\n", "a"),
        ("(.)", "(_)"),
    ]
    pairs_df = make_df(spark, "value string, pattern string", pairs)
    result_df = pairs_df.withColumn(
        "fit", matches_pattern(col("value"), col("pattern"))
    )
    assert [
        row
        for row in collect_rows(result_df)
        if row[2] != reference_pattern_match(*row[:2])
    ] == []


def test_many_wildcards_do_not_backtrack(spark):
    assert apply_column_function(
        spark,
        "string",
        lambda value: matches_pattern(value, lit("%a" * 40 + "%b")),
        ["a" * 2000],
    ) == [False]


def test_sort_keys_put_nulls_last_in_both_directions(spark):
    values_df = make_df(spark, "n bigint", [(None,), (-(2**63),), (5,), (2**63 - 1,)])
    assert collect_rows(values_df.orderBy(ascending_sort_key("n"))) == [
        (-(2**63),),
        (5,),
        (2**63 - 1,),
        (None,),
    ]
    assert collect_rows(values_df.orderBy(descending_sort_key("n"))) == [
        (2**63 - 1,),
        (5,),
        (-(2**63),),
        (None,),
    ]
