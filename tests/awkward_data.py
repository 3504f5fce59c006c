"""A small dataset sampled from a few edge-case values, so that nulls, ties, duplicates and wildcards occur together.

All names and malformed lines are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from playmart.queries.dataset import TYPED_TABLES
from playmart.schemas import EVENT_CSV_FIELDS, EVENT_FIELDS, SONG_FIELDS, TRIP_FIELDS
from playmart.sources.lines import LINES
from tests.helpers import arrow_table, to_epoch_millis

LINE_TABLES = (
    "event_json_lines",
    "song_json_lines",
    "event_csv_lines",
    "trip_csv_lines",
)

TITLES = [
    *(
        "Velmurao Skyline",
        "velmurao skyline ",
        "Velmurao Skylin",
        "Velmurao%",
        "Don't Wake Orvanuel",
        "Rain (Live)",
    ),
    *(
        "100%",
        "100 Proof",
        "100\\%",
        "a_c",
        "abc",
        "a😀c",
        "ab",
        "%",
        "AC\\DC",
        "ACDC",
        "end\\",
        "end",
    ),
    *(
        'Say "hi", twice',
        "Café",
        "Café",
        "CAFÉ",
        "～",
        "😀",
        "x" * 256,
        "x" * 257,
        "",
        " ",
        "\t",
        None,
    ),
]
NAMES = [
    "Sorelu Vantiquo",
    " sorelu vantiquo",
    "The Owls",
    "The %",
    "The O_ls",
    "Émile",
    "émile",
    "",
    " ",
    None,
]
PEOPLE = ["Ana", "Bo", "～", "😀", " Cy ", "", " ", None]
PLACES = ["Port Ombe, XX", "Ulm", "back\\slash", "", " \t", None]
LEVELS = ["free", "free", "paid", "paid", "Paid", "", None]
LENGTHS = [243.17342, 243.17342, 200.5, 201.5, None]
SONG_IDS = [*(f"S{index}" for index in range(40)), "", None]
ARTIST_IDS = [*(f"A{index}" for index in range(25)), "", None]
USER_IDS = [1, 1, 1, 2, 3, 4, 10, 10, -5, 2**40, None]
SESSION_IDS = [182, 182, 338, 7, 2**40, None]
POSITIONS = [0, 1, 2, 3, 4, 4, 9, -1, 2**31 - 1, None]
DAYS = [
    "1969-12-31",
    "2018-03-11",
    "2018-11-04",
    "2018-11-05",
    "2018-11-12",
    "2018-12-24",
    "2018-12-31",
    "2019-01-01",
]
OFFSETS = [0, 1, 1_800_001, 3_600_002, 9_000_000, 40_000_000, 50_000_000, 86_399_999]
TIMESTAMPS = [
    *(to_epoch_millis(day) + offset for day in DAYS for offset in OFFSETS),
    None,
    None,
    None,
]
BAD_NUMBERS = [
    "guest",
    "2.5e",
    "1,234.0",
    "NaN",
    "1e999",
    "a rather long explanation instead",
    "",
    " ",
]

LOG_FILES = [
    "log_data/2018/11/2018-11-05-a.json",
    "log_data/2018/11/2018-11-05.json",
    "log_data/2018/11/resent/2018-11-05-a.json",
    "log_data/2018/11/2018-11-05-a.json.bak",
    "log_data/2018/11/.2018-11-05.json",
    "log_data/2018/.tmp/2018-11-05.json",
    *(f"log_data/2018/12/2018-12-0{day}.json" for day in range(1, 10)),
]
SONG_FILES = [
    "song_data/A/B/C/one.json",
    "song_data/A/B/D/two.json",
    "song_data/new/x.json",
    "song_data/A/B/C/x.JSON",
]
CSV_FILES = [
    "2018-11-01.csv",
    "2018-11-02.CSV",
    "2018-11-10.csv",
    "2018-11-03.Csv",
    ".hidden.csv",
    "old.csv.txt",
]


def write_dataset(data_dir, **tables):
    """Write the given tables to a dataset directory as Parquet; unspecified tables are written empty."""
    schemas = {spec.name: spec.columns for spec in TYPED_TABLES} | dict.fromkeys(
        LINE_TABLES, LINES.columns
    )
    for name in schemas:
        pq.write_table(
            arrow_table(schemas[name], tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir, seed=7):
    generator = RowGenerator(seed)
    return write_dataset(
        data_dir,
        app_events=generator.rows(generator.event, 900),
        song_records=generator.rows(generator.record, 150),
        prior_songplays=[
            {**row, "songplay_id": 3 * n}
            for n, row in enumerate(generator.rows(generator.stored_play, 200))
        ],
        prior_users=generator.rows(generator.event, 7),
        prior_songs=generator.rows(generator.record, 40),
        prior_artists=generator.rows(generator.stored_artist, 25),
        prior_time=generator.rows(generator.stored_time, 60),
        event_json_lines=generator.lines(
            LOG_FILES, 50, lambda: generator.json_line(generator.event(), EVENT_FIELDS)
        ),
        song_json_lines=generator.lines(
            SONG_FILES, 50, lambda: generator.json_line(generator.record(), SONG_FIELDS)
        ),
        event_csv_lines=generator.lines(
            CSV_FILES,
            120,
            lambda: generator.csv_line(generator.event(), EVENT_CSV_FIELDS),
        ),
        trip_csv_lines=generator.lines(
            CSV_FILES, 40, lambda: generator.csv_line(generator.trip(), TRIP_FIELDS)
        ),
    )


class RowGenerator(random.Random):
    def rows(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + self.sample(rows, count // 5)

    def lines(self, paths, count, make_line):
        return [
            (path, n, line)
            for path in paths
            for n, line in enumerate(self.rows(make_line, count), start=1)
        ]

    def event(self):
        return {
            "artist": self.choice(NAMES),
            "auth": "Logged In",
            "first_name": self.choice(PEOPLE),
            "gender": self.choice(["F", "M", "F", "M", "", None]),
            "item_in_session": self.choice(POSITIONS),
            "last_name": self.choice(PEOPLE),
            "length": self.choice(LENGTHS),
            "level": self.choice(LEVELS),
            "location": self.choice(PLACES),
            "page": self.choice(["NextSong"] * 12 + ["Home", "nextsong", None]),
            "registration": self.choice([1.5e12, None]),
            "session_id": self.choice(SESSION_IDS),
            "song": self.choice(TITLES),
            "status": self.choice([200, 399, 400, None]),
            "ts": self.choice(TIMESTAMPS),
            "user_agent": self.choice(['"Browser/1"', "b", None]),
            "user_id": self.choice(USER_IDS),
            "log_date": date.fromisoformat(self.choice(DAYS)),
        }

    def record(self):
        return {
            "num_songs": 1,
            "artist_id": self.choice(ARTIST_IDS),
            "artist_latitude": self.choice([2.5, -2.5, 0.49, 2.5, -2.5, 1e18, None]),
            "artist_longitude": self.choice([-0.5, None]),
            "artist_location": self.choice(PLACES),
            "artist_name": self.choice(NAMES),
            "song_id": self.choice(SONG_IDS),
            "title": self.choice(TITLES),
            "duration": self.choice(LENGTHS),
            "year": self.choice([0, 1999, 2005, None]),
        }

    def trip(self):
        return {
            "trip_id": self.randrange(50),
            "bikeid": self.choice([1, 2, 3, None]),
            "tripduration": self.choice([-5.0, 60.0, 90.5, 1e9, None]),
            "usertype": self.choice(["member", "day, pass", " ", None]),
        }

    def stored_play(self):
        return {**self.event(), **self.record(), **self.stored_time()}

    def stored_artist(self):
        return {
            name.removeprefix("artist_"): value for name, value in self.record().items()
        } | {"artist_id": self.choice(ARTIST_IDS)}

    def stored_time(self):
        epoch_millis = self.choice(TIMESTAMPS)
        start_time = (
            None
            if epoch_millis is None
            else datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)
        )
        return {
            "start_time": start_time,
            "hour": self.choice([0, 2, None]),
            "weekday": self.randrange(7),
        }

    def json_line(self, row, fields):
        members = [
            (field.key, self._written(row.get(field.column), field)) for field in fields
        ]
        key, value = self.choice(members)
        extras = [
            (key.upper(), value),
            (key, None),
            ("auth", 7),
            ("extra", {"song": "x"}),
            ("flag", True),
            ("ids", []),
        ]
        members += self.sample(extras, self.choice([0, 0, 1, 2]))
        self.shuffle(members)
        ensure_ascii = self.random() < 0.5
        serialized = (
            f"{json.dumps(key)}: {json.dumps(value, ensure_ascii=ensure_ascii)}"
            for key, value in members[1:]
        )
        return self._damaged(
            "{" + ",".join(serialized) + "}",
            ["null", "[{}]", "{} {}", '{"ts": 1} and more', "{'ts': 1}"],
        )

    def csv_line(self, row, fields):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="",
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(self._written(row.get(field.column), field) for field in fields)
        return self._damaged(
            buffer.getvalue(), [buffer.getvalue() + ",", "," * (len(fields) - 1)]
        )

    def _written(self, value, field):
        if field.type == "string" or value is None or self.random() < 0.9:
            return value
        return self.choice(
            [
                str(value),
                str(float(value)),
                f"{value:.15E}",
                float(value),
                self.choice(BAD_NUMBERS),
            ]
        )

    def _damaged(self, line, malformed_lines):
        if self.random() < 0.9:
            return line
        return self.choice(
            [
                "",
                " \t",
                "upload failed",
                line[: self.randrange(len(line))],
                *malformed_lines,
            ]
        )
