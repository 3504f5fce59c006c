"""Builders for lines of song, log and CSV files. All people and songs are synthetic test data."""

import csv
import io
import json

from playmart.schemas import EVENT_CSV_FIELDS
from tests.helpers import to_epoch_millis

CSV_HEADER = ",".join(field.key for field in EVENT_CSV_FIELDS)


def song_line(song_id="S1", title="Rain", **overrides):
    record = {
        "artist_id": "A1",
        "artist_name": "The Owls",
        "duration": 200.5,
        "year": 1999,
    }
    return json.dumps({**record, "song_id": song_id, "title": title, **overrides})


def event(at="2018-11-04T10:00", **overrides):
    """Build a log event, by default a Sunday play of the song from :func:`song_line`."""
    user = {
        "userId": "7",
        "firstName": "Ana",
        "lastName": "Berg",
        "gender": "F",
        "level": "free",
    }
    play = {"page": "NextSong", "artist": "The Owls", "song": "Rain", "length": 200.5}
    return {
        **user,
        **play,
        "sessionId": 3,
        "itemInSession": 0,
        "ts": to_epoch_millis(at),
        **overrides,
    }


def log_line(*at, **overrides):
    return json.dumps(event(*at, **overrides))


def csv_line(**overrides):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        event(**overrides).get(field.key) for field in EVENT_CSV_FIELDS
    )
    return buffer.getvalue()
