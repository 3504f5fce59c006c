"""Backfill one day of event logs into staging."""

from datetime import date

from pyspark.sql.functions import lit, regexp_extract, substr

from playmart.operators.conform import blanks_to_null
from playmart.plans.staging import filter_valid_and_store_errors, build_log_glob
from playmart.schemas import EVENT_FIELDS, STAGING_EVENTS
from playmart.sources.json_records import parse_json
from playmart.sources.lines import read_json_lines
from playmart.storage.database import Database
from playmart.storage.scratch import scratch_scope

DAILY_EVENTS = (
    STAGING_EVENTS.named("daily_events")
    .with_columns(log_date="date")
    .laid_out(partition_by=("log_date",))
)

_DAILY_FILE_PATTERN = r"\A(\d{4})/(\d\d)/(\1-\2-\d\d)[^/]*\z"


@scratch_scope()
def run_backfill(
    db: Database,
    log_root: str,
    execution_date: date,
    start_date: date,
    prefix: str = "",
) -> None:
    """Stage one day's log files if ``execution_date`` is before ``start_date``; otherwise run a full load.

    Daily files match ``<prefix>/YYYY/MM/YYYY-MM-DD*.json``. The partition date comes from the file name,
    not the event time, so late-arriving events stay under their arrival date. ``daily_events`` is
    partitioned by day, and rerunning a day overwrites only that partition. Files outside this pattern,
    such as resent files in subdirectories, are staged only by a full load, with a null ``log_date``.
    """
    lines_df = read_json_lines(
        db.spark, log_root, build_log_glob(prefix, execution_date, start_date)
    )
    valid_df = filter_valid_and_store_errors(
        db, "events", parse_json(lines_df, EVENT_FIELDS)
    )
    events_df = blanks_to_null(valid_df)
    if execution_date < start_date:
        db.replace_partition(DAILY_EVENTS, execution_date.isoformat(), events_df)
    else:
        prefix_dir = f"{prefix.strip('/')}/".lstrip("/")
        log_date = regexp_extract(
            substr("file_path", lit(len(prefix_dir) + 1)), _DAILY_FILE_PATTERN, 3
        )
        db.replace(
            DAILY_EVENTS, events_df.withColumn("log_date", log_date.try_cast("date"))
        )
