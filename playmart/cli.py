"""Command-line interface with one subcommand per job, for ``python -m playmart`` or ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import Parameter, signature

from pyspark.sql import DataFrame

from playmart.errors import DataQualityError
from playmart.plans import lookup_tables, maintenance, staging
from playmart.plans.backfill import run_backfill
from playmart.plans.facts_job import run_facts_job
from playmart.plans.key_repair import enforce_keys
from playmart.plans.lake_load import run_lake_load
from playmart.plans.run_log import get_latest_run
from playmart.plans.scheduled_load import run_scheduled_load
from playmart.plans.upsert_load import merge_catalogue, run_upsert_load
from playmart.plans.warehouse_load import run_warehouse_load
from playmart.quality.dashboard import build_dashboard
from playmart.quality.star_checks import check_star
from playmart.session import build_session
from playmart.sources.lines import pack_archive
from playmart.star.wide import read_wide_plays
from playmart.storage.compaction import compact_and_analyze
from playmart.storage.database import Database
from playmart.streaming.star_load import run_incremental_load

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG = {"action": "store_true"}
_NUMBER = {"type": int}

# Each option is passed to the job as a keyword argument of the same name.
_OPTIONS = {
    "song_root": {"help": "folder or line archive of the song files"},
    "log_root": {"help": "folder or line archive of the log files"},
    "csv_root": {"help": "folder or line archive of the CSV files"},
    "input_root": {"help": "folder or line archive that holds song_data and log_data"},
    "output_root": {"help": "folder whose five tables are overwritten"},
    "root": {"help": "folder of text files"},
    "archive": {"help": "line archive to create; its name ends in .parquet"},
    "extract_path": {"help": "folder to overwrite with the CSV extract"},
    "execution_date": _DATE,
    "start_date": _DATE,
    "prefix": {
        "help": "path below the root of the files to load, or of the years to backfill"
    },
    "song_prefix": {"help": "folder below the song root; song_data by default"},
    "log_prefix": {"help": "folder below the log root; log_data by default"},
    "mode": {"choices": ["append", "replace"]},
    "songs_by_artist": _FLAG,
    "group_column": {},
    "fact_column": {},
    "destination": {},
    "checkpoint": {"help": "shared folder for the stream's progress"},
    "files_per_batch": {"type": int},
    "interval": {
        "help": 'keep running, and look for files this often, such as "5 minutes"'
    },
    "include_staging": _FLAG,
    "strict": {**_FLAG, "help": "fail if a check finds a fault"},
    "table": {},
    "clone": {},
    "glob": {"help": "files below the root, such as log_data/*/*/*.json"},
    "columns": {"nargs": "+"},
    "session_id": _NUMBER,
    "item_in_session": _NUMBER,
    "user_id": _NUMBER,
    "title": {},
}

COMMANDS: dict[str, tuple[Callable, str]] = {
    "upsert-load": (run_upsert_load, "song_root log_root"),
    "warehouse-load": (run_warehouse_load, "song_root log_root"),
    "lake-load": (run_lake_load, "input_root output_root songs_by_artist"),
    "scheduled-load": (
        run_scheduled_load,
        "song_root log_root execution_date start_date mode song_prefix log_prefix",
    ),
    "merge-catalogue": (merge_catalogue, "song_root"),
    "incremental-load": (
        run_incremental_load,
        "log_root checkpoint files_per_batch interval",
    ),
    "backfill": (run_backfill, "log_root execution_date start_date prefix"),
    "lookup-load": (lookup_tables.run_lookup_load, "csv_root extract_path"),
    "facts": (run_facts_job, "csv_root group_column fact_column destination"),
    "stage": (staging.append_prefix, "root prefix table"),
    "stage-inferred": (staging.stage_inferred, "root glob table"),
    "archive": (pack_archive, "root archive"),
    "song-at": (lookup_tables.get_song_at_position, "session_id item_in_session"),
    "playlist": (lookup_tables.get_session_playlist, "user_id session_id"),
    "listeners": (lookup_tables.get_song_listeners, "title"),
    "plays": (read_wide_plays, ""),
    "check-deliveries": (staging.validate_source_files, "song_root log_root"),
    "check": (check_star, "strict"),
    "dashboard": (build_dashboard, ""),
    "run-log": (get_latest_run, ""),
    "remove-duplicates": (maintenance.remove_duplicates, ""),
    "repair-plays": (maintenance.deduplicate_plays, ""),
    "enforce-keys": (enforce_keys, ""),
    "clone": (Database.clone_empty, "table clone"),
    "cluster": (maintenance.cluster_star, ""),
    "compact": (compact_and_analyze, "table columns"),
    "reset": (maintenance.reset_tables, "include_staging"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report, if any. Exit with a non-zero status if a data quality check fails."""
    args = _parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)

    job, options = COMMANDS[args.command]
    job_kwargs = {
        option: value
        for option in options.split()
        if (value := getattr(args, option)) is not None
    }
    spark = build_session()
    target = (
        Database(spark, args.database, args.location, args.buckets)
        if "database" in args
        else spark
    )
    try:
        report = job(target, **job_kwargs)
    except DataQualityError as error:
        raise SystemExit(f"playmart: {error}") from error
    if isinstance(report, DataFrame):
        report.show(args.show, truncate=False)


def _parse(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(
        prog="playmart", description="Load, check and query listening-event data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        description = job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if job not in (run_lake_load, pack_archive):
            subparser.add_argument("--database", required=True)
            subparser.add_argument(
                "--location",
                help="folder of the database, if the catalog does not know it yet",
            )
            subparser.add_argument(
                "--buckets",
                type=int,
                help="bucket count of the bucketed tables that the job creates",
            )
        for option in options.split():
            is_required = signature(job).parameters[option].default is Parameter.empty
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                required=is_required,
                **_OPTIONS[option],
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows of the report to print",
        )
    return parser.parse_args(argv)
