"""Run log that records the duration of each load step."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import report_frame
from playmart.specs import TableSpec
from playmart.storage.database import Database

logger = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "run_log",
    {
        "run_started": "timestamp_ntz",
        "step_no": "int",
        "step": "string",
        "runtime": "double",
    },
)


class RunLog:
    """Records step durations for one run. ``steps`` lists all possible step names, in order."""

    def __init__(self, db: Database, steps: Sequence[str]):
        self._db = db
        self._steps = steps
        self._started = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}"

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Append the block's wall-clock duration in seconds to ``run_log`` as soon as it succeeds."""
        step_no = self._steps.index(name) + 1
        start_time = time.monotonic()
        yield
        elapsed_seconds = time.monotonic() - start_time
        logger.info("%s took %.1f s", name, elapsed_seconds)
        row = (self._started, step_no, name, elapsed_seconds)
        self._db.append(RUN_LOG, report_frame(self._db.spark, RUN_LOG.columns, [row]))


def get_latest_run(db: Database) -> DataFrame:
    """Return the steps of the latest run, in order, with their durations in seconds."""
    log_df = db.table(RUN_LOG.name)
    latest_run_df = log_df.agg(F.max("run_started").alias("run_started"))
    return (
        log_df.join(latest_run_df, "run_started", "semi")
        .drop("run_started")
        .orderBy("step_no")
    )
