"""Access to a directory of Parquet tables: the event log, song catalog, raw inputs and prior star schema."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.conform import blanks_to_null
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR
from playmart.session import map_concurrently
from playmart.specs import TableSpec
from playmart.storage.database import Database
from playmart.storage.folders import join_path

APP_EVENTS = STAGING_EVENTS.named("app_events").with_columns(log_date="date")
SONG_RECORDS = STAGING_SONGS.named("song_records")
PRIOR_STAR = STAR.prefixed("prior_")
TYPED_TABLES = (APP_EVENTS, SONG_RECORDS, *PRIOR_STAR)


class Dataset:
    """Reader for a directory of tables, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self.song_files = self.path("song_json_lines")
        self.log_files = self.path("event_json_lines")
        self.event_csv_files = self.path("event_csv_lines")
        self.trip_files = self.path("trip_csv_lines")

    @property
    def events(self) -> DataFrame:
        """The typed event log."""
        return self.read(APP_EVENTS)

    @property
    def records(self) -> DataFrame:
        """The typed song catalog."""
        return self.read(SONG_RECORDS)

    @property
    def clean_events(self) -> DataFrame:
        """The event log with blank strings converted to null, as in staging."""
        return blanks_to_null(self.events)

    @property
    def clean_records(self) -> DataFrame:
        """The song catalog with blank strings converted to null, as in staging."""
        return blanks_to_null(self.records)

    def path(self, table: str) -> str:
        """Return the Parquet path for a table."""
        return join_path(self._folder, f"{table}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(spec.schema).parquet(self.path(spec.name))

    def read_all(self, *specs: TableSpec) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by table name."""
        return {spec.name: self.read(spec) for spec in specs}

    def prior(self, table: str) -> DataFrame:
        """Read a previously loaded star schema table, such as ``"songs"``."""
        return self.read(getattr(PRIOR_STAR, table))

    def working_copy(self, *specs: TableSpec) -> Database:
        """Copy the given tables from the prior star schema into a scratch database that a job can modify."""
        db = Database.scratch(self.spark)
        map_concurrently(
            self.spark, lambda spec: db.replace(spec, self.prior(spec.name)), specs
        )
        return db
