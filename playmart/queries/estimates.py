"""Approximate and machine learning queries, which have no exact SQL equivalent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import estimates
from playmart.learning import churn, matcher, recommend, segments
from playmart.queries.dataset import Dataset
from playmart.schemas import TRIP_FIELDS
from playmart.sources.csv_records import parse_csv
from playmart.sources.lines import read_lines
from playmart.sources.records import filter_valid_records
from playmart.storage.database import Database


def approx_listener_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners over rolling 1-, 7- and 28-day windows from stored daily sketches."""
    db = Database.scratch(spark)
    db.replace(
        estimates.DAILY_LISTENERS,
        estimates.daily_listener_sketches(Dataset(spark, data_dir).events),
    )
    return estimates.rolling_reach(db.table(estimates.DAILY_LISTENERS.name))


def approx_frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.2% of all plays, with an error tolerance of 0.1%."""
    return estimates.frequent_songs(
        Dataset(spark, data_dir).events, share=0.002, error=0.001
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles for each rider type."""
    trips = parse_csv(
        read_lines(spark, Dataset(spark, data_dir).trip_files), TRIP_FIELDS
    )
    return estimates.trip_percentiles(filter_valid_records(trips))


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2019, 1, 1)
) -> DataFrame:
    """Recommend ten unplayed songs per user, training on plays before ``cutoff_date``."""
    return recommend.recommend_songs(Dataset(spark, data_dir).events, cutoff_date)


def predict_churn(
    spark: SparkSession, data_dir: str, month: date = date(2018, 12, 1)
) -> DataFrame:
    """Return the next-month churn probability and actual outcome for each user active in ``month``."""
    return churn.predict_churn(Dataset(spark, data_dir).events, month)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by time-of-day listening activity."""
    return segments.listener_segments(Dataset(spark, data_dir).events)


def learned_play_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely song for each played name and duration that has no exact catalog match."""
    data = Dataset(spark, data_dir)
    return matcher.link_plays(data.events, data.records)
