"""Facts job: load CSV files, check that the result is not empty, and aggregate a measure by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from playmart.plans.staging import stage_csv
from playmart.quality.checks import require_rows
from playmart.schemas import TRIP_FIELDS
from playmart.specs import Field, TableSpec
from playmart.storage.database import Database


def calculate_facts(df: DataFrame, group_column: str, fact_column: str) -> DataFrame:
    """Return the maximum, minimum and average of ``fact_column`` per group, including the null group."""
    return df.groupBy(group_column).agg(
        F.max(fact_column).alias(f"max_{fact_column}"),
        F.min(fact_column).alias(f"min_{fact_column}"),
        avg(fact_column).alias(f"average_{fact_column}"),
    )


def run_facts_job(
    db: Database,
    csv_root: str,
    group_column: str = "bikeid",
    fact_column: str = "tripduration",
    destination: str = "trip_facts",
    origin: str = "trips",
    fields: Sequence[Field] = TRIP_FIELDS,
) -> None:
    """Overwrite ``origin`` with the CSV data (bike trips by default) and ``destination`` with its aggregates.

    Empty input raises :class:`~playmart.errors.DataQualityError` and leaves ``destination`` unchanged.
    """
    stage_csv(db, csv_root, origin, fields)
    require_rows(db, origin)
    facts_df = calculate_facts(db.table(origin), group_column, fact_column)
    db.replace(TableSpec(destination, dict(facts_df.dtypes)), facts_df)
