"""Readers and writers for path-based datasets that are not registered in the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.operators.conform import validate_schema
from playmart.specs import Field, TableSpec
from playmart.storage.layout import repartition_for_layout

# Quotes are doubled rather than backslash-escaped, and leading and trailing whitespace is preserved.
_QUOTED_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    df: DataFrame, spec: TableSpec, path: str, compression: str = "gzip"
) -> None:
    """Overwrite a Parquet dataset using the spec's layout. Existing data is kept if schema validation fails."""
    validate_schema(df, spec)
    (
        repartition_for_layout(df.select(*spec.columns), spec.layout)
        .write.mode("overwrite")
        .options(compression=compression, partitionOverwriteMode="static")
        .partitionBy(*spec.layout.partition_by)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a dataset written by :func:`write_parquet`, with the columns in their declared order."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def write_quoted_csv(df: DataFrame, fields: Sequence[Field], path: str) -> None:
    """Overwrite a UTF-8 CSV dataset, writing a header and quoting every field, including nulls."""
    renamed_df = df.select(*(col(field.column).alias(field.key) for field in fields))
    renamed_df.write.mode("overwrite").options(
        quoteAll=True, **_QUOTED_CSV_OPTIONS
    ).csv(path)


def read_quoted_csv(
    spark: SparkSession, fields: Sequence[Field], path: str
) -> DataFrame:
    """Read a dataset written by :func:`write_quoted_csv`. Empty fields are read as null."""
    schema = ", ".join(f"`{field.key}` {field.type}" for field in fields)
    df = (
        spark.read.schema(schema)
        .options(mode="FAILFAST", lineSep="\n", **_QUOTED_CSV_OPTIONS)
        .csv(path)
    )
    return df.toDF(*(field.column for field in fields))
