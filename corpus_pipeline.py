"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the
full output of the previous stage. All stages except the last return rows of ``docs`` with every input
column preserved. Every stage processes untruncated text, accepts nulls in any column, and returns an
empty result for empty input.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.mixing import mix_sources
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.packing import assemble_sequences, pack_chunks
from playmart.llm.quality import drop_low_quality
from playmart.llm.queries import (
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    checksummed_chunks,
    read_table,
    training_labels,
)
from playmart.llm.toxicity import drop_toxic, train_classifier
from playmart.session import build_session
from playmart.storage.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers within each language and source.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The classifier is trained on the dataset's labelled documents, including those dropped by earlier stages.
    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    labels = training_labels(spark, sf_dir)
    return drop_toxic(
        docs, labels, train_classifier(read_table(spark, sf_dir, "documents"), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates.

    Documents are near-duplicates if they share at least 80% of their five-word shingles.
    Texts with no words belong to no component and are kept, though exact duplicate rows are removed.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target weight of each source.

    Upsampled copies keep their ``doc_id``. Duplicate input rows count separately, and texts with no words are dropped.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, with their token ids and position in a packed sequence.

    Duplicate rows are included, and null text is treated as empty.
    """
    packed = pack_chunks(checksummed_chunks(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a dataset folder and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
