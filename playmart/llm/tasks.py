"""Apply NumPy or tokenizer functions to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.arrays import run_starts

# Small enough for a batch's working arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 19


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Mapping[str, Sequence]],
    fields_ddl: str,
) -> DataFrame:
    """Replace ``text`` with the columns in ``fields_ddl``, for each of which ``batch_fn`` returns one value per text."""
    added_schema = StructType.fromDDL(fields_ddl)
    output_schema = StructType([*df.drop("text").schema, *added_schema])
    arrow_fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            new_columns = batch_fn(batch["text"])
            result = batch
            for field in arrow_fields:
                result = result.append_column(
                    field, pa.array(new_columns[field.name], field.type)
                )
            yield result.drop_columns("text")

    return df.mapInArrow(process_batches, output_schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``TEXT_BATCH_BYTES`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(run_starts(cumulative_bytes // TEXT_BATCH_BYTES))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
