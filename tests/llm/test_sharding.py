from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from playmart.llm.queries import shuffled_shards
from playmart.llm.sharding import (
    Permutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    collect_multiset,
    collect_rows,
    override_conf,
)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    ids, positions, restored_ids = zip(
        *collect_rows(
            permuted_df.withColumn("back", permutation.backward(col("position")))
        )
    )
    assert sorted(positions) == list(range(size)) and restored_ids == ids


def test_large_permutation_is_uncorrelated_with_input_and_across_seeds(spark):
    size = 10**12
    permuted_df = spark.range(5000).select(
        "id", *(Permutation(size, seed).forward(col("id")) for seed in (0, 1))
    )
    columns = np.array(collect_rows(permuted_df)).T
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.05
    assert columns.max() < size and abs(columns[1].mean() / size - 0.5) < 0.02


def test_shard_assignment_is_unique_invertible_and_independent_of_partitioning(
    spark, odd_docs
):
    sharded_df = assign_shards(odd_docs, 4)
    expected_df = odd_docs.drop("shard", "slot")
    assert collect_multiset(
        sharded_df.drop("row_number", "shard", "slot")
    ) == collect_multiset(expected_df)
    assert sorted(
        slot * 4 + shard for shard, slot in collect_rows(sharded_df, "shard", "slot")
    ) == list(range(expected_df.count()))
    computed_row_number = row_number_at(
        col("shard"), col("slot"), expected_df.count(), 4
    )
    assert sharded_df.filter(computed_row_number != col("row_number")).isEmpty()
    with override_conf(spark, LARGE_DATA_CONF):
        assert collect_multiset(
            assign_shards(odd_docs.repartition(7), 4)
        ) == collect_multiset(sharded_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with override_conf(spark, LARGE_DATA_CONF):
        write_shards(
            assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "shards")
        )
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(no_docs, 0)


def test_query_distributes_rows_evenly_across_shards(spark, generated):
    result_df = shuffled_shards(spark, generated)
    sizes_sql = "SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents"
    assert_matches_sql(result_df.select("doc_id", "size"), generated, sizes_sql)
    rows_per_shard = Counter(collect_rows(result_df, "shard")).values()
    assert len(rows_per_shard) == 24 and max(rows_per_shard) - min(rows_per_shard) <= 1
