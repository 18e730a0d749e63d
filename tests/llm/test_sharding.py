from bisect import bisect_left
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meteoseries.llm import queries
from meteoseries.llm.scratch import settings
from meteoseries.llm.sharding import ConsistentHashRing, assign_shards, write_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, read_sample_rows, with_edge_case_rows


def assert_shards_balanced_and_contiguous(rows, shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_ring_shards_query_assigns_all_documents_to_balanced_shards(spark, sample):
    rows = queries.ring_shards(spark, sample).collect()
    assert_shards_balanced_and_contiguous(rows, 24)
    texts = {row["doc_id"]: row["text"].encode() for row in read_sample_rows(sample)}
    assert_rows_equal(
        [row[:4] for row in rows],
        [
            (doc_id, len(text) + 8, crc32(text), "rows")
            for doc_id, text in texts.items()
        ],
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    keys_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("place")
    )
    rows = assign_shards(keys_df, 7, virtual_nodes=3, slack=0.1).collect()
    ring = ConsistentHashRing(7, 3)
    loads = Counter(row.shard for row in rows)
    capacity = ceil(1.1 * 3000 / 7)
    overflow_count = 0
    for row in rows:
        probe_order = (ring.owners * 2)[bisect_left(ring.places, row.place) :]
        skipped_shards = probe_order[: probe_order.index(row.shard)]
        assert all(loads[shard] == capacity for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count and max(loads.values()) == capacity


def test_adding_a_shard_reassigns_few_rows(spark):
    keys_df = spark.range(50_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, n_shards).select("doc_id", "shard").collect())
        for n_shards in (24, 25)
    )
    assert (
        1 / 25
        <= sum(before[doc_id] != after[doc_id] for doc_id in before) / len(before)
        < 2 / 25
    )


def test_sharding_is_balanced_and_deterministic_with_skewed_keys_and_duplicates(spark):
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS doc_id", "IF(id % 3 = 1, id, 0) AS other"
    )
    baseline = assign_shards(df, 10).collect()
    assert_shards_balanced_and_contiguous(baseline, 10)
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, multi_partition_conf):
        assert_rows_equal(assign_shards(df.repartition(5), 10), baseline)


def test_edge_case_rows_are_preserved_and_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, with_edge_case_rows([(1, "a"), (2, "b")]))
    sharded_df = assign_shards(docs.withColumn("shard", F.lit("old")), 3)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 3)
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()][
        :4
    ] == [0, 1, 2, 3]


def test_empty_input_and_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    for kwargs in {"shards": 0}, {"shards": 10**6}, {"shards": 2, "slack": -1}:
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), **kwargs)
