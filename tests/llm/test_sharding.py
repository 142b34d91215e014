"""Test jump consistent hashing against the published algorithm, and slot numbering per shard."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from adtally.llm import plans, sharding
from adtally.session import overridden
from tests.llm import brute_force
from tests.llm.builders import read_stored_rows, table
from tests.support import collect_sorted

MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    shard_cols = [sharding.jump_hash(col("key"), count) for count in shard_counts]
    for key, *actual in (
        table(spark, "key long", zip(keys)).select("key", *shard_cols).collect()
    ):
        assert actual == [
            brute_force.jump_hash(key % 2**64, count) for count in shard_counts
        ]


def test_adding_shard_stays_balanced_and_only_moves_keys_to_new_shard(spark):
    assignments = spark.range(41_000).select(
        sharding.shard_for_key("id", 40), sharding.shard_for_key("id", 41)
    )
    assignments = assignments.collect()
    assert all(new_shard in (old_shard, 40) for old_shard, new_shard in assignments)
    shard_sizes = Counter(new_shard for _, new_shard in assignments)
    assert len(shard_sizes) == 41 and all(
        850 < size < 1150 for size in shard_sizes.values()
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(n, "a", "kept", 0) for n in range(200)] + [
        (7, "b", "kept", 0),
        (None,) * 4,
    ] * 60
    schema = "doc_id long, text string, _part string, slot int"
    with overridden(spark, MULTI_PARTITION_SETTINGS):
        results = [
            sharding.assign_shards(
                table(spark, schema, rows, num_partitions), "doc_id", 3, ["text"]
            )
            for num_partitions in (1, 5)
        ]
    assert results[0].columns == ["doc_id", "text", "_part", "shard", "slot"]
    assert collect_sorted(results[0]) == collect_sorted(results[1]) and results[
        0
    ].count() == len(rows)
    _assert_contiguous_slots(results[0].collect())


def test_applying_moves_to_written_shards_matches_resharded_layout(spark, tmp_path):
    docs_df = table(
        spark, "doc_id long, text string", [(n, "a") for n in [*range(600), 7, None]]
    )
    output_dir = tmp_path / "shards"
    with overridden(spark, MULTI_PARTITION_SETTINGS):
        sharding.write_shards(docs_df, str(output_dir), "doc_id", 4)
    stored_df = spark.read.parquet(str(output_dir))
    assert collect_sorted(stored_df, "doc_id", "text") == collect_sorted(docs_df)
    _assert_contiguous_slots(stored_df.collect())
    for path in output_dir.glob("*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)

    shard_by_doc = dict(collect_sorted(stored_df, "doc_id", "shard"))
    moves = sharding.find_rows_to_move(stored_df, "doc_id", 4, 6).collect()
    assert 160 < len(moves) < 240 and all(
        shard_by_doc[row.doc_id] == row.old_shard for row in moves
    )
    shard_by_doc |= {row.doc_id: row.shard for row in moves}
    assert shard_by_doc == dict(
        docs_df.select("doc_id", sharding.shard_for_key("doc_id", 6)).collect()
    )
    with pytest.raises(ValueError, match="cannot grow"):
        sharding.find_rows_to_move(stored_df, "doc_id", 4, 3)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(spark.range(0), "id", 3).collect() == []
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_for_key("id", 0)


def test_assigns_every_sample_document_to_a_shard(spark, small_tables):
    assignments = plans.document_shards(spark, small_tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in read_stored_rows(
            small_tables, "documents", "doc_id", "text"
        )
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        for row in assignments
    )
    _assert_contiguous_slots(assignments)
