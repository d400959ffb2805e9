import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanewise.llm import queries
from lanewise.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import rows_of


def _make_doc_ids(spark, count: int):
    return spark.range(count).toDF("doc_id")


def _assert_balanced_and_contiguous(sharded_df, n_rows: int, n_shards: int) -> None:
    assignments = rows_of(sharded_df, "shard", "slot")
    assert assignments == sorted((n % n_shards, n // n_shards) for n in range(n_rows))


def test_shard_assignment_matches_sequential_insertion(spark):
    ring = build_hash_ring(5, 3)
    capacity = dict.fromkeys(range(5), 100)
    hashed_df = _make_doc_ids(spark, 500).selectExpr(
        "doc_id", "shiftrightunsigned(xxhash64(doc_id), 1)", "xxhash64(0, doc_id)"
    )
    arcs = [
        (bisect_left(ring, (pos,)) % len(ring), sort_hash, i)
        for i, pos, sort_hash in hashed_df.collect()
    ]
    arcs.sort(key=lambda key: (ring[key[0]][2], ring[key[0]][1], key[1]))
    expected = {}
    for max_probes in (1, len(ring)):
        for arc, _, doc_id in arcs:
            candidates = (
                ring[(arc + step) % len(ring)][1] for step in range(max_probes)
            )
            if doc_id not in expected and (
                available_shards := [s for s in candidates if capacity[s]]
            ):
                expected[doc_id] = available_shards[0]
                capacity[available_shards[0]] -= 1
    sharded_df = assign_shards(
        _make_doc_ids(spark, 500).repartition(3), 5, virtual_nodes=3
    )
    assert dict(rows_of(sharded_df, "doc_id", "shard")) == expected


@pytest.mark.parametrize("slack", [0, 0.25])
def test_adding_shards_or_rows_reassigns_few_rows(spark, slack):
    baseline, more_shards, more_rows = (
        dict(
            rows_of(
                assign_shards(_make_doc_ids(spark, n), n_shards, slack=slack),
                "doc_id",
                "shard",
            )
        )
        for n, n_shards in [(20_000, 20), (20_000, 21), (21_000, 20)]
    )
    assert max(Counter(baseline.values()).values()) <= 1000 * (1 + slack)
    assert sum(baseline[i] != more_shards[i] for i in baseline) < 2 * 20_000 / 21
    assert sum(baseline[i] != more_rows[i] for i in baseline) < 500
    if slack:
        assert {more_shards[i] for i in baseline if baseline[i] != more_shards[i]} == {
            20
        }


def test_balances_shards_with_skewed_keys_nulls_and_duplicate_rows(spark):
    skewed_df = spark.range(1003).selectExpr(
        "nullif(id div 2, 7) doc_id", "nullif(id % 3, 0) host"
    )
    sharded_df = assign_shards(with_conflicting_columns(skewed_df), 10, key_col="host")
    _assert_balanced_and_contiguous(sharded_df, 1003, 10)
    assert_preserves_conflicting_columns(sharded_df, ["shard", "slot"])


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(_make_doc_ids(spark, 50), 3), f"{tmp_path}/out")
    shard_df = spark.read.parquet(f"{tmp_path}/out/shard=1")
    rows_in_file_order = shard_df.orderBy(
        "_metadata.file_name", F.col("_metadata.row_index")
    ).collect()
    assert [row.slot for row in rows_in_file_order] == list(range(17))


def test_document_shards_reports_size_and_checksum(spark, odd_corpus):
    sharded_df = queries.document_shards(spark, odd_corpus)
    _assert_balanced_and_contiguous(sharded_df, 64, 40)
    texts = rows_of(
        queries.load(spark, odd_corpus, "documents").fillna(""), "doc_id", "text"
    )
    assert rows_of(sharded_df, "doc_id", "size", "text_crc32") == [
        (i, len(text.encode()) + 16, zlib.crc32(text.encode())) for i, text in texts
    ]
