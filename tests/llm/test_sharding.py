import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noontable.llm import queries, sharding
from noontable.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)
from tests.building import load_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS


def compute_shard_sizes(sizes: list[int], num_shards: int) -> list[int]:
    return np.bincount(
        partition_by_largest_differencing(sizes, num_shards), sizes, num_shards
    ).tolist()


def assert_slots_are_contiguous(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_beats_greedy_partitioning_on_textbook_examples():
    assert compute_shard_sizes([8, 7, 6, 5, 4], 2) == [16, 14]
    assert compute_shard_sizes([5, 5, 5, 4, 4, 3, 3, 1], 3) == [11, 10, 9]


@given(st.integers(0, 10**6), st.integers(0, 30), st.integers(1, 6))
@settings(deadline=None)
def test_differencing_matches_reference_implementation(seed, num_items, num_shards):
    sizes = Random(seed).sample(range(1, 10**12), num_items)
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes] or [
        [0] * num_shards
    ]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[0] - sums[-1])
        partitions.append(
            sorted(
                map(sum, zip(partitions.pop(), reversed(partitions.pop()))),
                reverse=True,
            )
        )
    assert compute_shard_sizes(sizes, num_shards) == partitions[0]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_slots_to_edge_case_rows_and_preserves_columns(make_docs, rows):
    docs = make_docs(rows)
    sharded = assign_shards(docs, F.col("text"), F.octet_length("text"), 40)
    assert_same_rows(sharded.drop("shard", "slot"), docs.drop("shard", "slot"))
    sharded = sharded.collect()
    assert_slots_are_contiguous(sharded)
    assert len({(row.text, row.shard) for row in sharded}) == len(
        {text for _, text in rows}
    )


def test_hot_key_gets_dedicated_shard_and_bucketed_groups_balance_other_shards(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "BUNDLES", 512)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 2) AS owner", "50 + id * 7 % 900 AS bytes"
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, F.col("owner"), F.col("bytes"), 8)
        for df in (skewed_df, skewed_df.repartition(5))
    )
    assert_same_rows(sharded_df, repartitioned_df)
    sharded_rows = sharded_df.collect()
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += row.bytes
    assert_slots_are_contiguous(sharded_rows)
    assert {row.owner for row in sharded_rows if row.shard == 0} == {-1}
    assert len({(row.owner, row.shard) for row in sharded_rows}) == len(
        {row.owner for row in sharded_rows}
    )
    assert shard_sizes[1] - shard_sizes[7] < max(row.bytes for row in sharded_rows)

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4_000)
    files = sorted((tmp_path / "shards" / "shard=0").rglob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(10_000))


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in load_rows(sample_dir, "documents")
    }
    sharded_rows = queries.balanced_shards(spark, sample_dir).collect()
    assert_same_rows(
        [row[:4] for row in sharded_rows],
        [
            (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
            for doc_id, text in texts.items()
        ],
    )
    assert_slots_are_contiguous(sharded_rows)
    group_counts = Counter(
        shard for _, shard in {(texts[row.doc_id], row.shard) for row in sharded_rows}
    )
    assert group_counts.total() == len(set(texts.values())) and sorted(
        group_counts
    ) == list(range(40))
    shard_sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard, count in group_counts.items()
        if count > 1
    ]
    assert max(shard_sizes) - min(shard_sizes) < 0.002 * min(shard_sizes)
