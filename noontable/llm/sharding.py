"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

The algorithm is sequential, so Spark first reduces the groups to a bounded number of items: each heavy
group is its own item, and light groups are hashed into bundles. Bundle sizes deliberately range from near
zero to twice the mean, because differencing needs small items to even out the remaining imbalance.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.llm.ranking import rank_within_key
from noontable.sources.scratch import materialize, materialize_measured

BUNDLES = 16_384
MIN_BUNDLES_PER_SHARD = 16


class _Partition(NamedTuple):
    """A partial solution: the sums of its non-empty subsets in descending order, and a representative item of each."""

    negated_spread: int
    first_item: int
    sums: np.ndarray
    leaders: np.ndarray


def partition_by_largest_differencing(
    sizes: Sequence[int], num_shards: int
) -> np.ndarray:
    """Return the shard index of each item. Shard 0 has the largest total size.

    Each item starts in its own partition. The two partitions with the largest spread are merged, pairing the
    largest subset of one with the smallest of the other, until one remains. Ties are broken by item order.
    """
    parents = np.arange(len(sizes))
    heap = [
        _Partition(-size, item, np.array([size], np.int64), np.array([item]))
        for item, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)
        right = heapq.heappop(heap)
        # Subsets paired with an empty subset are unchanged. The smallest `num_merged` of each side are merged.
        num_merged = max(len(left.sums) + len(right.sums) - num_shards, 0)
        left_split = len(left.sums) - num_merged
        right_split = len(right.sums) - num_merged
        parents[right.leaders[right_split:][::-1]] = left.leaders[left_split:]
        sums = np.concatenate(
            [
                left.sums[:left_split],
                left.sums[left_split:] + right.sums[right_split:][::-1],
                right.sums[:right_split],
            ]
        )
        leaders = np.concatenate([left.leaders, right.leaders[:right_split]])
        order = np.argsort(-sums, kind="stable")
        spread = int(sums.max() - (sums.min() if len(sums) == num_shards else 0))
        heapq.heappush(
            heap, _Partition(-spread, left.first_item, sums[order], leaders[order])
        )

    while not np.array_equal(parents, parents[parents]):
        parents = parents[parents]
    shard_by_leader = np.zeros(len(sizes), np.int32)
    for partition in heap:
        shard_by_leader[partition.leaders] = np.arange(len(partition.leaders))
    return shard_by_leader[parents]


def assign_shards(
    rows: DataFrame,
    group_key: Column,
    size: Column,
    num_shards: int,
    *columns: Column | str,
) -> DataFrame:
    """Return each row's `columns` (all by default), its `shard`, and a consecutive 0-based `slot` within the shard.

    Rows with the same `group_key`, including null, share a shard, so a group larger than the target shard size gets
    a dedicated shard and the rest are balanced. A null or negative `size` counts as 0. Duplicate rows each get a slot,
    some shards stay empty if there are too few groups, and input columns named `shard` or `slot` are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_bundles = max(BUNDLES, MIN_BUNDLES_PER_SHARD * num_shards)
    sized_df, totals = materialize_measured(
        rows.select(
            F.xxhash64(group_key).alias("group"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            F.struct(*columns or ["*"]).alias("content"),
        ),
        count=F.count("*"),
        size=F.coalesce(F.sum("size"), F.lit(0)),
    )
    # Safe to broadcast: fewer than `num_bundles` groups can each exceed 1 / `num_bundles` of the total size.
    heavy_groups_df = materialize(
        sized_df.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > totals["size"] // num_bundles)
        .select("group", F.lit(True).alias("is_heavy"))
    )
    bundle_id = F.floor(F.sqrt(F.pmod("group", F.lit(num_bundles**2))))
    bundled_df = sized_df.join(
        F.broadcast(heavy_groups_df), "group", "left"
    ).withColumn("item", F.when(F.col("is_heavy"), F.col("group")).otherwise(bundle_id))
    # Collects at most 2 * num_bundles rows to the driver.
    item_sizes = (
        bundled_df.groupBy("item")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("item")
    )
    shard_lookup = pa.table(
        {
            "item": item_sizes["item"],
            "shard": partition_by_largest_differencing(
                item_sizes["size"].to_pylist(), num_shards
            ),
        }
    )
    assigned_df = bundled_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(shard_lookup)), "item"
    ).select("shard", F.xxhash64(F.to_json("content")).alias("identity"), "content")
    output_cols = [
        name
        for name in sized_df.schema["content"].dataType.names
        if name.lower() not in ("shard", "slot")
    ]
    return rank_within_key(assigned_df, "shard", ["identity"], totals["count"]).select(
        *(F.col("row.content")[name].alias(name) for name in output_cols),
        "row.shard",
        F.col("rank").alias("slot"),
    )


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=N/chunk=M` and sorted by slot.

    Shards are split into chunks by slot range so that no single task has to write an entire shard.
    """
    chunked_df = assigned_df.withColumn("chunk", F.expr(f"slot DIV {rows_per_file}"))
    sorted_df = chunked_df.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    sorted_df.write.partitionBy("shard", "chunk").parquet(path)
