"""Cluster near-duplicate documents using MinHash LSH candidates, an odd sketch prefilter and exact Jaccard checks.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first. LSH buckets
that resolve to the same minimum ID form a *neighbourhood*, which is compared in *tiles* of bounded size. Each tile
emits at most one edge per document. An oversized (`crowded`) neighbourhood takes two passes:

1. It is hash-partitioned into blocks twice, with different salts, and pairs are compared within each block. This
   connects a cluster of mutually similar documents of any size at linear cost.
2. To keep the result exact, prefix filtering finds the remaining edges between components. Shingles are ordered
   by the number of components that contain them. If the rarest shingle a document shares with another is its k-th
   most frequent, their overlap is at most k. This bounds the size of the largest set it could match, called its
   *reach* at that shingle. A document whose reach is at least its own size is a *hub* at that shingle, which always
   holds for the smaller endpoint of an edge. Documents are regrouped by the shingles that have a hub, and two blocks
   are compared only if together they include hubs and documents outside the largest component. As a result, pages
   built from one template have no hub, loose copies of one original have only the original as a hub, and two large
   clusters that share a template are never compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.llm import sketches
from noontable.llm.arrays import (
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    segment_sum,
    iter_sorted_groups,
)
from noontable.llm.documents import deduplicate_by_id, exclude_keys
from noontable.operators.graph import connected_components
from noontable.operators.skew import materialize_key_table, lookup_join, spread
from noontable.sources.scratch import materialize, materialize_measured

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
DOCUMENTS_PER_BLOCK = 500
# When sizing blocks, this many shingles count as one extra document, which bounds the amount of text per tile.
_SHINGLES_PER_DOCUMENT = 1_000


def _build_candidate_mask(tile: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Return a mask of row pairs whose sides sum to 0, components differ and sketches are within `max_distance`."""
    sides = tile["side"].to_numpy()
    components = tile["component"].to_numpy()
    is_close = (
        sketches.compute_hamming_distances(
            tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
        )
        <= max_distance
    )
    return is_close & (sides[:, None] == -sides) & (components[:, None] != components)


def _prefilter_tile(tile: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    return tile.filter(_build_candidate_mask(tile, max_distance).any(axis=1))


def _verify_tile_pairs(
    tile: pa.RecordBatch, max_distance: int, shingle_words: int, percent: int
) -> pa.RecordBatch:
    """Return edges with the same connectivity as the tile's similar pairs, skipping pairs already connected."""
    shingles, offsets = sketches.compute_shingle_sets(tile["text"], shingle_words)
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    sizes = np.diff(offsets)
    old_components = tile["component"].to_numpy()
    new_components = old_components.copy()
    in_row = np.zeros(len(shingles), bool)
    for row, is_candidate in enumerate(
        np.triu(_build_candidate_mask(tile, max_distance))
    ):
        candidates = np.flatnonzero(
            is_candidate & (new_components != new_components[row])
        )
        if not len(candidates):
            continue
        row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_row[row_shingle_ids] = True
        overlaps = segment_sum(
            in_row[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]],
            sizes_to_offsets(sizes[candidates]),
        )
        in_row[row_shingle_ids] = False
        matches = candidates[
            100 * overlaps >= percent * (sizes[row] + sizes[candidates] - overlaps)
        ]
        components_to_merge = new_components[np.append(matches, row)]
        new_components[np.isin(new_components, components_to_merge)] = (
            components_to_merge.min()
        )
    return pa.record_batch(
        {"component": old_components, "joins": new_components}
    ).filter(old_components != new_components)


def _map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` per tile, like `applyInArrow` but without a separate batch for each of millions of tiny tiles."""

    def apply_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(len, map(func, iter_sorted_groups(batches, "tile")))

    return (
        spread(df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(apply_to_tiles, schema)
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """The stages of a near-duplicate search over `texts`, which must have one row per ID."""

    texts: DataFrame
    shingle_words: int
    percent: int
    block_documents: int

    def signatures(self) -> DataFrame:
        params = (self.shingle_words, *sketches.choose_lsh_params(self.percent / 100))
        signature = map_texts(
            lambda texts: sketches.signatures(texts, *params),
            "text",
            sketches.SIGNATURE_TYPE,
        )
        return materialize(
            self.texts.select("doc_id", signature.alias("signature")).select(
                "doc_id", "signature.*"
            )
        )

    def _texts_of(self, df: DataFrame) -> DataFrame:
        return self.texts.join(
            materialize_key_table(df.select("doc_id").distinct()), "doc_id", "left_semi"
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / (self.block_documents * _SHINGLES_PER_DOCUMENT))

    def _described(self, members: DataFrame, signatures: DataFrame) -> DataFrame:
        # Cap each document's weight at half a block so that blocks never outnumber documents.
        weight = F.least(
            F.col("n_shingles") + _SHINGLES_PER_DOCUMENT,
            F.lit(self.block_documents * _SHINGLES_PER_DOCUMENT // 2),
        )
        return members.join(
            signatures.select("doc_id", "n_shingles", weight.alias("weight"), "sketch"),
            "doc_id",
        )

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return each neighbourhood's (`home`) members with `weight` and `sketch`. LSH buckets are never split."""
        doc_buckets = signatures.select("doc_id", F.explode("bands").alias("bucket"))
        bucket_stats = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("count")
        )
        pivots = (
            lookup_join(doc_buckets, bucket_stats.filter("count > 1"), "bucket")
            .select("pivot", "doc_id")
            .distinct()
        )
        pivots = materialize(pivots)
        # Near-duplicates share many overlapping buckets. Merge these by mapping each pivot to its own lowest pivot.
        pivot_mapping = (
            pivots.groupBy("doc_id")
            .agg(F.min("pivot").alias("home"))
            .withColumnRenamed("doc_id", "pivot")
        )
        members = (
            lookup_join(pivots, pivot_mapping, "pivot")
            .select("home", "doc_id")
            .distinct()
        )
        return materialize(self._described(members, signatures))

    def crowded(self, members: DataFrame) -> tuple[DataFrame, bool]:
        """Return the oversized neighbourhoods (`blocks` > 1) and whether any exist."""
        block_counts = members.groupBy("home").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        oversized, metrics = materialize_measured(
            block_counts.filter("blocks > 1"), count=F.count("*")
        )
        return oversized, metrics["count"] > 0

    def tiles_within_blocks(
        self, members: DataFrame, oversized: DataFrame
    ) -> DataFrame:
        return (
            members.join(oversized, "home", "left")
            .selectExpr(
                "*", "explode(if(blocks IS NULL, array(0), array(0, 1))) AS deal"
            )
            .selectExpr(
                "xxhash64(home, deal, pmod(xxhash64(doc_id, deal), coalesce(blocks, 1))) AS tile",
                "0 AS side",
                "doc_id",
                "doc_id AS component",
                "sketch",
            )
        )

    def rare_shingles(self, members: DataFrame) -> DataFrame:
        """Return each `shingle` that could be the rarest a member shares with another component, with its `reach`."""
        shingle_words = self.shingle_words
        percent = self.percent
        shingles = map_texts(
            lambda texts: sketches.compute_shingle_lists(texts, shingle_words),
            "text",
            "array<bigint>",
        )
        shingle_sets = self.texts.join(materialize_key_table(members), "doc_id").select(
            "doc_id", "component", shingles.alias("shingles")
        )
        doc_shingles = materialize(shingle_sets).selectExpr(
            "doc_id",
            "component",
            "bigint(size(shingles)) AS n_shingles",
            "explode(shingles) AS shingle",
        )
        shared_shingles = (
            doc_shingles.groupBy("shingle")
            .agg(F.count_distinct("component").alias("holders"))
            .filter("holders > 1")
        )
        max_match_size = (
            f"(fewest_shared + beyond) * {100 + percent} DIV {percent} - n_shingles"
        )
        return materialize(
            doc_shingles.join(materialize_key_table(shared_shingles), "shingle")
            .groupBy("doc_id", "component", "n_shingles")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(holders, shingle)), false).shingle AS commonest_first"
                )
            )
            .withColumn(
                "fewest_shared", F.expr(f"(n_shingles * {percent} + 99) DIV 100")
            )
            .selectExpr(
                "*",
                "posexplode(slice(commonest_first, fewest_shared, n_shingles)) AS (beyond, shingle)",
            )
            .selectExpr(
                "doc_id",
                "component",
                "n_shingles",
                "shingle",
                f"{max_match_size} AS reach",
            )
        )

    def regrouped(self, rare_shingles: DataFrame, signatures: DataFrame) -> DataFrame:
        """Regroup members, with `reach` and `is_hub`, so every cross-component edge falls within a neighbourhood."""
        shingle_mapping = (
            rare_shingles.withColumn("is_hub", F.expr("reach >= n_shingles"))
            .groupBy("shingle")
            .agg(
                F.expr("min(doc_id) FILTER (WHERE is_hub) AS hub"),
                F.expr("min(component) FILTER (WHERE is_hub) AS hub_component"),
                F.expr("min(n_shingles) FILTER (WHERE is_hub) AS nearest"),
                F.expr("min(component) != max(component) AS is_mixed"),
                F.expr(f"count(*) > {self.block_documents} AS is_crowded"),
            )
            .filter("is_mixed AND hub IS NOT NULL")
            # Map a large cluster's shingles to one neighbourhood to avoid replicating the cluster per shingle.
            .selectExpr(
                "shingle", "nearest", "if(is_crowded, hub_component, hub) AS home"
            )
        )
        members = (
            lookup_join(rare_shingles, shingle_mapping, "shingle")
            .filter("reach >= nearest")
            .groupBy("home", "doc_id", "component")
            .agg(F.max("reach").alias("reach"))
        )
        return materialize(
            self._described(members, signatures).withColumn(
                "is_hub", F.expr("reach >= n_shingles")
            )
        )

    def tiles_across_blocks(self, members: DataFrame) -> DataFrame:
        """Pair blocks of `regrouped` members into tiles that include hubs and members outside the largest component."""
        neighbourhood_stats = (
            members.groupBy("home", "component")
            .agg(
                F.sum("weight").alias("weight"),
                F.expr("min(n_shingles) FILTER (WHERE is_hub) AS smallest_hub"),
            )
            .groupBy("home")
            .agg(
                F.expr("max(struct(weight, component)).component AS largest"),
                F.min("smallest_hub").alias("nearest"),
            )
        )
        # Each block has a single `kind`, a bitmask: 1 = outside the largest component, 2 = hub.
        candidates = materialize(
            lookup_join(members, neighbourhood_stats, "home")
            .filter("reach >= nearest")
            .withColumn(
                "kind", F.expr("bigint(component != largest) + 2 * bigint(is_hub)")
            )
        )
        block_counts = F.array(
            *(
                self._blocks(F.expr(f"sum(if(kind = {kind}, weight, 0))"))
                for kind in range(4)
            )
        )
        return (
            lookup_join(
                candidates,
                candidates.groupBy("home").agg(block_counts.alias("blocks")),
                "home",
            )
            .withColumn(
                "block", F.expr("4 * pmod(xxhash64(doc_id), blocks[kind]) + kind")
            )
            .selectExpr("*", "posexplode(blocks) AS (other_kind, other_blocks)")
            .filter("(kind | other_kind) = 3 AND other_blocks > 0")
            .withColumn(
                "other",
                F.expr(
                    "explode(sequence(bigint(other_kind), 4 * other_blocks - 1, 4))"
                ),
            )
            .selectExpr(
                "xxhash64(home, least(block, other), greatest(block, other)) AS tile",
                "int(sign(block - other)) AS side",
                "doc_id",
                "component",
                "sketch",
            )
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Find edges between tile rows whose sides sum to 0. Text is joined only to rows that pass the prefilter."""
        max_distance = sketches.compute_max_hamming_distance(self.percent / 100)
        params = (max_distance, self.shingle_words, self.percent)
        candidates = materialize(
            _map_tiles(
                tiles,
                lambda tile: _prefilter_tile(tile, max_distance),
                tiles.schema.toDDL(),
            )
        )
        with_texts = candidates.join(self._texts_of(candidates), "doc_id")
        return _map_tiles(
            with_texts,
            lambda tile: _verify_tile_pairs(tile, *params),
            "component bigint, joins bigint",
        )

    def components(self, signatures: DataFrame) -> DataFrame:
        """Return (`node`, `component`) for each document connected to one with a lower ID."""
        members = self.neighbourhoods(signatures)
        oversized, has_oversized = self.crowded(members)
        initial_components = connected_components(
            self.links(self.tiles_within_blocks(members, oversized))
        )
        if not has_oversized:
            return initial_components
        oversized_members = (
            members.join(oversized, "home", "left_semi")
            .select("doc_id")
            .distinct()
            .join(
                initial_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            .withColumn("component", F.coalesce("component", "doc_id"))
        )
        tiles = self.tiles_across_blocks(
            self.regrouped(self.rare_shingles(oversized_members), signatures)
        )
        return connected_components(initial_components.union(self.links(tiles)))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, percent: int, block_documents: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    search = _NearDuplicateSearch(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        shingle_words,
        percent,
        block_documents,
    )
    signatures = search.signatures()
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = valid_signatures.groupBy("set_digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("count")
    )
    duplicate_groups = lookup_join(
        valid_signatures, canonical_ids.filter("count > 1"), "set_digest"
    )
    duplicates = materialize(
        duplicate_groups.filter("doc_id != node").select("doc_id", "node")
    )
    components = search.components(
        valid_signatures.join(
            materialize_key_table(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
    )
    duplicate_components = lookup_join(
        duplicates, components, "node", "left"
    ).selectExpr("doc_id", "coalesce(component, node)")
    return signatures.join(
        components.union(duplicate_components).toDF("doc_id", "lower_id"),
        "doc_id",
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lower_id, doc_id) AS component_id",
        "lower_id IS NULL AS kept",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns `doc_id`, `n_shingles`, `component_id`
    (the minimum ID in the connected component) and `kept` (whether that is the document's own ID). There are no
    false positives. A pair exactly at the threshold is missed with probability about `sketches.FALSE_NEGATIVE_RATE`.

    Null, empty or blank text has no shingles and never matches. Rows with a null ID never match either, and are
    kept with a null component. Rows that share an ID are deduplicated by keeping the text that sorts first.
    Other columns are ignored. `block_documents` only affects how the work is partitioned.
    """
    return _cluster_documents(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        percent,
        block_documents,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row per cluster, as selected by `find_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster_documents(docs, shingle_words, percent, DOCUMENTS_PER_BLOCK)
    return exclude_keys(
        docs, F.col("doc_id"), clusters.filter("NOT kept").select("doc_id")
    )
