"""Cluster voters with similar voting histories into circles (connected components).

In a large branch the number of links can grow quadratically, so voter pairs are never materialized as rows.
Voting histories are deduplicated and partitioned into blocks per branch, and each task compares one pair of
blocks (a tile) by matrix multiplication. The task returns one row per linked history, with its link count in
the tile and the lowest user id in its tile-local connected component.
"""

import math
import sys
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.operators.graph import connected_components
from noontable.operators.polls import stored_votes
from noontable.operators.skew import lookup_join, spread
from noontable.sources.scratch import materialize

# Serialize this module by value with task closures, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOTER_KEY = ["branch_id", "user_id"]
MAX_BLOCK_VOTERS = 1_000
MAX_BLOCK_VOTES = 500_000
_MATRIX_COLUMNS = 2_048
# A poll or choice gets a dense matrix column if more than this fraction of a tile's voter pairs share it.
# Sparser items are cheaper to count with a join.
_DENSE_ITEM_THRESHOLD = 0.001


def _factorize(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


class _VoterBlock(NamedTuple):
    """One side of a tile: voter indices (`people`), vote indices (`votes`) and each vote's `row` in `people`."""

    people: np.ndarray
    row: np.ndarray
    votes: np.ndarray


def _build_voter_block(
    voter_indices: np.ndarray, block_mask: pa.ChunkedArray
) -> _VoterBlock:
    vote_indices = np.flatnonzero(block_mask.to_numpy())
    return _VoterBlock(
        *np.unique(voter_indices[vote_indices], return_inverse=True), vote_indices
    )


def _build_incidence_matrix(
    block: _VoterBlock, item_ids: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a block's voter-by-item incidence matrix for the item ids in `columns`, which must be sorted ascending."""
    block_items = item_ids[block.votes]
    in_columns = np.isin(block_items, columns)
    matrix = np.zeros((len(block.people), len(columns)), np.float32)
    matrix[block.row[in_columns], np.searchsorted(columns, block_items[in_columns])] = 1
    return matrix


def _count_shared_items(
    item_ids: np.ndarray, left: _VoterBlock, right: _VoterBlock
) -> np.ndarray:
    """Return a matrix of the number of items shared by each `left` voter and each `right` voter."""
    shape = len(left.people), len(right.people)
    pairs_per_item = math.prod(
        np.bincount(item_ids[block.votes], minlength=item_ids.max() + 1)
        for block in (left, right)
    )
    is_dense = pairs_per_item > _DENSE_ITEM_THRESHOLD * math.prod(shape)

    left_sparse, right_sparse = (
        pa.table({"item": item_ids[block.votes], name: block.row}).filter(
            ~is_dense[item_ids[block.votes]]
        )
        for name, block in (("left", left), ("right", right))
    )
    sparse_pairs = left_sparse.join(
        right_sparse, "item", join_type="inner", use_threads=False
    )
    flat_indices = (
        sparse_pairs["left"].to_numpy() * shape[1] + sparse_pairs["right"].to_numpy()
    )
    shared_counts = np.bincount(flat_indices, minlength=math.prod(shape)).reshape(shape)

    dense_items = np.flatnonzero(is_dense)
    for start in range(0, len(dense_items), _MATRIX_COLUMNS):
        columns = dense_items[start : start + _MATRIX_COLUMNS]
        shared_counts += (
            _build_incidence_matrix(left, item_ids, columns)
            @ _build_incidence_matrix(right, item_ids, columns).T
        ).astype(np.int32)
    return shared_counts


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _compute_tile_links(
    tile: pa.Table, min_shared: int, min_agreement: Fraction
) -> pa.Table:
    tile = tile.sort_by("user_id")
    histories = tile["history"].combine_chunks()
    voter_indices = pc.list_parent_indices(histories).to_numpy()
    votes = histories.flatten()
    left, right = (
        _build_voter_block(
            voter_indices, pc.equal(tile["block"], tile[block_col]).take(voter_indices)
        )
        for block_col in ("low", "high")
    )
    poll_ids, choice_ids = (
        _factorize(votes.field(name).to_numpy())
        for name in ("created_at", "menu_index")
    )

    adjacency = np.zeros((len(tile), len(tile)), bool)
    if len(np.intersect1d(poll_ids[left.votes], poll_ids[right.votes])) >= min_shared:
        shared_polls = _count_shared_items(poll_ids, left, right)
        shared_choices = _count_shared_items(
            _factorize(poll_ids * (choice_ids.max() + 1) + choice_ids), left, right
        )
        adjacency[np.ix_(left.people, right.people)] = (shared_polls >= min_shared) & (
            shared_choices * min_agreement.denominator
            >= shared_polls * min_agreement.numerator
        )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    return pa.table(
        {
            "branch_id": tile["branch_id"],
            "user_id": tile["user_id"],
            "links": np.einsum("ij,j->i", adjacency, tile["twins"].to_numpy()),
            "reaches": tile["user_id"].take(_label_components(adjacency)),
        }
    ).filter(adjacency.any(axis=1))


def cluster_voters(
    polls: DataFrame,
    min_shared: int = 8,
    min_agreement: Fraction = Fraction(3, 5),
    block_people: int = MAX_BLOCK_VOTERS,
) -> DataFrame:
    """Return each voter's circle within a branch, the circle's size and the voter's number of direct links.

    Two voters are linked if they both voted in at least `min_shared` of the branch's polls and chose the same
    entry in at least a `min_agreement` fraction of those. A circle is a connected component of these links.
    """
    voter_histories = materialize(
        stored_votes(polls, ())
        .groupBy(*VOTER_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(created_at, menu_index))) AS history"
            )
        )
    )
    # Eligible voters with identical histories are linked to each other and have the same neighbors,
    # so deduplicate them to one representative.
    representatives = materialize(
        voter_histories.filter(f"size(history) >= {min_shared}")
        .groupBy("branch_id", "history")
        .agg(F.min("user_id").alias("user_id"), F.count("*").alias("twins"))
    )
    block_counts = representatives.groupBy("branch_id").agg(
        F.expr(
            f"greatest(ceil(count(*) / {block_people}), ceil(sum(size(history)) / {MAX_BLOCK_VOTES})) AS blocks"
        )
    )

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, min_shared, min_agreement)

    tile_links = materialize(
        spread(lookup_join(representatives, block_counts, "branch_id"), *VOTER_KEY)
        .selectExpr(
            "*",
            "pmod(xxhash64(user_id), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            *representatives.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .transform(spread, "branch_id", "low", "high")
        .groupBy("branch_id", "low", "high")
        .applyInArrow(
            compute_links,
            "branch_id bigint, user_id string, links bigint, reaches string",
        )
    )
    circles = connected_components(
        tile_links.selectExpr(
            "struct(branch_id, user_id)", "struct(branch_id, reaches AS user_id)"
        )
    ).selectExpr("node.*", "component.user_id AS circle_id")
    assignments = representatives.join(circles, VOTER_KEY, "left").withColumn(
        "circle_id", F.coalesce("circle_id", "user_id")
    )
    circle_sizes = assignments.groupBy("branch_id", "circle_id").agg(
        F.sum("twins").alias("circle_size")
    )
    link_counts = assignments.join(
        tile_links.groupBy(*VOTER_KEY).agg(F.sum("links").alias("links")),
        VOTER_KEY,
        "left",
    )
    circles_by_history = lookup_join(
        link_counts, circle_sizes, ["branch_id", "circle_id"]
    ).drop("user_id")
    return lookup_join(
        voter_histories, circles_by_history, ["branch_id", "history"], "left"
    ).selectExpr(
        *VOTER_KEY,
        "coalesce(circle_id, user_id) AS circle_id",
        "coalesce(circle_size, 1) AS circle_size",
        "coalesce(links, 0) + coalesce(twins - 1, 0) AS link_count",
    )
