from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from noontable.analytics.circles import cluster_voters
from noontable.analytics.repertoires import (
    choose_lsh_params,
    compute_max_hamming_distance,
    find_similar_branches,
)
from noontable.analytics.spelling import CHUNK_LENGTH
from noontable.domain import MAIN_GROUP
from noontable.operators.graph import connected_components
from noontable.queries import calories, menu_reports, vote_reports
from noontable.sources.datasets import read_table
from tests import brute_force
from tests.brute_force import normalize_name, is_within_edit_distance
from tests.building import make_ballot_entry, main, poll, write_tables
from tests.comparing import assert_same_rows, run_sql, sort_rows


@pytest.fixture(scope="module")
def typos_dir(tmp_path_factory) -> str:
    """Write synthetic dish names of every short length plus a few long ones, each with up to three random edits."""
    rng = Random(7)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "z", "Ç", "🍗", " "])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    lookup_names = sorted(
        {
            "".join(rng.choices("abcdefgı", k=size))
            for size in [*range(20), *range(3, 20), 300, 2_000]
        }
    )
    return write_tables(
        tmp_path_factory.mktemp("typos"),
        menu_history=[
            main(add_typos(name), branch_id=rng.randrange(3))
            for name in lookup_names
            for _ in range(15)
        ],
        calorie_lookup=[
            {"dish": name, "group_name": MAIN_GROUP, "approx_calories": len(name)}
            for name in lookup_names
        ],
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "typos_dir"])
def names_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_fuzzy_name_matching_matches_brute_force(spark, names_dir):
    lookup = {
        dish: (normalize_name(dish), kcal)
        for dish, kcal in brute_force.stored_calories(names_dir).items()
    }
    expected = []
    for dish in {
        row["option_name"] for row in brute_force.load_offered_rows(names_dir)
    } - lookup.keys():
        normalized_dish = normalize_name(dish)
        candidates = [
            (distance, name, kcal)
            for name, (normalized_name, kcal) in lookup.items()
            for distance in range(3)
            if normalized_dish
            and normalized_name
            and is_within_edit_distance(normalized_dish, normalized_name, distance)
        ]
        distance, name, kcal = min(candidates, default=(None, None, None))
        expected.append((dish, name, distance, kcal))
    assert_same_rows(calories.dish_name_matches(spark, names_dir), expected)


def test_name_clusters_match_brute_force(spark, names_dir):
    dish_branch_pairs = {
        (row["option_name"], row["branch_id"])
        for row in brute_force.load_offered_rows(names_dir)
    }
    branch_counts = Counter(dish for dish, _ in dish_branch_pairs)
    normalized = {
        dish: normalize_name(dish) for dish in branch_counts if normalize_name(dish)
    }
    clusters = brute_force.components(
        branch_counts,
        [
            (a, b)
            for a, b in combinations(normalized, 2)
            if is_within_edit_distance(normalized[a], normalized[b], 1)
        ],
    )
    expected = [
        (
            dish,
            min(names, key=lambda name: (-branch_counts[name], name)),
            len(names),
            branch_counts[dish],
        )
        for dish, names in clusters.items()
    ]
    assert_same_rows(calories.dish_name_clusters(spark, names_dir), expected)


def test_long_names_cluster_with_one_edit_at_any_position(spark, make_dir):
    name = "".join(Random(2).choices("abcdefg🍗", k=80 * CHUNK_LENGTH))
    positions = [
        0,
        CHUNK_LENGTH - 1,
        CHUNK_LENGTH,
        len(name) - CHUNK_LENGTH,
        len(name) - 1,
    ]
    one_edit_names = {
        name[:pos] + inserted + name[pos + num_deleted :]
        for pos in positions
        for inserted, num_deleted in (("z", 0), ("z", 1), ("", 1))
    }
    two_edit_name = f"{name[:300]}y{name[301:9_000]}y{name[9_001:]}"
    clusters_df = calories.dish_name_clusters(
        spark,
        make_dir(
            menu_history=[main(dish) for dish in (name, two_edit_name, *one_edit_names)]
        ),
    )
    cluster_sizes = dict(clusters_df.select("dish", "cluster_size").collect())
    assert cluster_sizes.pop(two_edit_name) == 1 and set(cluster_sizes.values()) == {
        len(one_edit_names) + 1
    }


def test_connected_components_on_long_shuffled_chain_and_star(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (500, 500),
        (501, None),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        [(node, 0) for node in range(1, 300)]
        + [(node, 900) for node in range(901, 1_000)],
    )


def compute_expected_circles(data_dir: str) -> list[tuple]:
    voters = {
        (row["branch_id"], row["user_id"])
        for row in run_sql("stored_votes", data_dir).to_pylist()
    }
    edges = [
        ((branch, a), (branch, b))
        for branch, a, b in sort_rows(run_sql("voter_links", data_dir))
    ]
    degree = Counter(voter for voter, _ in edges)
    assert edges
    return [
        (*voter, min(cluster)[1], len(cluster), degree[voter])
        for voter, cluster in brute_force.components(voters, edges).items()
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_voter_clusters_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        vote_reports.voter_circles(spark, data_dir), compute_expected_circles(data_dir)
    )


def test_voter_clusters_are_unchanged_by_small_block_size(spark, sample_dir):
    clusters_df = cluster_voters(read_table(spark, sample_dir, "polls"), block_people=7)
    assert_same_rows(clusters_df, compute_expected_circles(sample_dir))


def test_voter_clusters_in_large_team_with_skewed_turnout(spark, make_dir):
    rng = Random(3)
    user_ids = [f"U{number:03}" for number in range(300)]
    voters_per_poll = [user_ids] * 4 + [
        user_ids[start : start + 3] for start in range(0, 300, 2) for _ in range(5)
    ]
    polls = [
        poll(
            [make_ballot_entry(1), make_ballot_entry(2)],
            day,
            {user: rng.choice([1, 1, 2]) for user in voters},
        )
        for day, voters in enumerate(voters_per_poll)
    ]
    data_dir = make_dir(polls=polls)
    assert_same_rows(
        cluster_voters(read_table(spark, data_dir, "polls"), block_people=150),
        compute_expected_circles(data_dir),
    )


def test_voter_edge_requires_eight_shared_polls_and_60_percent_agreement(
    spark, make_dir
):
    choices = {"A": "1111111111", "B": "1111112222", "C": "1111111", "D": "3333311111"}
    polls = [
        poll(
            [make_ballot_entry(1), make_ballot_entry(2), make_ballot_entry(3)],
            day,
            {user: int(c[day]) for user, c in choices.items() if day < len(c)},
        )
        for day in range(10)
    ]
    clusters_df = cluster_voters(
        read_table(spark, make_dir(polls=polls), "polls"), block_people=1
    ).drop("branch_id")
    assert_same_rows(
        clusters_df,
        [("A", "A", 2, 1), ("B", "A", 2, 1), ("C", "C", 1, 0), ("D", "D", 1, 0)],
    )


@pytest.fixture(scope="module")
def kitchens_dir(tmp_path_factory) -> str:
    """Write 60 branch pairs exactly at the Jaccard similarity threshold, plus two groups of identical branches."""
    dishes_by_branch = defaultdict(list)
    for pair in range(60):
        dishes_by_branch[2 * pair] = [f"{pair}-{n}" for n in range(0, 9)]
        dishes_by_branch[2 * pair + 1] = [f"{pair}-{n}" for n in range(3, 12)]
    dishes_by_branch |= {
        branch_id: ["a", "b", "c", "de"[branch_id % 2]] for branch_id in range(200, 207)
    }
    history = [
        main(dish, branch_id=branch_id)
        for branch_id, dishes in dishes_by_branch.items()
        for dish in dishes
    ]
    return write_tables(tmp_path_factory.mktemp("kitchens"), menu_history=history)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "kitchens_dir"])
def test_similar_branches_have_no_false_positives_and_high_recall(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual_pairs = sort_rows(menu_reports.similar_branches(spark, data_dir))
    expected_pairs = set(sort_rows(run_sql("all_similar_branches", data_dir)))
    assert (
        len(actual_pairs) == len(set(actual_pairs))
        and set(actual_pairs) <= expected_pairs
    )
    assert len(actual_pairs) >= 0.95 * len(expected_pairs) > 0


@pytest.mark.parametrize("branches", [0, 20, 20_000, 2_000_000])
def test_lsh_params_meet_target_false_negative_rate(branches):
    hashes_per_band, num_bands = choose_lsh_params(branches, 0.5, 0.01)
    assert (1 - 0.5**hashes_per_band) ** num_bands <= 0.01


def test_max_hamming_distance_meets_target_false_negative_rate():
    # At similarity 0.5, the Hamming distance over four bits exceeds 0, 1, 2 and 3 in 175, 67, 13 and 1 of 256 cases.
    assert [
        compute_max_hamming_distance(4, 0.5, cases / 256)
        for cases in (176, 68, 14, 2, 0.5)
    ] == [0, 1, 2, 3, 4]
    assert compute_max_hamming_distance(512, 1.0, 1e-4) == 0


def test_finds_pairs_at_similarity_threshold_among_many_branches(spark):
    # Each branch has 4 chain-wide dishes, 16 shared only with its paired branch, and 10 unique ones.
    owner_id_expr = "CASE WHEN id % 30 < 4 THEN 0 WHEN id % 30 < 20 THEN id DIV 60 ELSE id DIV 30 END"
    menus_df = spark.range(2_000 * 30).selectExpr(
        "id DIV 30 AS branch_id",
        f"concat(id % 30, '/', {owner_id_expr}) AS option_name",
        "true AS is_available",
        f"'{MAIN_GROUP}' AS group_name",
        "0D AS option_extra_price",
    )
    actual_pairs = set(sort_rows(find_similar_branches(menus_df)))
    assert (
        actual_pairs
        <= {(branch_id, branch_id + 1, 20, 0.5) for branch_id in range(0, 2_000, 2)}
        and len(actual_pairs) >= 975
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_approx_distinct_voters_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimated = sort_rows(vote_reports.approx_distinct_voters(spark, data_dir))
    exact = sort_rows(run_sql("exact_distinct_voters", data_dir))
    assert estimated == [(*row[:4], pytest.approx(row[4], rel=0.03)) for row in exact]
