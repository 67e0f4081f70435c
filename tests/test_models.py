"""Test model accuracy on the holdout set and check that holdout labels do not leak into predictions."""

import json
import math
import string
from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest

from noontable.models.choices import recommend_dishes
from noontable.models.holdout import HOLDOUT_START
from noontable.models.strengths import fit_dish_strengths
from noontable.queries import predictions
from noontable.sources.datasets import read_table
from tests import brute_force
from tests.building import SLUGS, make_ballot_entry, load_rows, poll, write_tables
from tests.comparing import assert_same_rows, run_sql, sort_rows


@pytest.fixture(scope="module")
def altered_dir(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample data with the row order reversed and the holdout labels changed."""
    polls, history, lookup = (
        load_rows(sample_dir, name)[::-1]
        for name in ("polls", "menu_history", "calorie_lookup")
    )
    for row in polls:
        if row["menu_date"] >= HOLDOUT_START and (row["responses"] or "").endswith("]"):
            row["responses"] = json.dumps(
                [r | {"choice_index": 1} for r in json.loads(row["responses"])[1:]]
            )
    for row in history:
        if row["menu_date"] >= HOLDOUT_START and row["is_available"] is not None:
            row["is_available"] = not row["is_available"]
    for row in lookup:
        if row["approx_calories"] is not None and len(row["dish"] or "") % 5 == 0:
            row["approx_calories"] = 9_999
    return write_tables(
        tmp_path_factory.mktemp("altered"),
        polls=polls,
        menu_history=history,
        calorie_lookup=lookup,
    )


@pytest.mark.parametrize(
    "query, outcome",
    [
        (predictions.calorie_model, "stored_calories"),
        (predictions.vote_choice_model, "chosen"),
        (predictions.dish_recommendations, ""),
        (predictions.turnout_forecast, "total_votes"),
        (predictions.availability_forecast, "was_available"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, sample_dir, altered_dir, query, outcome
):
    before, after = (
        {row[:-1]: row[-1] for row in sort_rows(query(spark, data_dir).drop(outcome))}
        for data_dir in (sample_dir, altered_dir)
    )
    common_keys = before.keys() & after.keys()
    assert len(common_keys) > 0.8 * len(before)
    assert all(before[key] == after[key] for key in common_keys)


def solve_strengths(data_dir: str) -> list[tuple]:
    entries = (
        run_sql("collected_entries", data_dir).to_pandas().dropna(subset="main_name")
    )
    entries["poll"] = entries.groupby(["branch_id", "created_at"]).ngroup()
    entries["n"] = entries.groupby("poll").votes.transform("sum")
    entries = entries[entries.n > 0]
    names, dish_indices = np.unique(entries.main_name, return_inverse=True)
    votes, strengths = np.bincount(dish_indices, entries.votes), np.ones(len(names))
    for _ in range(3_000):
        poll_totals = np.bincount(entries.poll, strengths[dish_indices])[entries.poll]
        strengths = (1 + votes) / (
            1 + np.bincount(dish_indices, entries.n.to_numpy() / poll_totals)
        )
        strengths /= strengths.mean()
    return list(
        zip(
            names,
            np.bincount(dish_indices),
            votes,
            (pytest.approx(value, rel=1e-6) for value in strengths),
        )
    )


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir"])
def test_strengths_match_reference_fixed_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert sort_rows(predictions.dish_strengths(spark, data_dir)) == solve_strengths(
        data_dir
    )


def make_pairwise_poll(
    day: int, first_dish: str, second_dish: str, first_votes: int, second_votes: int
) -> dict:
    votes = {f"U{n}": 1 + (n >= first_votes) for n in range(first_votes + second_votes)}
    return poll(
        [make_ballot_entry(1, first_dish), make_ballot_entry(2, second_dish)],
        day,
        votes,
    )


def test_strengths_converge_when_imbalanced_votes_make_acceleration_overshoot(
    spark, make_dir
):
    data_dir = make_dir(
        polls=[
            make_pairwise_poll(0, "A", "B", 40, 5),
            make_pairwise_poll(1, "B", "C", 1, 20),
            make_pairwise_poll(2, "C", "D", 0, 20),
        ]
    )
    assert sort_rows(predictions.dish_strengths(spark, data_dir)) == solve_strengths(
        data_dir
    )


def test_strengths_converge_on_disconnected_comparison_graph(spark, make_dir):
    data_dir = make_dir(
        polls=[
            make_pairwise_poll(0, "A", "B", 899, 99),
            make_pairwise_poll(1, "C", "D", 2, 0),
            make_pairwise_poll(2, "E", "E", 5, 1),
        ]
    )
    strengths = dict(
        predictions.dish_strengths(spark, data_dir)
        .select("main_name", "strength")
        .collect()
    )
    assert strengths == pytest.approx(
        {"A": 1.8, "B": 0.2, "C": 1.5, "D": 0.5, "E": 1.0}, rel=1e-6
    )


def test_strengths_converge_quickly_when_plain_fixed_point_iteration_is_slow(
    spark, make_dir
):
    comparisons = [
        ("E", "B", 2, 76),
        ("A", "D", 953, 2),
        ("C", "B", 3, 1175),
        ("F", "B", 495, 0),
        ("B", "C", 962, 1266),
    ]
    polls_df = read_table(
        spark,
        make_dir(
            polls=[
                make_pairwise_poll(day, *comparison)
                for day, comparison in enumerate(comparisons)
            ]
        ),
        "polls",
    )
    rows = fit_dish_strengths(polls_df, max_passes=80).collect()
    strengths = {row.main_name: row.strength for row in rows}
    for row in rows:
        exposure = sum(
            (votes_a + votes_b) / (strengths[a] + strengths[b])
            for a, b, votes_a, votes_b in comparisons
            if row.main_name in (a, b)
        )
        assert row.strength == pytest.approx((1 + row.votes) / (1 + exposure), rel=1e-7)
    assert strengths["A"] + strengths["D"] == pytest.approx(2) and sum(
        strengths.values()
    ) == pytest.approx(6)


def test_fit_dish_strengths_raises_when_not_converged(spark, messy_dir):
    with pytest.raises(ArithmeticError):
        fit_dish_strengths(read_table(spark, messy_dir, "polls"), max_passes=1)


def test_calorie_model_beats_mean_baseline(spark, sample_dir):
    rows = predictions.calorie_model(spark, sample_dir).collect()
    offered_dishes = dict.fromkeys(
        row["option_name"] for row in brute_force.load_offered_rows(sample_dir)
    )
    assert_same_rows(
        [row[0:3:2] for row in rows],
        list((offered_dishes | brute_force.stored_calories(sample_dir)).items()),
    )
    train_mean = fmean(row.stored_calories for row in rows if row.split == "train")
    holdout_rows = [row for row in rows if row.split == "test"]
    assert len(holdout_rows) > 100 and all(
        len(row.dish) % 5 == 0 for row in holdout_rows
    )
    errors = [
        (
            abs(row.predicted_calories - row.stored_calories),
            abs(train_mean - row.stored_calories),
        )
        for row in holdout_rows
    ]
    assert sum(model_error for model_error, _ in errors) < 0.25 * sum(
        baseline_error for _, baseline_error in errors
    )


def test_calorie_model_fits_large_vocabulary(spark, make_dir):
    rng = Random(1)
    # The words and their calorie values are synthetic.
    kcal_by_word = {
        "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(5, 9))
        ): rng.randrange(400)
        for _ in range(4_000)
    }
    dish_words = (rng.sample(list(kcal_by_word), 3) for _ in range(20_000))
    lookup = [
        {
            "dish": " ".join(words),
            "group_name": "",
            "approx_calories": sum(map(kcal_by_word.get, words)),
        }
        for words in dish_words
    ]
    holdout_rows = (
        predictions.calorie_model(spark, make_dir(calorie_lookup=lookup))
        .where("split = 'test'")
        .collect()
    )
    errors = [
        (
            abs(row.predicted_calories - row.stored_calories),
            abs(600 - row.stored_calories),
        )
        for row in holdout_rows
    ]
    assert sum(model_error for model_error, _ in errors) < 0.1 * sum(
        baseline_error for _, baseline_error in errors
    )


def test_vote_choice_model_beats_uniform_baseline(spark, sample_dir):
    ballots = defaultdict(list)
    for row in predictions.vote_choice_model(spark, sample_dir).collect():
        ballots[row[:3]].append(row)
    votes = run_sql("stored_votes", sample_dir).to_pylist()
    assert (
        len(ballots) == sum(vote["menu_date"] >= HOLDOUT_START for vote in votes) > 500
    )
    assert all(sum(row.chosen for row in rows) == 1 for rows in ballots.values())
    log_loss = sum(
        -math.log(row.probability)
        for rows in ballots.values()
        for row in rows
        if row.chosen
    )
    assert log_loss < 0.9 * sum(math.log(len(rows)) for rows in ballots.values())


def test_recommendations_are_unseen_dishes_from_user_branches_and_beat_random_baseline(
    spark, sample_dir
):
    branch_dishes, candidates, train_choices, holdout_choices = (
        defaultdict(set) for _ in range(4)
    )
    collected_poll_keys = {
        (row["branch_id"], row["created_at"])
        for row in load_rows(sample_dir, "polls")
        if row["updated_at"]
    }
    for entry in run_sql("ballot_from_json", sample_dir).to_pylist():
        if (
            entry["menu_date"] < HOLDOUT_START
            and entry["main_name"]
            and (entry["branch_id"], entry["created_at"]) in collected_poll_keys
        ):
            branch_dishes[entry["branch_id"]].add(entry["main_name"])
    for vote in run_sql("stored_votes", sample_dir).to_pylist():
        (train_choices if vote["menu_date"] < HOLDOUT_START else holdout_choices)[
            vote["user_id"]
        ].add(vote["main_name"])
        if vote["menu_date"] < HOLDOUT_START:
            candidates[vote["user_id"]] |= branch_dishes[vote["branch_id"]]
    recommendations = defaultdict(list)
    for row in sorted(predictions.dish_recommendations(spark, sample_dir).collect()):
        recommendations[row.user_id].append(row)

    hits = expected_random_hits = 0
    for user, dishes in candidates.items():
        dishes, rows = dishes - train_choices[user], recommendations[user]
        names = {row.main_name for row in rows}
        assert names <= dishes and [row.dish_rank for row in rows] == list(
            range(1, min(5, len(dishes)) + 1)
        )
        assert len(names) == len(rows) and all(
            a.score >= b.score for a, b in zip(rows, rows[1:])
        )
        hits += len(names & holdout_choices[user])
        expected_random_hits += (
            len(rows) * len(dishes & holdout_choices[user]) / max(len(dishes), 1)
        )
    assert expected_random_hits > 50 and hits > 2 * expected_random_hits


def test_candidate_pruning_preserves_top_recommendation(spark, small_dir):
    polls_df = read_table(spark, small_dir, "polls")
    assert_same_rows(
        recommend_dishes(polls_df, top=1),
        recommend_dishes(polls_df, top=999).where("dish_rank = 1"),
    )


def test_candidates_include_dishes_from_polls_with_null_responses(spark, make_dir):
    polls = [
        poll([make_ballot_entry(1, "Denenen")], 0, {"A": 1}),
        poll([make_ballot_entry(1, "Yeni")], 1, {}, responses=None),
    ]
    recommendations_df = predictions.dish_recommendations(spark, make_dir(polls=polls))
    assert_same_rows(recommendations_df.drop("score"), [("A", 1, "Yeni")])


def test_turnout_forecast_beats_branch_mean_baseline(spark, sample_dir):
    orders = run_sql("order_history", sample_dir).to_pylist()
    rows = predictions.turnout_forecast(spark, sample_dir).collect()
    assert (
        len(rows) == sum(order["menu_date"] >= HOLDOUT_START for order in orders) > 100
    )
    for row in rows:
        branch_train_votes = [
            o["total_votes"]
            for o in orders
            if o["menu_date"] < HOLDOUT_START and o["branch_id"] == row.branch_id
        ]
        assert row.baseline_votes == pytest.approx(fmean(branch_train_votes))
    errors = [
        (
            abs(row.predicted_votes - row.total_votes),
            abs(row.baseline_votes - row.total_votes),
        )
        for row in rows
    ]
    assert sum(model_error for model_error, _ in errors) < 0.7 * sum(
        baseline_error for _, baseline_error in errors
    )


def test_branch_without_history_falls_back_to_global_mean(spark, make_dir):
    polls = [
        poll([make_ballot_entry(1)], 0, {"A": 1, "B": 1}),
        poll([make_ballot_entry(1)], 1, {"A": 1}),
    ]
    polls.append(poll([make_ballot_entry(1)], 40, {}, branch_id=2))
    forecast_df = predictions.turnout_forecast(spark, make_dir(polls=polls))
    assert forecast_df.select("baseline_votes", "predicted_votes").collect() == [
        (1.5, 1.5)
    ]


def test_availability_forecast_beats_base_rate(spark, sample_dir):
    menu_days = [
        row
        for row in run_sql("menu_days", sample_dir).to_pylist()
        if row["is_available"] is not None
    ]
    base_rate = fmean(
        row["is_available"] for row in menu_days if row["menu_date"] < HOLDOUT_START
    )
    rows = predictions.availability_forecast(spark, sample_dir).collect()
    holdout_rows = [row for row in menu_days if row["menu_date"] >= HOLDOUT_START]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (row["branch_id"], row["menu_date"], row["menu_slug"], row["is_available"])
            for row in holdout_rows
        ],
    )
    errors = [
        (
            (row.probability - row.was_available) ** 2,
            (base_rate - row.was_available) ** 2,
        )
        for row in rows
    ]
    assert sum(model_error for model_error, _ in errors) < 0.7 * sum(
        baseline_error for _, baseline_error in errors
    )


def test_segments_are_compact_and_deterministic_with_correct_centroid_distances(
    spark, sample_dir
):
    slugs = [row["menu_slug"] for row in load_rows(sample_dir, "menu_types")]
    votes = defaultdict(Counter)
    for vote in run_sql("stored_votes", sample_dir).to_pylist():
        votes[vote["user_id"]][vote["menu_slug"]] += vote["menu_slug"] in slugs
    rows = sort_rows(predictions.voter_segments(spark, sample_dir))
    assert rows == sort_rows(predictions.voter_segments(spark, sample_dir))
    assert [row[:2] for row in rows] == sorted(
        (user, slug_counts.total())
        for user, slug_counts in votes.items()
        if slug_counts.total() >= 5
    )

    profiles = np.array(
        [[votes[user][slug] / count for slug in slugs] for user, count, _, _ in rows]
    )
    segments, distances = np.array([row[2:] for row in rows]).T
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    assert set(segments) == {1, 2, 3, 4, 5}
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert (distances**2).sum() < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_profiles_than_segments(spark, make_dir):
    polls = [
        poll([make_ballot_entry(1, menu_slug=SLUGS[0])], day, {"A": 1, "B": 1})
        for day in range(5)
    ]
    assert_same_rows(
        predictions.voter_segments(spark, make_dir(polls=polls)),
        [("A", 5, 1, 0.0), ("B", 5, 1, 0.0)],
    )


def test_clustering_handles_any_number_of_menu_types(spark, make_dir):
    ballot = [make_ballot_entry(index) for index in range(100, 357)]
    # A and C choose the first and last menu types, which map to the same feature dimension and thus the same segment.
    polls = [poll(ballot, day, {"A": 100, "B": 200, "C": 356}) for day in range(5)]
    menu_types = [{"menu_slug": entry["menu_slug"]} for entry in ballot]
    rows = sort_rows(
        predictions.voter_segments(spark, make_dir(polls=polls, menu_types=menu_types))
    )
    assert [row[3] for row in rows] == pytest.approx([0.5**0.5, 0, 0.5**0.5])
    assert predictions.voter_segments(
        spark, make_dir(polls=polls, menu_types=[])
    ).isEmpty()


def test_predictions_stay_in_range_on_messy_data(spark, messy_dir):
    for query in (
        predictions.calorie_model,
        predictions.turnout_forecast,
        predictions.voter_segments,
    ):
        values = [row[-1] for row in query(spark, messy_dir).collect()]
        assert values and all(0 <= value < math.inf for value in values)
    assert all(
        0 <= row.probability <= 1
        for row in predictions.availability_forecast(spark, messy_dir).collect()
    )
    probability_sums = Counter()
    for row in predictions.vote_choice_model(spark, messy_dir).collect():
        assert row.probability > 0
        probability_sums[row[:3]] += row.probability
    assert probability_sums and all(
        total == pytest.approx(1) for total in probability_sums.values()
    )
