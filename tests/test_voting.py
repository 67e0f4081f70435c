"""Tests for the voting rules against hand-computed tallies. Voters and chat payloads are synthetic."""

from noontable.queries import votes
from tests.building import BOT, make_ballot_entry, poll, read
from tests.comparing import assert_same_rows

BALLOT = [
    make_ballot_entry(1),
    make_ballot_entry(2, default=True),
    make_ballot_entry(3, "Kuzu Tandır", emoji="👨‍🍳"),
]


def test_winner_selection_and_tie_breaking(spark, make_dir):
    cases = [
        ({"one": [BOT], "two": [BOT]}, (2, 0, "no_votes")),
        ({"one": ["A"], "two": ["B"]}, (2, 2, "tie_default")),
        ({"one": ["A"], "three": ["B"]}, (1, 2, "tie_lowest")),
        ({"one": ["A"], "three": ["A", "B"]}, (1, 2, "tie_lowest")),
        ({"thumbsup": ["A"], "eight": ["A"], "three": ["A"]}, (3, 1, "most_votes")),
        ({}, (2, 0, "no_votes")),
    ]
    data_dir = make_dir(
        polls=[poll(BALLOT, on) for on in range(len(cases))],
        reaction_payloads=[
            read(on, **reactions) for on, (reactions, _) in enumerate(cases)
        ],
    )
    winners_df = (
        votes.poll_winner(spark, data_dir)
        .orderBy("menu_date")
        .select("menu_index", "total_votes", "decided_by")
    )
    assert winners_df.collect() == [expected for _, expected in cases]


def test_large_ballot_is_not_truncated(spark, make_dir):
    ballot = [
        {"index": index // 2, "menu_slug": str(index)}
        for index in reversed(range(60_000))
    ]
    orders_df = votes.order_history(
        spark, make_dir(polls=[poll(ballot, votes={"A": 7, "B": 0, "C": 0})])
    )
    assert orders_df.select(
        "menu_index", "menu_slug", "votes", "total_votes"
    ).collect() == [(0, "1", 2, 3)]


def test_tally_uses_all_rows_of_latest_successful_read(spark, make_dir):
    payloads = [
        read(at="08:00", one=["Early"]),
        read(at="08:31", one=["A", "B"]),
        read(at="08:31", one=["B"], three=["C"]),
        read(
            at="08:40", payload='{"ok":true,"reactions":[{"name":"two","users":["Cut"'
        ),
        read(on=1, payload='{"ok":false}'),
    ]
    tally_df = votes.vote_tally(
        spark,
        make_dir(polls=[poll(BALLOT), poll(BALLOT, on=1)], reaction_payloads=payloads),
    )
    assert_same_rows(
        tally_df.select("label", "votes", "total_votes"),
        [("Lunch 1", 2, 3), ("Lunch 2", 0, 3), ("Lunch 3", 1, 3)],
    )


def test_dropping_multi_choice_voters_can_change_winner(spark, make_dir):
    payload = read(one=["C", "A"], three=["A", "B", "C"], nine=["B"])
    tally_df = votes.vote_tally_drop_multi(
        spark, make_dir(polls=[poll(BALLOT)], reaction_payloads=[payload])
    )
    assert_same_rows(
        tally_df.drop("branch_id", "created_at"),
        [
            (1, 0, 2, "A,C", False, True),
            (2, 0, 0, "", False, False),
            (3, 1, 2, "A,C", True, False),
        ],
    )


def test_summary_and_result_text_formatting(spark, make_dir):
    data_dir = make_dir(
        polls=[poll(BALLOT), poll(BALLOT, on=1)],
        reaction_payloads=[read(three=["A", "B"], one=["C"]), read(on=1)],
    )
    assert_same_rows(
        votes.poll_summary(spark, data_dir).select("summary"),
        [
            ("2025-03-03 — 3 votes\n👨‍🍳 Type 3 2 | 🍲 Type 1 1",),
            ("No votes — defaulting to the general menu (🍲 Type 2)",),
        ],
    )
    assert votes.result_text(spark, data_dir).orderBy(
        "menu_date"
    ).first().message.split("\n") == [
        "🍽️ Öğle Yemeği sonuçları — 2025-03-03  (3 oy)",
        "👨‍🍳 Type 3 — Kuzu Tandır + Cacık ....... 2",
        "🍲 Type 1 — Main 1 + Cacık .............. 1",
        "🍲 Type 2 — Main 2 + Cacık .............. 0",
        "Kazanan: 👨‍🍳 Type 3",
    ]
