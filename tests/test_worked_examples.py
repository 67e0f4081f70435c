"""Tests for report queries on small synthetic tables with hand-computed results. Day 0 is a Monday.

Each example function is named after its query and returns the input tables and the expected rows.
"""

import datetime as dt
import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from noontable.domain import MAIN_GROUP, SIDE_GROUP
from noontable.queries.catalog import get_all_queries
from tests.building import (
    BOT,
    SITE,
    SLUGS,
    branch,
    make_capture,
    make_date,
    make_ballot_entry,
    make_event,
    make_timestamp,
    main,
    poll,
    read,
    side,
    write_tables,
)
from tests.comparing import assert_same_rows

CHEF, CHICKEN, MEAT = SLUGS
TWO_ENTRY_BALLOT = [make_ballot_entry(1), make_ballot_entry(2)]
EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def example(make: Callable[[], tuple[dict, list[tuple]]]) -> None:
    EXAMPLES[make.__name__] = make()


def make_priced_main(price: float | None, on: int, **columns) -> dict:
    return main("Köfte", on=on, menu_base_price=price, **columns)


def make_calorie_row(
    dish: str | None, calories: int | None, group: str = MAIN_GROUP
) -> dict:
    return {"dish": dish, "group_name": group, "approx_calories": calories}


@example
def snapshot_gaps():
    history = [main("Köfte", on=on) for on in (0, 3, 5, 8)] + [
        main("Köfte", on=7, branch_id=2)
    ]
    return {"branches": [branch(n) for n in (1, 2, 3)], "menu_history": history}, [
        (1, make_date(1), make_date(2), 2, False),
        (1, make_date(4), make_date(7), 2, False),
        (2, make_date(8), make_date(8), 1, True),
        (3, make_date(0), make_date(8), 7, True),
    ]


@example
def menu_outages():
    availability = [
        (0, False),
        (0, False),
        (1, None),
        (3, False),
        (4, False),
        (4, True),
        (5, False),
    ]
    return {
        "menu_history": [
            main(None, on=on, is_available=is_available)
            for on, is_available in availability
        ]
    }, [
        (1, CHEF, make_date(0), make_date(3), 2, make_date(4)),
        (1, CHEF, make_date(5), make_date(5), 1, None),
    ]


@example
def menu_price_periods():
    history = [
        make_priced_main(100, 0),
        make_priced_main(120, 0),
        make_priced_main(None, 1),
        make_priced_main(100, 3),
        make_priced_main(120, 4),
        make_priced_main(100, 5),
    ]
    return {"menu_history": history}, [
        (1, CHEF, make_date(0), make_date(4), 100, None, 2),
        (1, CHEF, make_date(4), make_date(5), 120, 100, 1),
        (1, CHEF, make_date(5), None, 100, 120, 1),
    ]


@example
def daily_menu_changes():
    before = [main("Köfte", None), main("Mantı", 5), main("Mantı", 9), main("Pilav", 2)]
    after = [
        main("Köfte", 0, 9, option_id="new"),
        main("Mantı", 9, 9),
        side("Pilav", 2, 9),
    ]
    return {
        "menu_history": [*before, main("Kapalı", on=4, is_available=False), *after]
    }, [
        (1, make_date(9), CHEF, MAIN_GROUP, "Mantı", make_date(0), "repriced", 5, 9),
        (1, make_date(9), CHEF, MAIN_GROUP, "Pilav", make_date(0), "removed", 2, None),
        (1, make_date(9), CHEF, SIDE_GROUP, "Pilav", make_date(0), "added", None, 2),
    ]


@example
def dish_rotation():
    history = [main("Köfte", on=on) for on in (0, 1, 3, 13)] + [
        side("Köfte", on=on, branch_id=2) for on in (0, 5, 5)
    ]
    return {"menu_history": [*history, side("Köfte"), main("köfte")]}, [
        ("Köfte", 6, 2, 4.5, 3.5, 10),
        ("köfte", 1, 1, None, None, None),
    ]


@example
def weekly_menu_prices():
    history = [
        make_priced_main(100, 0),
        make_priced_main(900, 0),
        make_priced_main(200, 6, is_available=False),
        make_priced_main(300, 7),
        make_priced_main(400, 21),
    ]
    return {
        "branches": [branch(city="İzmir")],
        "menu_history": [*history, make_priced_main(None, 0, branch_id=9)],
    }, [
        ("İzmir", CHEF, make_date(0), 2, 0.5, 150, None),
        ("İzmir", CHEF, make_date(7), 1, 1, 300, 2),
        ("İzmir", CHEF, make_date(21), 1, 1, 400, None),
        (None, CHEF, make_date(0), 1, 1, None, None),
    ]


@example
def surcharge_outliers():
    common_dish_rows = [
        main("Köfte", price, on) for on, price in enumerate([0, 4, 4, 6, 25, 25.01])
    ]
    rare_dish_rows = [
        main("Mantı", price, on) for on, price in enumerate([0, 0, 0, 99])
    ]
    return {"menu_history": common_dish_rows + rare_dish_rows * 2}, [
        (1, make_date(5), CHEF, "Köfte", 25.01, 5, 6)
    ]


@example
def menu_combination_ranges():
    history = [
        main("Köfte", 10),
        main("Köfte", 20),
        main("Mantı", None),
        side("Cacık", 0.005),
        side("Pilav", 5),
    ]
    unpriced_rows = [
        make_option("Köfte", on=1, menu_base_price=None) for make_option in (main, side)
    ]
    lookup = [
        make_calorie_row("Köfte", 400),
        make_calorie_row("Köfte", 500, SIDE_GROUP),
        make_calorie_row("Cacık", 100),
    ]
    return {
        "menu_history": [*history, *unpriced_rows, main("Yalnız", on=2)],
        "calorie_lookup": lookup,
    }, [
        (1, make_date(0), CHEF, 4, 275.01, 282.505, 290, 400, 600, 800),
        (1, make_date(1), CHEF, 1, None, None, None, 1000, 1000, 1000),
    ]


@example
def price_calorie_frontier():
    history = [
        main("Ucuz"),
        main("Eşi"),
        main("Hafif", 20),
        main("Pahalı", 1),
        main("Ağır"),
        side("Cacık"),
    ]
    return {
        "menu_history": history,
        "calorie_lookup": [
            make_calorie_row("Hafif", 100),
            make_calorie_row("Ağır", 301),
        ],
    }, [
        (1, make_date(0), CHEF, "Ucuz", "Cacık", 275, 600),
        (1, make_date(0), CHEF, "Eşi", "Cacık", 275, 600),
        (1, make_date(0), CHEF, "Hafif", "Cacık", 295, 400),
    ]


@example
def dish_pairings():
    dish_pairs = (
        [("Köfte", "Pilav")] * 5 + [("Köfte", "Cacık")] * 4 + [("Mantı", "Pilav")]
    )
    history = [
        row
        for on, (main_dish, side_dish) in enumerate(dish_pairs)
        for row in (main(main_dish, on=on), side(side_dish, on=on))
    ]
    return {"menu_history": [*history * 2, main("Köfte", on=20)]}, [
        ("Köfte", "Pilav", 5, 9, 6, 5 / 9, 25 / 27)
    ]


@example
def approx_frequent_dishes():
    history = [
        main("Köfte"),
        main("Köfte"),
        side("Cacık"),
        main(None),
        main("Kapalı", is_available=False),
    ]
    return {"menu_history": history}, [("Köfte", 2, 3), ("Cacık", 1, 3)]


@example
def option_id_conflicts():
    history = [
        main("A"),
        main(None, 5, option_id="A"),
        main("B"),
        main("B", None),
        main("C"),
        main("D"),
    ]
    return {
        "menu_history": [
            *history,
            side("C", scraped_at=make_timestamp(1)),
            main(None),
            main(None),
        ]
    }, [
        (1, make_date(0), CHEF, "A", 2, 1, "name"),
        (1, make_date(0), CHEF, "B", 2, 1, "price"),
        (1, make_date(0), CHEF, "C", 2, 2, "repeat"),
    ]


@example
def option_counts():
    history = [
        main("A"),
        main("A", is_available=False),
        side("B"),
        main(None, menu_name="Boş"),
    ]
    return {"menu_history": history}, [
        (1, make_date(0), None, 2),
        (1, make_date(0), "Boş", 0),
    ]


@example
def day_options():
    history = [
        main("A", 5),
        side(None, None, menu_slug="yeni"),
        main("B", is_available=None),
        main("C", group_name=""),
    ]
    return {"menu_history": history}, [
        (
            1,
            make_date(0),
            CHEF,
            "Chef's Choice",
            "👨‍🍳",
            None,
            275,
            None,
            MAIN_GROUP,
            "A",
            "A",
            5,
        ),
        (
            1,
            make_date(0),
            "yeni",
            None,
            None,
            None,
            275,
            None,
            SIDE_GROUP,
            None,
            None,
            None,
        ),
    ]


@example
def check_accepted_values():
    padded_slug_rows = [
        main("A", on=on, menu_slug=f"{CHEF} ", branch_id=on) for on in (1, 1, 4)
    ]
    return {"menu_history": [main("A"), *padded_slug_rows]}, [
        (f"{CHEF} ", 3, 2, make_date(1), make_date(4))
    ]


@example
def check_not_null():
    return {
        "menu_history": [main("A", menu_id=None, menu_slug="")] * 2,
        "calorie_lookup": [make_calorie_row("", None)],
    }, [
        ("menu_history", "menu_date", 2, 0, True),
        ("menu_history", "menu_id", 2, 2, False),
        ("menu_history", "menu_slug", 2, 0, True),
        ("calorie_lookup", "menu_date", 1, 1, False),
        ("calorie_lookup", "dish", 1, 0, True),
        ("calorie_lookup", "approx_calories", 1, 1, False),
    ]


@example
def dish_catalog():
    history = [
        main("A"),
        main("A", on=2),
        main("A", on=3, is_available=False),
        side("A"),
        main("B", group_name="Ek"),
    ]
    return {"menu_history": history}, [
        ("A", MAIN_GROUP, make_date(2)),
        ("A", SIDE_GROUP, make_date(0)),
    ]


@example
def new_dishes():
    history = [main("Köfte"), main("köfte"), main("köfte", on=3, branch_id=2), side("")]
    return {
        "menu_history": history,
        "calorie_lookup": [
            make_calorie_row("Köfte", None, SIDE_GROUP),
            make_calorie_row(None, 1),
        ],
    }, [
        ("köfte", MAIN_GROUP, make_date(0), make_date(3), 2),
        ("", SIDE_GROUP, make_date(0), make_date(0), 1),
    ]


@example
def calorie_lookup_drift():
    lookup = [
        make_calorie_row("Köfte", 300),
        make_calorie_row("Mantı", 500),
        make_calorie_row("Humus", None),
        make_calorie_row("Cacık", 90),
    ]
    return {
        "menu_history": [*map(main, ["Köfte", "Mantı", "Humus"]), side("Cacık")],
        "calorie_lookup": lookup,
    }, [
        ("Köfte", MAIN_GROUP, 300, 300, 0, "same"),
        ("Mantı", MAIN_GROUP, 500, 480, -20, "changed"),
        ("Humus", MAIN_GROUP, None, 200, None, "changed"),
        ("Cacık", MAIN_GROUP, 90, None, None, "dropped"),
        ("Cacık", SIDE_GROUP, None, 100, None, "added"),
    ]


@example
def calorie_rule_coverage():
    match_counts = {
        ("protein", 3): (1, 1, 1),
        ("protein", 4): (2, 1, 1),
        ("standalone", 8): (2, 2, 1),
    }
    return {
        "menu_history": [
            *map(main, ["Tavuk Köfte", "Tavuk Çorba", "Çorba"]),
            side("Çorba"),
        ]
    }, [
        (component, rule_number, *match_counts.get((component, rule_number), (0, 0, 0)))
        for component, rule_count in (("protein", 4), ("carb", 6), ("standalone", 12))
        for rule_number in range(1, rule_count + 1)
    ]


@example
def unmatched_dish_words():
    history = [
        main("Pide-pide 2"),
        side("Pide-pide 2"),
        main("İnce Pide"),
        main("İnce Pide", on=1),
        main("Köfte Pide"),
    ]
    return {"menu_history": history}, [("pide", 2, 3), ("ince", 1, 2)]


@example
def latest_poll():
    polls = [
        poll(TWO_ENTRY_BALLOT, 0),
        poll(TWO_ENTRY_BALLOT, 1, message_ts=None),
        poll(TWO_ENTRY_BALLOT, 2, {}),
        poll(TWO_ENTRY_BALLOT, 0, {}, branch_id=2),
    ]
    return {"polls": polls * 2}, [
        (
            1,
            make_timestamp(2),
            make_date(2),
            "2.100",
            make_timestamp(1),
            make_date(1),
            None,
            2,
            True,
        ),
        (2, make_timestamp(0), make_date(0), "0.100", None, None, None, 0, False),
    ]


@example
def ballot_price_audit():
    mains = [main(f"m{n}", 10, 1) for n in (1, 2, 3)]
    history = [*mains * 2, side("s", None, 1), side("m4", 0, 1), main("m4", 0, 5)]
    ballot = [
        make_ballot_entry(n, menu_slug=CHEF, total_price=price)
        for n, price in enumerate([285.005, 285.01, None, 1], 1)
    ]
    return {
        "menu_history": history,
        "polls": [poll([*ballot, make_ballot_entry(5)], 3), poll(ballot[:1], 0)],
    }, [
        (1, make_timestamp(3), 1, make_date(1), 285.005, 285, "ok"),
        (1, make_timestamp(3), 2, make_date(1), 285.01, 285, "price_differs"),
        (1, make_timestamp(3), 3, make_date(1), None, 285, "no_price"),
        (1, make_timestamp(3), 4, make_date(1), 1, None, "option_missing"),
        (1, make_timestamp(3), 5, make_date(1), 275, None, "no_menu"),
        (1, make_timestamp(0), 1, None, 285.005, None, "no_menu"),
    ]


@example
def stored_results_audit():
    def make_collected_poll(on: int, choices: list[tuple], *vote_counts: int) -> dict:
        responses = json.dumps(
            [{"user_id": user, "choice_index": index} for user, index in choices]
        )
        tally = json.dumps(
            [
                {"index": index, "votes": count}
                for index, count in enumerate(vote_counts, 1)
            ]
        )
        return poll(TWO_ENTRY_BALLOT, on, {}, responses=responses, tally=tally)

    polls = [
        make_collected_poll(0, [("A", 1)], 1, 0),
        make_collected_poll(1, [("A", 1)], 0, 1),
        make_collected_poll(2, [("A", 1)], 1),
        make_collected_poll(3, [("A", 1), ("B", 7)], 1, 0),
        make_collected_poll(4, [("A", 1), ("A", 2)], 1, 1),
        poll(TWO_ENTRY_BALLOT, 5, {"A": 1}, tally="[{"),
        poll(TWO_ENTRY_BALLOT, 6),
    ]
    return {"polls": polls}, [
        (1, make_timestamp(0), 1, 1, 1, "ok"),
        (1, make_timestamp(1), 1, 1, 1, "tally_differs"),
        (1, make_timestamp(2), 1, 1, 1, "tally_incomplete"),
        (1, make_timestamp(3), 2, 1, 1, "invalid_response"),
        (1, make_timestamp(4), 2, 2, 1, "double_vote"),
        (1, make_timestamp(5), 1, None, 1, "unreadable"),
    ]


@example
def reaction_reconcile():
    events = [
        make_event(1, "07:00", "Agrees"),
        make_event(2, "07:00", "Removed"),
        make_event(3, "07:00", "Removed", action="remove"),
        make_event(4, "08:31", BOT, "tada"),
        make_event(5, "08:32", "Later"),
        make_event(6, "07:00", "Unread", on=1),
    ]
    return {
        "reaction_payloads": [read(one=["Agrees", "Removed", "Later"])],
        "reaction_events": events * 2,
    }, [
        (1, "0.100", "one", "Removed", "payload_only", make_timestamp(0, "07:00")),
        (1, "0.100", "one", "Later", "payload_only", None),
        (1, "0.100", "tada", BOT, "events_only", make_timestamp(0, "08:31")),
    ]


# Entry 1 (the default) wins every poll except the third. User B does not vote in the fourth.
HEAD_TO_HEAD_POLLS = [
    poll(
        [
            make_ballot_entry(1),
            make_ballot_entry(2, total_price=325, approx_calories=None),
        ],
        on,
        votes,
    )
    for on, votes in enumerate(
        [
            {"A": 1, "B": 1},
            {"A": 1, "B": 2},
            {"A": 2, "B": 2},
            {"A": 1},
            {"A": 1, "B": 2},
        ]
    )
]


@example
def voter_profiles():
    other_branch_polls = [
        poll(
            TWO_ENTRY_BALLOT, on, {"B": 2, "C": 2 - on % 2, "D": 1, "E": 1}, branch_id=2
        )
        for on in (6, 7)
    ]
    return {"polls": HEAD_TO_HEAD_POLLS + other_branch_polls}, [
        ("A", 5, 1, "menu-1", 285, 600, 5, 0),
        ("B", 6, 2, "menu-2", 300, 600, 2, 3),
        ("C", 2, 1, "menu-1", 275, 600, 1, 1),
        ("D", 2, 1, "menu-1", 275, 600, 2, 0),
        ("E", 2, 1, "menu-1", 275, 600, 2, 0),
    ]


@example
def menu_type_transitions():
    return {"polls": HEAD_TO_HEAD_POLLS}, [
        ("menu-1", True, "menu-1", 2, 0.5),
        ("menu-1", True, "menu-2", 2, 0.5),
        ("menu-2", True, "menu-1", 1, 0.5),
        ("menu-2", True, "menu-2", 1, 0.5),
        ("menu-2", False, "menu-2", 1, 1),
    ]


@example
def ballot_position_effect():
    return {"polls": [*HEAD_TO_HEAD_POLLS, poll(TWO_ENTRY_BALLOT, 9, {})]}, [
        ("menu-1", 1, True, 5, 5, 4.5, 10 / 9, 4),
        ("menu-2", 2, False, 5, 4, 4.5, 8 / 9, 1),
    ]


@example
def top_dishes_by_city():
    recurring_entries = [make_ballot_entry(1, "B"), make_ballot_entry(2, "A")]
    tied_polls = [
        poll(
            [*recurring_entries, make_ballot_entry(3, str(on))],
            on,
            {"X": 1, "Y": 2},
            branch_id=9,
        )
        for on in range(3)
    ]
    return {
        "polls": HEAD_TO_HEAD_POLLS + tied_polls,
        "branches": [branch(city="İzmir")],
    }, [
        ("İzmir", 1, "Main 1", 5, 5, 9, 5 / 9),
        ("İzmir", 2, "Main 2", 5, 4, 9, 4 / 9),
        (None, 1, "A", 3, 3, 6, 0.5),
        (None, 2, "B", 3, 3, 6, 0.5),
    ]


@example
def spend_rollup():
    other_branch_polls = [
        poll([make_ballot_entry(1, total_price=None)], 0, {"A": 1}, branch_id=2),
        poll(TWO_ENTRY_BALLOT, 0, {}, branch_id=9),
    ]
    month_start = dt.date(2025, 3, 1)
    return {
        "polls": HEAD_TO_HEAD_POLLS + other_branch_polls,
        "branches": [branch(city="İzmir"), branch(2)],
    }, [
        (month_start, "branch", "İzmir", 1, 5, 9, 2575, 0, 600, 0),
        (month_start, "branch", None, 2, 1, 1, 0, 1, 600, 0),
        (month_start, "branch", None, 9, 1, 0, 0, 0, None, 1),
        (month_start, "city", "İzmir", None, 5, 9, 2575, 0, 600, 0),
        (month_start, "city", None, None, 2, 1, 0, 1, 600, 1),
        (month_start, "all", None, None, 7, 10, 2575, 1, 600, 1),
    ]


@example
def turnout_trend():
    polls = [
        poll(TWO_ENTRY_BALLOT, 0, {"A": 1}),
        poll(
            TWO_ENTRY_BALLOT,
            0,
            {"A": 2, "Guest": 1},
            created_at=make_timestamp(0, "07:00"),
        ),
    ]
    polls += [
        poll(TWO_ENTRY_BALLOT, 6, {"B": 1}),
        poll(TWO_ENTRY_BALLOT, 7, {}),
        poll(TWO_ENTRY_BALLOT, 0, {"A": 1}, branch_id=2),
    ]
    return {
        "polls": polls,
        "chat_users": [{"user_id": user, "branch_id": 1} for user in "ABCD"],
    }, [
        (1, make_date(0), 2, 4, 1, 0.25, 2, 2),
        (1, make_date(6), 1, 4, 1, 0.25, 3, 1.5),
        (1, make_date(7), 0, 4, 0, 0, 1, 0.5),
        (2, make_date(0), 1, 0, 0, None, 1, 1),
    ]


@example
def voter_retention():
    return {
        "polls": [
            poll(TWO_ENTRY_BALLOT, 0, {"A": 1}),
            poll(TWO_ENTRY_BALLOT, 6, {"B": 1}),
            poll(TWO_ENTRY_BALLOT, 14, {"A": 1, "C": 1}),
        ]
    }, [
        (make_date(0), 0, 2, 2, 1),
        (make_date(0), 1, 2, 0, 0),
        (make_date(0), 2, 2, 1, 0.5),
        (make_date(14), 0, 1, 1, 1),
    ]


@example
def ballot_repeats():
    polls = [
        poll([make_ballot_entry(1, dish)], on)
        for on, dish in ((0, "Köfte"), (1, "Mantı"), (5, "Pide"))
    ]
    newer_poll = poll(
        [make_ballot_entry(1, "Köfte"), make_ballot_entry(2)],
        1,
        created_at=make_timestamp(1, "07:00"),
    )
    return {"polls": [*polls, newer_poll]}, [
        (1, "menu-1", 3, 2, 1, 0.5),
        (1, "menu-2", 1, 1, 0, None),
    ]


@example
def ballot_coverage():
    history = [
        make_option("A", on=on, menu_slug=slug)
        for make_option in (main, side)
        for on in (0, 1)
        for slug in SLUGS[:2]
    ]
    ballot = [
        make_ballot_entry(1, menu_slug=CHEF),
        make_ballot_entry(2, menu_slug=MEAT),
    ]
    return {
        "menu_history": [*history, main("A", menu_slug=MEAT)],
        "polls": [poll(ballot)],
    }, [
        (1, make_date(0), 2, 2, 1, 1),
        (1, make_date(1), 2, 0, 2, 0),
    ]


@example
def open_poll_status():
    polls = [
        poll("[", 0),
        poll(TWO_ENTRY_BALLOT, 1, message_ts=None),
        poll(TWO_ENTRY_BALLOT, 2, message_ts=None),
    ]
    polls += [
        *(poll(TWO_ENTRY_BALLOT, on) for on in (3, 4, 5, 6)),
        poll(TWO_ENTRY_BALLOT, 7, {}),
    ]
    poll_message = {
        "branch_id": 1,
        "created_at": make_timestamp(2),
        "message_ts": "2.100",
        "posted_at": make_timestamp(2),
    }
    payloads = [read(4, payload='{"ok":false}'), read(5, "08:29:59"), read(6, "08:30")]
    return {
        "polls": polls,
        "poll_messages": [poll_message],
        "reaction_payloads": payloads,
    }, [
        (1, make_timestamp(0), make_date(0), None, None, "no_ballot"),
        (1, make_timestamp(1), make_date(1), None, None, "not_posted"),
        (1, make_timestamp(2), make_date(2), make_timestamp(2), None, "not_attached"),
        (1, make_timestamp(3), make_date(3), None, None, "not_read"),
        (1, make_timestamp(4), make_date(4), None, None, "reads_failed"),
        (
            1,
            make_timestamp(5),
            make_date(5),
            None,
            make_timestamp(5, "08:29:59"),
            "read_early",
        ),
        (1, make_timestamp(6), make_date(6), None, make_timestamp(6, "08:30"), "ready"),
    ]


MIXED_VOTE_TABLES = {
    "polls": [
        poll(
            [
                make_ballot_entry(1),
                make_ballot_entry(2, total_price=300),
                make_ballot_entry(3, default=True),
                make_ballot_entry(4),
            ]
        )
    ],
    "reaction_payloads": [
        read(one=[BOT, "A"], two=["A", "B", "Guest"], nine=["B", "C"], tada=["D"])
    ],
    "chat_users": [{"user_id": user, "branch_id": 1} for user in (BOT, *"ABCDE")],
}


@example
def ignored_reactions():
    return MIXED_VOTE_TABLES, [(1, make_timestamp(), 8, 1, 1, 2, 1, 3)]


@example
def portion_plan():
    return MIXED_VOTE_TABLES, [
        (1, make_timestamp(), 1, "menu-1", 1, 0, 275),
        (1, make_timestamp(), 2, "menu-2", 2, 0, 600),
        (1, make_timestamp(), 3, "menu-3", 0, 3, 825),
    ]


@example
def one_vote_drop_multi():
    return MIXED_VOTE_TABLES, [
        (1, make_timestamp(), "A", None, 2),
        (1, make_timestamp(), "B", 2, 1),
        (1, make_timestamp(), "Guest", 2, 1),
    ]


@example
def early_close_effect():
    events = [
        make_event(1, "07:29", "A"),
        make_event(2, "07:30", "B", "two"),
        make_event(3, "08:00", "C", "two"),
    ]
    return {
        "polls": [poll(TWO_ENTRY_BALLOT, 0), poll(TWO_ENTRY_BALLOT, 1)],
        "reaction_events": [*events, make_event(4, "08:30", "D")],
    }, [
        (1, make_timestamp(0), 1, 1, 3, 2, True),
        (1, make_timestamp(1), 0, 1, 0, 1, False),
    ]


@example
def feed_lateness():
    arrival_times = enumerate(["07:00", "07:00:00.5", "07:00:30", "08:00"])
    events = [
        make_event(event_id, "07:00", "A") | {"received_at": make_timestamp(0, at)}
        for event_id, at in arrival_times
    ]
    return {"reaction_events": events + events[-1:] * 2}, [
        (make_date(0), 4, 2, 1, 3600, 3600)
    ]


RETRIED_RUN_TABLES = {
    "branches": [branch()],
    "page_captures": [
        make_capture(1, "Meşgul", http_status=503),
        make_capture(2, "şube-1."),
        make_capture(3, "Şube-1."),
        make_capture(4, None, CHEF, http_status=None),
        make_capture(5, "", CHICKEN, http_status=399),
    ],
}


@example
def fetch_health():
    return RETRIED_RUN_TABLES, [(SITE, make_date(0), 3, 1, 1, 1)]


@example
def check_branch():
    return RETRIED_RUN_TABLES, [(2, 1, make_date(0), make_timestamp(), SITE)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a result future for each selected query. The inputs are tiny, so running them concurrently is faster."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in names
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda n: get_all_queries()[n](spark, data_dirs[n]).toArrow(), name
            )
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
