import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from noontable.domain import DEFAULT_SLUG, MAIN_GROUP
from noontable.operators import messages
from noontable.operators.ballots import (
    explode_ballot_entries,
    ballots_to_json,
    parse_poll_ballots,
)
from noontable.operators.compose import compose_ballots
from noontable.queries import polls
from noontable.sources.datasets import read_tables
from tests import brute_force
from tests.building import (
    SITE,
    SLUGS,
    branch,
    make_ballot_entry,
    load_rows,
    main,
    poll,
    side,
)
from tests.comparing import assert_matches_sql, assert_same_rows, sort_rows


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_ballot_entries_match_source_menus(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    menu_types = {row["menu_slug"]: row for row in load_rows(data_dir, "menu_types")}
    calories = brute_force.stored_calories(data_dir)
    menus = defaultdict(list)
    for row in brute_force.load_offered_rows(data_dir):
        menus[row["branch_id"], row["menu_date"], row["menu_slug"]].append(row)
    complete_keys = {
        key
        for key, rows in menus.items()
        if key[2] in menu_types and len({r["group_name"] for r in rows}) == 2
    }

    entries = polls.ballot_compose(spark, data_dir).collect()
    assert sorted(entry[:3] for entry in entries) == sorted(complete_keys)
    for entry in entries:
        rows = menus[entry[:3]]
        options = {
            (
                r["group_name"] == MAIN_GROUP,
                r["option_name"],
                r["option_id"],
                r["option_extra_price"] or 0,
            )
            for r in rows
        }
        assert {(True, *entry[7:10]), (False, *entry[10:13])} <= options
        base_price = min({r["menu_base_price"] for r in rows} - {None}, default=None)
        expected_total = (
            None
            if base_price is None
            else pytest.approx(
                base_price + entry.main_extra_price + entry.side_extra_price,
                abs=0.00501,
            )
        )
        assert entry.total_price == expected_total
        assert entry.menu_url == min(
            {r["menu_url"] for r in rows} - {None}, default=None
        )
        assert entry.approx_calories == sum(
            calories.get(dish) or 300 for dish in (entry.main_name, entry.side_name)
        )
        ballot_slugs = sorted(
            (slug for slug in menu_types if (*entry[:2], slug) in complete_keys),
            key=lambda s: menu_types[s]["type_order"],
        )
        assert ballot_slugs[entry.menu_index - 1] == entry.menu_slug
        assert entry.is_default == (
            entry.menu_slug
            == (DEFAULT_SLUG if DEFAULT_SLUG in ballot_slugs else ballot_slugs[0])
        )


def test_ballot_label_formatting(spark, make_dir):
    unpriced_fields = {"menu_slug": SLUGS[1], "menu_base_price": None}
    history = [
        main("Mantı", 765.5),
        side("%s Ayran", None),
        main("Tavuk", **unpriced_fields),
        side("", **unpriced_fields),
    ]
    lookup = [
        {"dish": "Mantı", "group_name": group, "approx_calories": kcal}
        for group, kcal in (("a", 1), ("b", 480))
    ]
    ballot_df = polls.ballot_compose(
        spark, make_dir(menu_history=history, calorie_lookup=lookup)
    )
    assert_same_rows(
        ballot_df.select("label", "is_default"),
        [
            ("1. 🍗 Chicken — Tavuk +  (?₺ · ~600 kcal)", False),
            ("2. 👨‍🍳 Chef's Choice — Mantı + %s Ayran (1040.5₺ · ~780 kcal)", True),
        ],
    )


def test_sampling_is_uniform_and_independent_despite_duplicate_rows(spark, make_dir):
    menu = [
        main("A"),
        main("A"),
        main("A", None),
        main("B"),
        main("C"),
        side("X"),
        side("Y"),
    ]
    history = [
        row | {"branch_id": branch_id} for branch_id in range(3_000) for row in menu
    ]
    ballots_df = polls.ballot_compose(spark, make_dir(menu_history=history))
    pair_counts = Counter(ballots_df.select("main_name", "side_name").collect())
    assert len(pair_counts) == 6 and all(
        430 < count < 570 for count in pair_counts.values()
    )


def test_sampling_depends_on_seed_but_not_row_order(spark, small_dir):
    menus_df, *lookup_dfs = read_tables(
        spark, small_dir, "menu_history", "menu_types", "calorie_lookup"
    )
    baseline = sort_rows(compose_ballots(menus_df, *lookup_dfs, seed=5))
    assert (
        sort_rows(
            compose_ballots(
                menus_df.union(menus_df).repartition(7), *lookup_dfs, seed=5
            )
        )
        == baseline
    )
    assert sort_rows(compose_ballots(menus_df, *lookup_dfs, seed=-6)) != baseline


def test_ballot_json_round_trip(spark, messy_dir):
    composed_df = polls.ballot_compose(spark, messy_dir)
    serialized_df = ballots_to_json(composed_df).selectExpr(
        "*", "timestamp(menu_date) AS created_at", "'1.0' AS message_ts"
    )
    assert_same_rows(
        explode_ballot_entries(serialized_df).select(composed_df.columns), composed_df
    )
    for row in serialized_df.collect():
        ballot = json.loads(row.menus)
        assert [entry["index"] for entry in ballot] == list(range(1, len(ballot) + 1))
        assert [entry.pop("default") for entry in ballot if "default" in entry] == [
            True
        ]
        assert {len(entry) for entry in ballot} == {10}


def test_parsing_keeps_first_entry_per_index_and_marks_one_default(spark, make_dir):
    poll_rows = [
        poll(
            [
                make_ballot_entry(3, default=True),
                make_ballot_entry(2, "First", default=True),
                make_ballot_entry(2, "Second"),
                make_ballot_entry("1"),
                make_ballot_entry(1),
            ]
        ),
        poll(
            [
                make_ballot_entry(5),
                make_ballot_entry(4),
                make_ballot_entry(5, default=True),
            ],
            on=1,
        ),
    ]
    assert_same_rows(
        polls.ballot_from_json(spark, make_dir(polls=poll_rows * 2)).select(
            "menu_index", "main_name", "is_default"
        ),
        [
            (1, "Main 1", False),
            (2, "First", True),
            (3, "Main 3", False),
            (4, "Main 4", True),
            (5, "Main 5", False),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_announcement_parts_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parts_df = polls.announcement_text(spark, data_dir).drop("message")
    assert_matches_sql(parts_df.toArrow(), "announcement_parts", data_dir)


def test_announcement_section_order_and_motivational_message_rotation(spark, make_dir):
    poll_rows = [
        poll(
            [make_ballot_entry(1), make_ballot_entry(2, default=True)],
            on=day,
            branch_id=1 + day % 2,
        )
        for day in range(7)
    ]
    announcements = polls.announcement_text(
        spark, make_dir(polls=poll_rows, branches=[branch(1)])
    ).collect()
    for row in announcements:
        heading, motivation, *labels, invitation, note, deadline = filter(
            None, row.message.split("\n")
        )
        assert (heading, labels, note) == (
            row.heading,
            ["1. Lunch 1", "2. Lunch 2"],
            messages.CALORIE_NOTE,
        )
        assert (
            motivation
            == f'"{messages.MOTIVATIONAL_MESSAGES[row.motivation_number - 1]}"'
        )
        assert "11:30" in deadline and "🍲 Type 2" in deadline
        assert (
            invitation.count(f"<{SITE}|menüye git>")
            == row.message.count("http")
            == (row.branch_id == 1)
        )
    assert len({row.message.split("\n")[1] for row in announcements}) == 7


def test_announcement_accepts_custom_deadline_and_motivational_messages(
    spark, make_dir
):
    polls_df, branches_df = read_tables(
        spark, make_dir(polls=[poll([make_ballot_entry(1)])]), "polls", "branches"
    )
    ballots_df = parse_poll_ballots(polls_df, messages.ANNOUNCEMENT_FIELDS)
    lines = (
        messages.announcements(ballots_df, branches_df, dt.time(9, 5), ["Tek", "Çift"])
        .first()
        .message.split("\n")
    )
    assert lines[1] == '"Çift"' and "09:05" in lines[-1]
