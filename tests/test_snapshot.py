from collections import defaultdict
from functools import cache
from pathlib import Path

import pytest

from noontable.domain import BREAD_GROUP, MAIN_GROUP, SIDE_GROUP
from noontable.operators.checks import CheckFailed, validate_menus
from noontable.plans.calories import import_lookup, rebuild_calories
from noontable.plans.menus import import_history, load_snapshot
from noontable.queries import menu_reports, menus
from noontable.sources.datasets import read_scrape_tables, read_table, read_tables
from tests import brute_force
from tests.building import (
    SITE,
    SLUGS,
    branch,
    make_capture,
    card_html,
    make_date,
    make_group_html,
    load_rows,
    main,
    side,
    make_valid_run,
)
from tests.comparing import assert_same_rows

get_expected_results = cache(brute_force.scrape_results)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        menus.menu_cards_extract,
        menus.option_groups_extract,
        menus.menu_options_extract,
        menus.target_cards,
        menus.menu_availability,
        menus.capture_validate,
        menus.menu_snapshot,
    ],
)
def test_matches_brute_force(spark, data_dir, query):
    expected = get_expected_results(data_dir)[query.__name__]
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_messy_captures_cover_every_status(messy_dir):
    assert (
        len({row[3] for row in get_expected_results(messy_dir)["capture_validate"]})
        == 7
    )
    assert (
        len({row[5] for row in get_expected_results(messy_dir)["menu_availability"]})
        == 4
    )


def test_load_overwrites_only_branch_days_in_snapshot(spark, data_dir):
    snapshot = get_expected_results(data_dir)["menu_snapshot"]
    snapshot_keys = {row[:2] for row in snapshot}
    history = [tuple(row.values()) for row in load_rows(data_dir, "menu_history")]
    retained_rows = [row for row in history if row[:2] not in snapshot_keys]
    assert len(retained_rows) < len(history)
    assert_same_rows(
        menus.snapshot_replace_day(spark, data_dir), retained_rows + snapshot
    )


def test_rescrape_changes_match_brute_force(spark, data_dir):
    def aggregate_by_menu(rows):
        grouped = defaultdict(list)
        for row in rows:
            grouped[row["branch_id"], row["menu_date"], row["menu_slug"]].append(row)
        return {
            key: (
                min({row["menu_base_price"] for row in rows} - {None}, default=None),
                any(row["is_available"] for row in rows),
                {row["option_id"] for row in rows} - {None},
            )
            for key, rows in grouped.items()
        }

    history = load_rows(data_dir, "menu_history")
    stored = aggregate_by_menu(history)
    rescraped = aggregate_by_menu(
        dict(zip(history[0], row))
        for row in get_expected_results(data_dir)["menu_snapshot"]
    )
    common_branch_days = {key[:2] for key in stored} & {key[:2] for key in rescraped}
    expected = []
    for key in filter(lambda key: key[:2] in common_branch_days, stored | rescraped):
        old, new = (
            version.get(key, (None, None, set())) for version in (stored, rescraped)
        )
        change_type = (
            "added"
            if key not in stored
            else (
                "removed"
                if key not in rescraped
                else "same" if old == new else "changed"
            )
        )
        expected.append(
            (
                *key,
                change_type,
                old[0],
                new[0],
                old[1],
                new[1],
                len(new[2] - old[2]),
                len(old[2] - new[2]),
            )
        )
    assert_same_rows(menu_reports.rescrape_changes(spark, data_dir), expected)


def test_marks_redirected_and_bread_only_menus_unavailable_and_skips_empty_groups(
    spark, make_dir
):
    captures = [
        make_capture(1, "Şube-1." + "".join(map(card_html, SLUGS))),
        make_capture(2, make_group_html(MAIN_GROUP, "Köfte"), SLUGS[0], final_url=SITE),
        make_capture(3, make_group_html(BREAD_GROUP, "Pide"), SLUGS[1]),
        make_capture(4, make_group_html(MAIN_GROUP), SLUGS[2]),
    ]
    snapshot_df = menus.menu_snapshot(
        spark, make_dir(page_captures=captures, branches=[branch()])
    )
    assert_same_rows(
        snapshot_df.select(
            "menu_slug", "is_available", "group_choose", "option_extra_price"
        ),
        [(SLUGS[0], False, None, None), (SLUGS[1], False, None, None)],
    )


def test_product_page_with_null_slug_matches_no_menu(spark, make_dir):
    landing_page, product_page = make_valid_run(1, "Köfte")
    data_dir = make_dir(
        page_captures=[landing_page, product_page | {"menu_slug": None}],
        branches=[branch()],
    )
    assert [row[3:] for row in menus.capture_validate(spark, data_dir).collect()] == [
        ("bad_product", 2, 1)
    ]


def test_single_day_load_is_idempotent(spark, store, make_dir):
    history = [
        main("Eski"),
        main("Eski 2"),
        main("Komşu", branch_id=2),
        main("Yarın", on=1),
    ]
    captures = [
        *make_valid_run(1, "Yeni"),
        make_capture(3, "başka şube", branch_id=2),
        *make_valid_run(4, "Erken", on=1),
    ]
    data_dir = make_dir(
        menu_history=history, page_captures=captures, branches=[branch(1), branch(2)]
    )
    import_history(store, read_table(spark, data_dir, "menu_history"))
    for _ in range(2):
        load_snapshot(store, *read_scrape_tables(spark, data_dir), days=[make_date(0)])
        assert_same_rows(
            store.menus.read().select("option_name"),
            [("Yeni",), ("Cacık",), ("Komşu",), ("Yarın",)],
        )
        assert_same_rows(
            store.rejected_runs.read().select("branch_id", "status"),
            [(2, "wrong_branch")],
        )
    assert Path(store.menus.data.path, f"menu_date={make_date(0)}").is_dir()


def test_validate_menus_raises_on_invalid_rows(spark, make_dir):
    data_dir = make_dir(
        menu_history=[main("Köfte", menu_id=None), main("Köfte", menu_slug="yeni-menu")]
    )
    with pytest.raises(
        CheckFailed, match="'null_menu_id': 1, 'untracked_menu_slug': 1"
    ):
        validate_menus(*read_tables(spark, data_dir, "menu_history", "menu_types"))


def test_rebuild_calories_overwrites_lookup_in_sorted_order_and_reports_null_names(
    spark, store, make_dir
):
    data_dir = make_dir(
        menu_history=[
            side("Ayran"),
            main("Mantı"),
            main("Mantı", on=3),
            main("Humus"),
            main(None),
        ],
        calorie_lookup=[
            {"dish": "Eski", "group_name": MAIN_GROUP, "approx_calories": 1}
        ],
    )
    import_lookup(store, read_table(spark, data_dir, "calorie_lookup"))
    rebuild_calories(store, read_table(spark, data_dir, "menu_history"))
    assert store.calories.read().collect() == [
        (make_date(0), "Humus", MAIN_GROUP, 200),
        (make_date(3), "Mantı", MAIN_GROUP, 480),
        (make_date(0), "Ayran", SIDE_GROUP, 100),
    ]
    assert store.calorie_checks.read().filter("NOT passed").select(
        "column_name", "null_rows"
    ).collect() == [("dish", 1)]
