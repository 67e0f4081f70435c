"""Test the physical plan properties that determine whether a query scales on a cluster."""

import json
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from noontable.analytics.combinations import PRICE_QUANTILES
from noontable.operators import skew
from noontable.operators.compose import compose_ballots
from noontable.operators.pages import with_branch_check
from noontable.operators.skew import first_per_key, lookup_join, tiled_join
from noontable.plans.menus import import_history
from noontable.queries import menu_reports, menus, polls, votes
from noontable.sources.datasets import (
    LANDING_PARTITION_EXPRS,
    append_to_source,
    read_for_polls,
    read_table,
    read_tables,
)
from tests.building import (
    append_source_file,
    make_capture,
    make_date,
    make_ballot_entry,
    make_timestamp,
    main,
    poll,
    read,
    side,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    get_scanned_columns,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    rotation_df = menu_reports.dish_rotation(spark, small_dir)
    assert get_scanned_columns(rotation_df) == {
        "branch_id",
        "menu_date",
        "is_available",
        "group_name",
        "option_name",
    }
    assert "EqualTo(is_available,true), In(group_name" in get_query_plan(rotation_df)
    tally_df = votes.vote_tally(spark, small_dir)
    assert not get_scanned_columns(tally_df) & {"responses", "tally", "summary"}
    assert "PushedFilters: [IsNull(updated_at)" in get_query_plan(tally_df)


def test_compose_ballots_for_one_day_prunes_partitions(spark, store, make_dir):
    data_dir = make_dir(menu_history=[main("Köfte", on=day) for day in range(3)])
    import_history(store, read_table(spark, data_dir, "menu_history"))
    ballots_df = compose_ballots(
        store.menus.read([make_date(1)]),
        *read_tables(spark, data_dir, "menu_types", "calorie_lookup"),
    )
    assert re.search(
        rf"PartitionFilters: .*= {make_date(1)}", get_query_plan(ballots_df)
    )


@pytest.mark.parametrize(
    "query, parses",
    [
        (menus.menu_cards_extract, 1),
        (menus.menu_options_extract, 1),
        (menus.target_cards, 1),
        (menus.menu_availability, 2),
    ],
)
def test_each_page_type_is_parsed_once(spark, small_dir, query, parses):
    assert get_query_plan(query(spark, small_dir)).count("read_pages(") == parses


@pytest.mark.parametrize(
    "query",
    [
        polls.ballot_from_json,
        votes.poll_winner,
        votes.stored_votes,
        votes.order_history,
    ],
)
def test_ballot_is_parsed_once_after_deduplication(spark, set_conf, small_dir, query):
    set_conf(NO_BROADCAST_CONF)
    operators = get_query_plan(query(spark, small_dir)).split("\n\n")
    (parse_step,) = [
        step
        for step, text in enumerate(operators)
        if "from_json" in text and "StructField(default," in text
    ]
    partial_agg_step, final_agg_step = [
        step for step, text in enumerate(operators) if re.search(r"Keys .*menus#", text)
    ]
    assert partial_agg_step < final_agg_step < parse_step


def test_reading_one_day_lists_only_its_landing_partition(
    spark, store, make_dir, tmp_path
):
    message_fields = [
        {"message_ts": f"{make_timestamp(day).timestamp():.6f}"} for day in range(3)
    ]
    source_dir = make_dir(
        polls=[
            poll([make_ballot_entry(1)], day) | message_fields[day] for day in range(3)
        ],
        page_captures=[make_capture(day, "", on=day) for day in range(3)],
        poll_messages=[
            {"branch_id": 1, "created_at": make_timestamp(day)} | message_fields[day]
            for day in range(3)
        ],
        reaction_payloads=[read(day + 1) | message_fields[day] for day in range(3)],
    )
    landing_dir = str(tmp_path)
    day_polls_df = read_table(spark, source_dir, "polls").filter(
        F.col("menu_date") == make_date(1)
    )
    for name in LANDING_PARTITION_EXPRS:
        append_to_source(read_table(spark, source_dir, name), landing_dir, name)
    pruned_dfs = [
        read_for_polls(landing_dir, name, day_polls_df)
        for name in ("poll_messages", "reaction_payloads")
    ]
    for df in (
        read_table(spark, landing_dir, "page_captures", [make_date(1)]),
        *pruned_dfs,
    ):
        assert {Path(file).parent.name for file in df.inputFiles()} == {
            f"day={make_date(1)}"
        } and df.count() == 1
    assert read_table(spark, landing_dir, "page_captures", [make_date(9)]).isEmpty()

    append_source_file(landing_dir, "reaction_payloads", [read(7)])
    assert read_table(spark, landing_dir, "reaction_payloads").count() == 4
    assert read_for_polls(landing_dir, "reaction_payloads", day_polls_df).count() == 2


@pytest.mark.parametrize(
    "query", [votes.vote_tally, votes.poll_summary, votes.poll_winner]
)
def test_vote_counts_avoid_collect_list_on_user_ids(spark, small_dir, query):
    collect_list_exprs = re.findall(
        r"collect_list\([^)]*", get_query_plan(query(spark, small_dir))
    )
    assert collect_list_exprs and not any(
        "user_id" in expr for expr in collect_list_exprs
    )


def test_voters_of_skewed_message_are_range_partitioned_and_concatenated_in_order(
    spark, set_conf, make_dir, monkeypatch
):
    monkeypatch.setattr(skew, "JOINED_ROWS", 1_000)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    user_ids = [f"U{n}" for n in range(3_000)]
    data_dir = make_dir(
        polls=[poll([make_ballot_entry(1), make_ballot_entry(2)])],
        reaction_payloads=[read(one=user_ids, two=user_ids[::2])],
    )
    results_df = votes.results_to_json(spark, data_dir)
    assert re.search(
        r"rangepartitioning\(branch_id.*created_at.*user_id", get_query_plan(results_df)
    )
    assert [
        response["user_id"] for response in json.loads(results_df.first().responses)
    ] == sorted(user_ids)
    assert votes.vote_tally_drop_multi(
        spark, data_dir
    ).first().dropped_users == ",".join(sorted(user_ids[::2]))


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert re.search(
        r"row_number\(\), 1, Partial", get_query_plan(first_per_key(df, ["key"], "id"))
    )


def test_lookup_join_splits_hot_key_when_joining_an_aggregate(spark, set_conf):
    set_conf(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(joined_df)


def test_lookup_table_is_broadcast_only_below_file_size_threshold(
    spark, set_conf, tmp_path, monkeypatch
):
    set_conf(NO_BROADCAST_CONF)
    folder = tmp_path / "with space"
    folder.mkdir()
    data_dir = write_tables(folder, menu_history=[main("Köfte")])
    broadcast_df = menus.day_options(spark, data_dir)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 10)
    shuffled_df = menus.day_options(spark, data_dir)
    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


def test_pages_are_scanned_once_when_branches_are_broadcast(
    spark, set_conf, messy_dir, monkeypatch
):
    set_conf(NO_BROADCAST_CONF)
    tables = read_tables(spark, messy_dir, "page_captures", "branches")
    broadcast_df = with_branch_check(*tables)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 10)
    shuffled_df = with_branch_check(*tables)
    assert get_query_plan(broadcast_df).count(
        "html:string"
    ) == 1 and "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


def test_pareto_frontier_of_large_menu_keeps_rounding_ties(spark, make_dir):
    rng = Random(5)
    history = [
        make_row(f"Yemek {n}", n % 7 + rng.randrange(16) / 1_024)
        for make_row in (main, side)
        for n in range(400)
    ]
    lookup = [
        {
            "dish": f"Yemek {n}",
            "group_name": "",
            "approx_calories": 500 - n % 7 * (n % 3),
        }
        for n in range(400)
    ]
    data_dir = make_dir(menu_history=history, calorie_lookup=lookup)
    frontier_df = menu_reports.price_calorie_frontier(spark, data_dir)
    assert_matches_sql(frontier_df.toArrow(), "price_calorie_frontier", data_dir)


def test_approx_quantiles_of_large_menu_are_actual_prices_within_rank_tolerance(
    spark, make_dir
):
    rng = Random(4)
    main_prices, side_prices = (
        [rng.choice([25, rng.randrange(40_000) / 4]) for _ in range(size)]
        for size in (1_500, 1_100)
    )
    courses = (main, main_prices), (side, side_prices)
    history = [
        make_row(str(n), price)
        for make_row, prices in courses
        for n, price in enumerate(prices)
    ]
    (row,) = menu_reports.approx_price_quantiles(
        spark, make_dir(menu_history=history)
    ).collect()
    prices = sorted(
        275 + main_price + side_price
        for main_price in main_prices
        for side_price in side_prices
    )
    assert row.combination_count == len(prices)
    for name, quantile in PRICE_QUANTILES.items():
        assert (
            row[name]
            in prices[
                int(quantile * len(prices))
                - 1 : int((quantile + 0.004) * len(prices))
                + 1
            ]
        )


def test_dish_pairings_count_every_bit_across_multiple_bitmaps(spark, make_dir):
    rng = Random(6)
    days = [*range(150), *range(-20_200, -20_100)]
    history = [
        make_row(rng.choice("ABCDEF"), on=day)
        for day in days
        for make_row in rng.choices([main, side], k=4)
    ]
    data_dir = make_dir(menu_history=history)
    assert_matches_sql(
        menu_reports.dish_pairings(spark, data_dir).toArrow(), "dish_pairings", data_dir
    )


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {alias}")
        for alias in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)
