"""Audit stored polls for internal consistency and reconcile them with the menu history and the event feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import (
    BRANCH_DAY_KEY,
    MAIN_GROUP,
    MENU_DAY_KEY,
    MESSAGE_KEY,
    POLL_KEY,
    SIDE_GROUP,
)
from noontable.functions.evaluation import evaluate_once
from noontable.functions.json import parse_json_array_sql
from noontable.functions.numbers import to_two_decimals
from noontable.operators import reactions
from noontable.operators.ballots import distinct_polls, parse_poll_ballots
from noontable.operators.polls import count_responses
from noontable.operators.skew import lookup_join
from noontable.operators.tally import entry_sql
from noontable.sources.scratch import materialize

PRICE_TOLERANCE = 0.005


def _resolve_snapshot_dates(polls: DataFrame, menus: DataFrame) -> DataFrame:
    """Return each branch-day's as-of `snapshot_date`: the branch's latest snapshot on or before that day."""
    as_of_window = Window.partitionBy("branch_id").orderBy("menu_date")
    return (
        menus.selectExpr(*BRANCH_DAY_KEY, "menu_date AS snapshot_date")
        .unionByName(polls.select(*BRANCH_DAY_KEY), allowMissingColumns=True)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(F.max("snapshot_date").alias("snapshot_date"))
        .withColumn("snapshot_date", F.max("snapshot_date").over(as_of_window))
    )


def _get_min_option_prices(menus: DataFrame) -> DataFrame:
    """Return the minimum prices of each menu-day's mains and sides, collapsing all other options into one row."""
    course_sql = f"CASE group_name WHEN '{MAIN_GROUP}' THEN 'main' WHEN '{SIDE_GROUP}' THEN 'side' END"
    return (
        menus.withColumn("course", F.expr(course_sql))
        .groupBy(
            *MENU_DAY_KEY,
            "is_available",
            "course",
            F.expr("if(course IS NULL, NULL, option_id) AS option_id"),
        )
        .agg(
            F.min("menu_base_price").alias("base_price"),
            F.expr("min(coalesce(option_extra_price, 0)) AS surcharge"),
        )
    )


def audit_ballot_prices(polls: DataFrame, menus: DataFrame) -> DataFrame:
    """Validate each ballot entry's options and price against the menu snapshot as of the poll date."""
    prices = materialize(_get_min_option_prices(menus))
    ballots = materialize(
        parse_poll_ballots(
            polls, ("menu_slug", "main_option_id", "side_option_id", "total_price")
        )
    )
    entries = lookup_join(
        ballots, _resolve_snapshot_dates(ballots, prices), BRANCH_DAY_KEY
    ).selectExpr("*", "inline(ballot)")

    menu_key = ["branch_id", "snapshot_date", "menu_slug"]
    available_prices = prices.filter("is_available").withColumnRenamed(
        "menu_date", "snapshot_date"
    )
    listed_menus = available_prices.groupBy(*menu_key).agg(
        F.min("base_price").alias("base_price"), F.lit(True).alias("is_listed")
    )
    entries = lookup_join(entries, listed_menus, menu_key, "left")
    for course in ("main", "side"):
        surcharges = available_prices.filter(F.col("course") == course).selectExpr(
            *menu_key,
            f"option_id AS {course}_option_id",
            f"surcharge AS {course}_surcharge",
        )
        entries = entries.join(surcharges, [*menu_key, f"{course}_option_id"], "left")

    expected_price = to_two_decimals(
        F.expr("base_price + main_surcharge + side_surcharge")
    )
    return entries.withColumn("expected_price", expected_price).selectExpr(
        *POLL_KEY,
        "menu_index",
        "snapshot_date",
        "total_price",
        "expected_price",
        f"""CASE WHEN is_listed IS NULL THEN 'no_menu'
                 WHEN main_surcharge IS NULL OR side_surcharge IS NULL THEN 'option_missing'
                 WHEN total_price IS NULL OR expected_price IS NULL THEN 'no_price'
                 WHEN round(abs(total_price - expected_price), 8) > {PRICE_TOLERANCE} THEN 'price_differs'
                 ELSE 'ok' END AS status""",
    )


def audit_poll_results(polls: DataFrame) -> DataFrame:
    """Check that each collected poll's tally matches its responses and that no user is counted twice."""
    counted_polls = count_responses(
        distinct_polls(
            polls.filter("updated_at IS NOT NULL"), "menus", "responses", "tally"
        )
    )
    return counted_polls.withColumn(
        "tally",
        evaluate_once(parse_json_array_sql("tally", "index: bigint, votes: bigint")),
    ).selectExpr(
        *POLL_KEY,
        "bigint(array_size(responses)) AS response_count",
        "aggregate(tally, 0L, (total, t) -> total + coalesce(t.votes, 0)) AS tally_total",
        "total_votes AS valid_votes",
        f"""CASE WHEN responses IS NULL OR tally IS NULL OR size(ballot) = 0 THEN 'unreadable'
                 WHEN size(array_compact(responses.user_id))
                      > size(array_compact(array_distinct(responses.user_id))) THEN 'double_vote'
                 WHEN size(responses) > total_votes THEN 'invalid_response'
                 WHEN sort_array(tally.index) != ballot.menu_index THEN 'tally_incomplete'
                 WHEN exists(tally, t -> coalesce(t.votes, 0) != {entry_sql("t.index")}.votes) THEN 'tally_differs'
                 ELSE 'ok' END AS status""",
    )


def reconcile_reactions(payloads: DataFrame, events: DataFrame) -> DataFrame:
    """Return the reactions that differ between a message's latest payload and the event feed as of that fetch."""
    reaction_key = [*MESSAGE_KEY, "emoji_name", "user_id"]
    valid_payloads = materialize(reactions.parse_valid_payloads(payloads))
    payload_reactions = reactions.explode_reactions(
        reactions.filter_latest_fetches(valid_payloads)
    ).selectExpr(*reaction_key, "true AS is_listed")
    event_reactions = (
        lookup_join(
            reactions.get_reaction_actions(events),
            reactions.get_latest_fetch_times(valid_payloads),
            MESSAGE_KEY,
        )
        .filter("ts <= fetched_at")
        .selectExpr(*reaction_key, "false AS is_listed", "action_order")
    )
    return (
        payload_reactions.unionByName(event_reactions, allowMissingColumns=True)
        .filter("emoji_name IS NOT NULL AND user_id IS NOT NULL")
        .groupBy(*reaction_key)
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.max("action_order").alias("last"),
        )
        .filter("is_listed != coalesce(last.is_add, false)")
        .selectExpr(
            *reaction_key,
            "if(is_listed, 'payload_only', 'events_only') AS found_in",
            "last.ts AS last_event_at",
        )
    )
