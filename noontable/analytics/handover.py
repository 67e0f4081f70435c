"""Reports on records that stall or are dropped between the daily jobs, which share state only through tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import (
    BRANCH_DAY_KEY,
    CLOSING_TIME,
    CLOSING_ZONE,
    MENU_DAY_KEY,
    MESSAGE_KEY,
    POLL_KEY,
)
from noontable.functions.dates import make_zoned_timestamp
from noontable.operators import reactions, tally
from noontable.operators.ballots import distinct_polls, parse_poll_ballots, with_ballot
from noontable.operators.offers import get_offered_dishes
from noontable.operators.skew import lookup_join, broadcast_join_if_small


def compute_ballot_coverage(
    menus: DataFrame, menu_types: DataFrame, polls: DataFrame
) -> DataFrame:
    """Compare the menus offered in each branch-day's snapshot with the menus on that day's ballots.

    A menu is offered if it is tracked and has a named main and side. `left_out` counts offered menus
    missing from the ballots, and `not_offered` counts ballot menus that could not be ordered.
    """
    offered_dishes = broadcast_join_if_small(
        get_offered_dishes(menus), menu_types, "menu_slug", "left_semi"
    )
    ballot_menus = parse_poll_ballots(polls, ("menu_slug",)).selectExpr(
        *BRANCH_DAY_KEY, "explode(ballot.menu_slug) AS menu_slug"
    )
    return (
        offered_dishes.select(*MENU_DAY_KEY, "is_main")
        .unionByName(
            ballot_menus.filter("menu_slug IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy(*MENU_DAY_KEY)
        .agg(
            F.expr("coalesce(min(is_main) != max(is_main), false) AS is_offered"),
            F.expr("bool_or(is_main IS NULL) AS is_listed"),
        )
        .filter("is_offered OR is_listed")
        .groupBy(*BRANCH_DAY_KEY)
        .agg(
            F.expr("count_if(is_offered) AS offered_menus"),
            F.expr("count_if(is_listed) AS ballot_menus"),
            F.expr("count_if(NOT is_listed) AS left_out"),
            F.expr("count_if(NOT is_offered) AS not_offered"),
        )
    )


def open_poll_status(
    polls: DataFrame, receipts: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return each open poll's first pending step, or 'ready' if it can be collected.

    'read_early' means that the latest successful fetch predates the deadline, so a tally could miss votes.
    """
    open_polls = with_ballot(
        distinct_polls(
            polls.filter("updated_at IS NULL"), "menu_date", "message_ts", "menus"
        ),
        (),
    )
    latest_posts = receipts.groupBy(*POLL_KEY).agg(
        F.max("posted_at").alias("posted_at")
    )
    latest_attempts = payloads.groupBy(*MESSAGE_KEY).agg(
        F.max("fetched_at").alias("tried_at")
    )
    latest_valid_fetches = reactions.get_latest_fetch_times(
        reactions.parse_valid_payloads(payloads)
    ).withColumnRenamed("fetched_at", "read_at")
    for step_times, join_keys in (
        (latest_posts, POLL_KEY),
        (latest_attempts, MESSAGE_KEY),
        (latest_valid_fetches, MESSAGE_KEY),
    ):
        open_polls = lookup_join(open_polls, step_times, join_keys, "left")
    return open_polls.withColumn(
        "deadline", make_zoned_timestamp("menu_date", CLOSING_TIME, CLOSING_ZONE)
    ).selectExpr(
        *POLL_KEY,
        "menu_date",
        "posted_at",
        "read_at",
        """CASE WHEN size(ballot) = 0 THEN 'no_ballot'
                WHEN message_ts IS NULL AND posted_at IS NULL THEN 'not_posted'
                WHEN message_ts IS NULL THEN 'not_attached'
                WHEN tried_at IS NULL THEN 'not_read'
                WHEN read_at IS NULL THEN 'reads_failed'
                WHEN read_at < deadline THEN 'read_early'
                ELSE 'ready' END AS status""",
    )


def classify_reactions(
    polls: DataFrame, payloads: DataFrame, bots: DataFrame
) -> DataFrame:
    """Count each open poll's reactions by outcome: a valid vote, or the first rule that excludes the reaction."""
    user_reactions = (
        reactions.get_active_reactions(reactions.parse_latest_payloads(payloads))
        .groupBy(*MESSAGE_KEY, "user_id")
        .agg(
            F.count("*").alias("taps"),
            F.sort_array(
                F.collect_set(reactions.parse_emoji_number().cast("bigint"))
            ).alias("numbers"),
        )
    )
    patterns = tally.aggregate_selection_patterns(
        broadcast_join_if_small(
            user_reactions,
            bots.selectExpr("user_id", "true AS is_bot"),
            "user_id",
            "left",
        ),
        MESSAGE_KEY,
        people="count_if(is_bot IS NULL)",
        reactions="sum(taps)",
        by_bots="sum(if(is_bot, taps, 0))",
        other_emoji="sum(if(is_bot, 0, taps - size(numbers)))",
    )
    choice_metrics = {
        "reactions": "c.pattern.reactions",
        "by_bots": "c.pattern.by_bots",
        "other_emoji": "c.pattern.other_emoji",
        "off_ballot": "c.pattern.people * (size(c.pattern.numbers) - size(c.chosen))",
        "extra_choices": "c.pattern.people * greatest(size(c.chosen) - 1, 0)",
    }
    total_exprs = (
        f"aggregate(choices, 0L, (total, c) -> total + {sql}) AS {name}"
        for name, sql in choice_metrics.items()
    )
    tallied_polls = tally.count_lowest(
        tally.get_open_ballots(polls, ()).join(patterns, MESSAGE_KEY)
    )
    return tallied_polls.selectExpr(*POLL_KEY, *total_exprs, "total_votes")
