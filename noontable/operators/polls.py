"""Query polls and parse the votes stored with collected polls."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import POLL_KEY
from noontable.functions.evaluation import evaluate_once
from noontable.functions.json import parse_json_array_sql
from noontable.operators.ballots import distinct_polls, with_ballot
from noontable.operators.tally import ORDER_FIELDS, entry_sql, orders, with_votes

VOTE_FIELDS = ("menu_slug", "main_name", "side_name", "total_price", "approx_calories")


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return each branch's latest poll and latest open poll, flagging the open one as stale if a newer poll exists."""
    poll_sql = "struct(created_at, menu_date, message_ts)"
    return (
        polls.selectExpr(
            *POLL_KEY, "menu_date", "message_ts", "updated_at IS NULL AS is_open"
        )
        .distinct()
        .groupBy("branch_id")
        .agg(
            F.expr(f"max({poll_sql}) AS latest"),
            F.expr(f"max({poll_sql}) FILTER (WHERE is_open) AS open"),
            F.count_if("is_open").alias("open_polls"),
        )
        .selectExpr(
            "branch_id",
            *(
                f"{prefix}.{column} AS {prefix}_{column}"
                for prefix in ("latest", "open")
                for column in ("created_at", "menu_date", "message_ts")
            ),
            "open_polls",
            "coalesce(open.created_at < latest.created_at, false) AS open_is_stale",
        )
    )


def count_responses(polls: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Tally each poll row from its stored `responses`, without a shuffle.

    `responses` is parsed into an array of (`user_id`, `choice_index`), or null if parsing fails. `voters`
    holds the valid responses deduplicated by user, keeping each user's lowest index that is on the ballot.
    """
    valid_responses_sql = """sort_array(filter(coalesce(responses, array()),
        r -> r.user_id IS NOT NULL AND array_contains(indexes, r.choice_index)))"""
    unique_voters_sql = (
        "filter(voters, (r, i) -> i = 0 OR r.user_id != voters[i - 1].user_id)"
    )
    parsed_polls = (
        with_ballot(polls, fields)
        .withColumn(
            "responses",
            evaluate_once(
                parse_json_array_sql(
                    "responses", "user_id: string, choice_index: bigint"
                )
            ),
        )
        .withColumn("indexes", evaluate_once("ballot.menu_index"))
        .withColumn("voters", F.expr(valid_responses_sql))
        .withColumn("voters", evaluate_once(unique_voters_sql))
        .drop("indexes")
    )
    return with_votes(
        parsed_polls,
        "size(voters) - size(array_remove(voters.choice_index, e.menu_index))",
    )


def get_collected_ballots(polls: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return one tallied row per distinct collected poll with a non-empty ballot.

    Polls whose responses cannot be parsed have `is_readable` set to false and no votes.
    """
    collected_polls = distinct_polls(
        polls.filter("updated_at IS NOT NULL"), "menu_date", "menus", "responses"
    )
    tallied_polls = count_responses(collected_polls, fields).filter("size(ballot) > 0")
    return tallied_polls.withColumn("is_readable", F.isnotnull("responses")).drop(
        "responses"
    )


def get_collected_polls(polls: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return the rows of `get_collected_ballots` with parseable responses, and therefore a known outcome."""
    return (
        get_collected_ballots(polls, fields).filter("is_readable").drop("is_readable")
    )


def order_history(polls: DataFrame) -> DataFrame:
    """Derive the order for each collected poll, since the poll table stores votes but no winner."""
    return orders(get_collected_polls(polls, ORDER_FIELDS))


def explode_votes(collected_polls: DataFrame) -> DataFrame:
    """Explode the output of `get_collected_polls` to one row per voter, with `user_id` and the chosen `entry`."""
    return collected_polls.selectExpr("*", "inline(voters)").withColumn(
        "entry", F.expr(entry_sql("choice_index"))
    )


def stored_votes(polls: DataFrame, fields: Iterable[str] = VOTE_FIELDS) -> DataFrame:
    """Return one row per collected poll and voter, with the given `fields` of the chosen entry."""
    return explode_votes(get_collected_polls(polls, fields)).selectExpr(
        *POLL_KEY,
        "user_id",
        "menu_date",
        "choice_index AS menu_index",
        *(f"entry.{name}" for name in fields),
    )
