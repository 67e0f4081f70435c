"""Queries that derive tallies, winners and result messages from reactions and stored responses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from noontable.domain import POLL_KEY
from noontable.operators import messages, polls, reactions, tally
from noontable.sources.datasets import read_table, read_tables


def _load_ballots_and_selections(
    spark: SparkSession, data_dir: str, fields: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    stored_polls, payloads, bots = read_tables(
        spark, data_dir, "polls", "reaction_payloads", "bots"
    )
    return tally.get_open_ballots(
        stored_polls, fields
    ), reactions.get_latest_selections(payloads, bots)


def _tally_open_polls(
    spark: SparkSession, data_dir: str, fields: Iterable[str]
) -> DataFrame:
    return tally.count_reactions(*_load_ballots_and_selections(spark, data_dir, fields))


def reactions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per message, emoji and user from each message's latest valid payload."""
    return reactions.get_active_reactions(
        reactions.parse_latest_payloads(
            read_table(spark, data_dir, "reaction_payloads")
        )
    )


def reaction_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menus that each user reacted to in open polls."""
    return tally.explode_reaction_choices(
        *_load_ballots_and_selections(spark, data_dir, ("menu_slug",))
    )


def poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vote per user and open poll, with the user's display name."""
    return tally.responses(
        *_load_ballots_and_selections(spark, data_dir, ("label",)),
        read_table(spark, data_dir, "chat_users")
    )


def vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes for every menu in every open poll, including menus with no votes."""
    return tally.explode_tally(
        _tally_open_polls(spark, data_dir, ("menu_slug", "label"))
    )


def vote_tally_drop_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally votes excluding users who chose multiple menus, and report whether the winner changes."""
    return tally.tally_without_multi_voters(
        *_load_ballots_and_selections(spark, data_dir, ())
    )


def one_vote_drop_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's vote per open poll, discarding the votes of users who chose multiple menus."""
    return tally.get_single_choice_votes(
        *_load_ballots_and_selections(spark, data_dir, ())
    )


def results_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and tally that collecting each open poll would store, as a dry run."""
    ballots, selections = _load_ballots_and_selections(spark, data_dir, ("label",))
    tallies = tally.count_with_responses(
        ballots, selections, read_table(spark, data_dir, "chat_users")
    )
    return tallies.select(*POLL_KEY, "responses", "tally")


def portion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portions and cost per menu, assigning voters their choice and non-voters the default."""
    members = reactions.exclude_bots(
        *read_tables(spark, data_dir, "chat_users", "bots")
    )
    return tally.build_portion_plan(
        *_load_ballots_and_selections(spark, data_dir, ("menu_slug", "total_price")),
        members
    )


def poll_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning order for each open poll."""
    return tally.orders(_tally_open_polls(spark, data_dir, tally.ORDER_FIELDS))


def poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary to store with each open poll when it is collected."""
    tallies = _tally_open_polls(spark, data_dir, messages.SUMMARY_FIELDS)
    return tallies.select(
        *POLL_KEY,
        "menu_date",
        "total_votes",
        messages.format_summary().alias("summary")
    )


def result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result message for each open poll."""
    results = tally.with_winner(
        _tally_open_polls(spark, data_dir, messages.RESULT_FIELDS)
    )
    return results.select(
        *POLL_KEY, "menu_date", messages.format_result_message().alias("message")
    )


def stored_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote history, with one row per collected poll and user."""
    return polls.stored_votes(read_table(spark, data_dir, "polls"))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order for every collected poll."""
    return polls.order_history(read_table(spark, data_dir, "polls"))
