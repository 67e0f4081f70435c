"""Incrementally update the results of open polls.

Incoming rows are logged by message before they are joined to polls, and every batch re-reads the polls. A poll
that is opened or posted after its reactions arrived is therefore counted in full by the next batch or restart.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noontable.domain import CLOSING_TIME, CLOSING_ZONE, MESSAGE_KEY, POLL_KEY
from noontable.functions.dates import message_day
from noontable.operators import closing, messages, reactions, tally
from noontable.sources.schemas import NUMBER_ACTIONS_SCHEMA
from noontable.sources.store import Store
from noontable.sources.tables import Table
from noontable.streaming.runner import start

_POLL_COLUMNS_DDL = "branch_id bigint, created_at timestamp, menu_date date"
VALID_READS_SCHEMA = """branch_id bigint, message_ts string, fetched_at timestamp,
    reactions array<struct<name: string, users: array<string>>>, day date"""
CLOSED_TALLIES_SCHEMA = f"{_POLL_COLUMNS_DDL}, menu_index bigint, menu_slug string, votes bigint, is_winner boolean"
POLL_RESULTS_SCHEMA = f"{_POLL_COLUMNS_DDL}, fetched_at timestamp, total_votes bigint, winner_index bigint, summary string"


def get_closed_tallies_table(store: Store) -> Table:
    """Return the table of vote counts as of the deadline, with one row per ballot entry."""
    return store.table("closed_tallies", CLOSED_TALLIES_SCHEMA, "menu_date")


def get_poll_results_table(store: Store) -> Table:
    """Return the table of open poll results, based on the latest valid fetch of each poll's message."""
    return store.table("poll_results", POLL_RESULTS_SCHEMA, "menu_date")


def _log_batch_and_find_pending_ballots(
    log_table: Table,
    batch_df: DataFrame,
    polls_df: DataFrame,
    results_table: Table,
    entry_fields: tuple[str, ...],
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the log, and return the pending ballots and their logged rows.

    An open ballot is pending if the batch affects it or it has no result yet.
    """
    materialized_batch = log_table.pin(batch_df.withColumn("day", message_day()))
    log_table.append(materialized_batch)
    polls_df = polls_df.filter("updated_at IS NULL AND message_ts IS NOT NULL")
    open_poll_days = polls_df.agg(F.collect_set("menu_date")).first()[0]
    pending_polls_df = (
        polls_df.join(
            materialized_batch.rows.selectExpr(
                *MESSAGE_KEY, "true AS is_touched"
            ).distinct(),
            MESSAGE_KEY,
            "left",
        )
        .join(
            results_table.ensure()
            .read(open_poll_days)
            .selectExpr(*POLL_KEY, "true AS is_counted")
            .distinct(),
            POLL_KEY,
            "left",
        )
        .filter("is_touched OR is_counted IS NULL")
    )
    ballots_df, ballot_days = log_table.pin(
        tally.get_open_ballots(pending_polls_df, entry_fields).withColumn(
            "day", message_day()
        )
    )
    return ballots_df, log_table.read(ballot_days).join(
        ballots_df, MESSAGE_KEY, "left_semi"
    )


def start_poll_close(
    store: Store,
    events: DataFrame,
    read_polls: Callable[[], DataFrame],
    bots: DataFrame,
    closing_time: dt.time = CLOSING_TIME,
    zone: str = CLOSING_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Update the `closed_tallies` table from the reactions active just before `closing_time` on each poll's day.

    Open, posted polls with no events get zero counts. Events at or after the deadline do not affect the tally.
    """
    tallies_table = get_closed_tallies_table(store)
    action_log = store.table("ballot_actions", NUMBER_ACTIONS_SCHEMA, "day")

    def write_batch(batch_df: DataFrame) -> None:
        ballots_df, actions_df = _log_batch_and_find_pending_ballots(
            action_log, batch_df, read_polls(), tallies_table, ("menu_slug",)
        )
        entries_df = (
            closing.tally_at_deadlines(ballots_df, actions_df, [closing_time], zone)
            .selectExpr(
                *POLL_KEY,
                "menu_date",
                "winner.menu_index AS winner_index",
                "inline_outer(ballot)",
            )
            .withColumn("is_winner", F.expr("menu_index = winner_index"))
        )
        tallies_table.replace(entries_df, POLL_KEY)

    return start(
        store,
        "poll_close",
        reactions.get_number_actions(events, bots),
        write_batch,
        every,
        even_if_idle=True,
    )


def start_poll_results(
    store: Store,
    payloads: DataFrame,
    read_polls: Callable[[], DataFrame],
    bots: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update the `poll_results` table from each message's latest valid fetch, whose rows may span batches."""
    results_table = get_poll_results_table(store)
    fetch_log = store.table("message_reads", VALID_READS_SCHEMA, "day")

    def write_batch(batch_df: DataFrame) -> None:
        ballots_df, fetches_df = _log_batch_and_find_pending_ballots(
            fetch_log, batch_df, read_polls(), results_table, messages.SUMMARY_FIELDS
        )
        counts_df = tally.count_reactions(
            ballots_df,
            reactions.get_user_selections(
                reactions.filter_latest_fetches(fetches_df), bots
            ),
        )
        result_columns = {
            "winner_index": F.col("winner.menu_index"),
            "summary": messages.format_summary(),
        }
        results_table.replace(
            tally.with_winner(counts_df)
            .withColumns(result_columns)
            .select(results_table.schema.names),
            POLL_KEY,
        )

    return start(
        store,
        "poll_results",
        reactions.parse_valid_payloads(payloads),
        write_batch,
        every,
        even_if_idle=True,
    )
