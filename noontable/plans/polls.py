"""Poll lifecycle: insert a poll with its ballot, attach its message id, and collect its votes.

A job given `days` reads and rewrites only those date partitions of the stored tables. To prune receipts
and payloads to the same days, read them with `read_for_polls`.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.domain import CLOSING_TIME, CLOSING_ZONE, MESSAGE_KEY, POLL_KEY
from noontable.functions.dates import make_zoned_timestamp, build_menu_date_filter
from noontable.operators import messages, reactions, tally
from noontable.operators.ballots import ballots_to_json, parse_poll_ballots
from noontable.operators.compose import compose_ballots
from noontable.operators.polls import count_responses
from noontable.operators.skew import count_row_occurrences, first_per_key
from noontable.plans import results
from noontable.sources.datasets import read_for_polls, read_tables
from noontable.sources.scratch import materialize, reused
from noontable.sources.store import Store

# Time of day at which ballots are composed, in UTC.
COMPOSE_TIME = dt.time(6, 15)

RESULT_COLUMNS = ["responses", "tally", "summary", "updated_at"]


def import_polls(store: Store, polls: DataFrame) -> None:
    """Deduplicate external polls and insert those not already stored, with their values unchanged."""
    store.polls.insert_missing(count_row_occurrences(polls).drop("count"), POLL_KEY)


def import_orders(store: Store, polls: DataFrame) -> None:
    """Backfill orders for externally collected polls from their stored responses."""
    collected_polls = polls.filter("updated_at IS NOT NULL").withColumnRenamed(
        "updated_at", "collected_at"
    )
    distinct_polls = count_row_occurrences(
        collected_polls.select(
            *POLL_KEY, "menu_date", "message_ts", "menus", "responses", "collected_at"
        )
    )
    tallied_polls = count_responses(distinct_polls, results.OUTCOME_FIELDS).filter(
        "size(ballot) > 0 AND responses IS NOT NULL"
    )
    store.orders.insert_missing(
        results.build_outcomes(tallied_polls, "collected_at"), POLL_KEY
    )


def _created_at(day: Column, clock: dt.time | dt.datetime) -> Column:
    return (
        F.lit(clock)
        if isinstance(clock, dt.datetime)
        else make_zoned_timestamp(day, clock, "UTC")
    )


def append_polls(
    store: Store,
    menus: DataFrame,
    menu_types: DataFrame,
    calorie_lookup: DataFrame,
    days: list[dt.date] | None = None,
    clock: dt.time | dt.datetime = COMPOSE_TIME,
    seed: int = 0,
) -> None:
    """Compose the ballots and insert one poll per branch-day, created at `clock` UTC on its menu date.

    For a single day, `clock` may also be a datetime. Rerunning with the same `clock` inserts nothing, while
    a different one creates a second poll for the day.
    """
    if isinstance(clock, dt.datetime) and len(days or ()) != 1:
        raise ValueError("The polls of one instant must be those of one day")
    # Depending on the time zone, a poll with the same `created_at` may belong to the previous or next day.
    days_to_check = (
        None
        if days is None
        else {day + dt.timedelta(offset) for day in days for offset in (-1, 0, 1)}
    )
    entries = compose_ballots(
        menus.filter(build_menu_date_filter(days)), menu_types, calorie_lookup, seed
    )
    new_polls = ballots_to_json(entries).withColumn(
        "created_at", _created_at(F.col("menu_date"), clock)
    )
    store.polls.insert_missing(new_polls, POLL_KEY, days_to_check)


def queue_announcements(
    store: Store,
    branches: DataFrame,
    days: list[dt.date] | None = None,
    closing_time: dt.time = CLOSING_TIME,
    created_at: dt.datetime | None = None,
) -> None:
    """Queue an announcement for each open poll in `days` that has none yet, optionally filtered by `created_at`."""
    open_polls = store.polls.read(days).filter("updated_at IS NULL")
    if created_at:
        open_polls = open_polls.filter(F.col("created_at") == created_at)
    ballots = parse_poll_ballots(open_polls, messages.ANNOUNCEMENT_FIELDS)
    store.announcements.insert_missing(
        messages.announcements(ballots, branches, closing_time), POLL_KEY, days
    )


def attach_message_ids(
    store: Store, receipts: DataFrame, days: list[dt.date] | None = None
) -> None:
    """Fill in each poll's missing `message_ts` from its latest receipt."""
    latest_receipts = first_per_key(
        receipts, POLL_KEY, F.desc("posted_at"), F.desc("message_ts")
    )
    polls_without_message = (
        store.polls.ensure()
        .read(days)
        .filter("message_ts IS NULL")
        .select(*POLL_KEY, "menu_date")
    )
    store.polls.update(
        polls_without_message.join(
            latest_receipts.select(*POLL_KEY, "message_ts"), POLL_KEY
        ),
        POLL_KEY,
        ["message_ts"],
    )


def collect_polls(
    store: Store,
    polls: DataFrame,
    payloads: DataFrame,
    bots: DataFrame,
    chat_users: DataFrame,
    clock: dt.datetime | Column,
    drop_multi_voters: bool = False,
    deadline: Column | None = None,
    order_if_unread: bool = False,
) -> DataFrame:
    """Tally the given stored `polls`, update their rows with the results, and upsert their orders.

    A poll is left unchanged if it has no ballot, no successful reaction fetch, or none at or after its `deadline`.
    With `order_if_unread`, its default entry is ordered in the meantime. Returns the output of
    `results.build_outcomes`, including the stored result columns.
    """
    eligible_polls = (
        polls if order_if_unread else polls.filter("message_ts IS NOT NULL")
    )
    summary = messages.format_summary_with_dropped_voters().alias("summary")
    timestamp_columns = (
        F.when(F.isnotnull("fetched_at"), F.lit(clock)).alias(name)
        for name in ("updated_at", "collected_at")
    )
    # Both are reused: ballots to filter the payloads and to tally, selections for the counts and the responses.
    with (
        reused(
            parse_poll_ballots(eligible_polls, (*results.OUTCOME_FIELDS, "label"))
        ) as ballots,
        reused(
            reactions.get_latest_selections(
                payloads.join(ballots, MESSAGE_KEY, "left_semi"), bots
            )
        ) as selections,
    ):
        tallied_polls = tally.count_with_responses(
            ballots, selections, chat_users, drop_multi_voters
        )
        if deadline is not None:
            tallied_polls = tallied_polls.filter(F.col("fetched_at") >= deadline)
        if order_if_unread:
            unread_polls = tally.with_votes(
                ballots.join(tallied_polls, POLL_KEY, "left_anti"), "0"
            )
            tallied_polls = tallied_polls.unionByName(
                unread_polls, allowMissingColumns=True
            )
        outcomes = store.polls.pin(
            results.build_outcomes(
                tallied_polls,
                "fetched_at",
                "responses",
                "tally",
                summary,
                *timestamp_columns,
            )
        )
    # Update the polls last: once a poll is marked as collected, a rerun will not write its message or order.
    results.queue_results(store, outcomes)
    store.orders.replace(outcomes, POLL_KEY)
    store.polls.update(
        outcomes._replace(rows=outcomes.rows.dropna(subset="updated_at")),
        POLL_KEY,
        RESULT_COLUMNS,
    )
    return outcomes.rows


def close_polls(
    store: Store,
    data_dir: str,
    clock: dt.datetime,
    closing_time: dt.time = CLOSING_TIME,
    zone: str = CLOSING_ZONE,
    drop_multi_voters: bool = False,
    days: list[dt.date] | None = None,
    already_attached: bool = False,
) -> DataFrame:
    """Attach missing message ids, then collect the open polls whose reactions were fetched after voting ended.

    Pass `already_attached` to skip the first step if `attach_message_ids` has just run on the same receipts.
    """
    if not already_attached:
        attach_message_ids(
            store,
            read_for_polls(data_dir, "poll_messages", store.polls.ensure().read(days)),
            days,
        )
    open_polls = store.polls.ensure().read(days).filter("updated_at IS NULL")
    payloads = read_for_polls(data_dir, "reaction_payloads", open_polls)
    user_tables = read_tables(store.spark, data_dir, "bots", "chat_users")
    deadline = make_zoned_timestamp("menu_date", closing_time, zone)
    return collect_polls(
        store, open_polls, payloads, *user_tables, clock, drop_multi_voters, deadline
    )


def collect_backlog(
    store: Store,
    payloads: DataFrame,
    bots: DataFrame,
    chat_users: DataFrame,
    clock: dt.datetime,
    drop_multi_voters: bool = False,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Collect every open poll."""
    open_polls = store.polls.ensure().read(days).filter("updated_at IS NULL")
    return collect_polls(
        store, open_polls, payloads, bots, chat_users, clock, drop_multi_voters
    )


def collect_latest(
    store: Store,
    payloads: DataFrame,
    bots: DataFrame,
    chat_users: DataFrame,
    clock: dt.datetime,
    drop_multi_voters: bool = False,
    days: list[dt.date] | None = None,
    recount: bool = False,
) -> DataFrame:
    """Collect each branch's latest open poll, and return a per-branch status report.

    With `recount`, use the branch's latest poll even if it has already been collected.
    """
    candidates = (
        store.polls.ensure()
        .read(days)
        .filter("true" if recount else "updated_at IS NULL")
    )
    latest_per_branch = materialize(
        candidates.groupBy("branch_id").agg(
            F.max("created_at").alias("created_at"),
            F.expr(
                "count_if(updated_at IS NULL) - int(max_by(updated_at IS NULL, created_at)) AS older_open"
            ),
        )
    )
    latest_polls = candidates.join(latest_per_branch, POLL_KEY, "left_semi")
    outcomes = collect_polls(
        store, latest_polls, payloads, bots, chat_users, clock, drop_multi_voters
    )
    return (
        latest_per_branch.join(store.polls.read(days), POLL_KEY)
        .join(
            outcomes.select(*POLL_KEY, "total_votes", "winner_index", "message"),
            POLL_KEY,
            "left",
        )
        .selectExpr(
            *POLL_KEY,
            "menu_date",
            "total_votes IS NOT NULL AS collected",
            "summary",
            "updated_at",
            "total_votes",
            "winner_index",
            "message",
            "older_open + int(updated_at IS NULL) AS open_polls_left",
        )
    )
