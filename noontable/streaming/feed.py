"""Streaming aggregations of reaction events, each written to a table partitioned by day.

The queries are stateless and never drop late events: each batch logs its events and recomputes the affected keys.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noontable.domain import MESSAGE_KEY
from noontable.functions.dates import message_day, to_utc_date
from noontable.operators.first_votes import (
    POSTING_KEY,
    NUM_SALT_BUCKETS,
    count_first_hour_votes,
)
from noontable.operators.reactions import (
    get_reaction_actions,
    get_number_actions,
    exclude_bots,
)
from noontable.sources.schemas import NUMBER_ACTIONS_SCHEMA
from noontable.sources.store import Store
from noontable.sources.tables import Table
from noontable.streaming.runner import append_and_read_matching_rows, start

RATE_WINDOW_DURATION = "15 minutes"
LATE_EVENT_THRESHOLD = "5 minutes"
SESSION_GAP = "5 minutes"
ONE_DAY = dt.timedelta(days=1)

VOTER_KEYS = [*MESSAGE_KEY, "user_id"]
BRANCH_WINDOW_KEYS = ["branch_id", "window_start"]
USER_KEYS = ["branch_id", "user_id"]

CURRENT_VOTES_SCHEMA = """branch_id bigint, message_ts string, user_id string, current_index bigint,
    standing_count bigint, event_count bigint, last_event_at timestamp, day date"""
RATE_EVENTS_SCHEMA = "branch_id bigint, window_start timestamp, event_id bigint, action string, is_late boolean, day date"
REACTION_RATES_SCHEMA = """branch_id bigint, window_start timestamp, add_count bigint, remove_count bigint,
    late_count bigint, day date"""
USER_EVENTS_SCHEMA = "branch_id bigint, user_id string, ts timestamp, event_id bigint, action string, day date"
DAILY_SESSIONS_SCHEMA = """branch_id bigint, user_id string, session_start timestamp, session_end timestamp,
    event_count bigint, remove_count bigint, day date"""
# Rows with a null event_id are posting receipts.
MESSAGE_TIMELINE_SCHEMA = (
    "branch_id bigint, message_ts string, ts timestamp, event_id bigint, day date"
)
FIRST_VOTE_DELAYS_SCHEMA = """branch_id bigint, message_ts string, posted_at timestamp, first_hour_adds bigint,
    first_vote_at timestamp, delay_seconds double, day date"""


def _get_current_votes_table(store: Store) -> Table:
    return store.table("current_votes", CURRENT_VOTES_SCHEMA, "day")


def _get_reaction_rates_table(store: Store) -> Table:
    return store.table("reaction_rates", REACTION_RATES_SCHEMA, "day")


def _get_daily_sessions_table(store: Store) -> Table:
    return store.table("day_sessions", DAILY_SESSIONS_SCHEMA, "day")


def _get_first_vote_delays_table(store: Store) -> Table:
    return store.table("first_vote_delays", FIRST_VOTE_DELAYS_SCHEMA, "day")


def start_live_votes(
    store: Store, events: DataFrame, bots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each user's current vote on each message. Read it with `live_votes`.

    Events and votes are partitioned by the message date, no matter how much later a user changes their vote.
    """
    event_log = store.table("voter_actions", NUMBER_ACTIONS_SCHEMA, "day")

    def write_batch(batch_df: DataFrame) -> None:
        votes_df = (
            append_and_read_matching_rows(event_log, batch_df, VOTER_KEYS)
            .groupBy(*VOTER_KEYS, "day", "number")
            .agg(F.max("action_order").alias("last"), F.count("*").alias("events"))
            .groupBy(*VOTER_KEYS, "day")
            .agg(
                F.expr("min(number) FILTER (WHERE last.is_add) AS current_index"),
                F.count_if("last.is_add").alias("standing_count"),
                F.sum("events").alias("event_count"),
                F.max("last.ts").alias("last_event_at"),
            )
        )
        _get_current_votes_table(store).replace(votes_df, VOTER_KEYS)

    return start(
        store,
        "live_votes",
        get_number_actions(events, bots).withColumn("day", message_day()),
        write_batch,
        every,
    )


def live_votes(store: Store) -> DataFrame:
    """Return each user's current vote on each message."""
    return _get_current_votes_table(store).read().drop("day")


def start_reaction_rates(
    store: Store, events: DataFrame, bots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count adds, removes and late events per branch and 15-minute window. Read the counts with `reaction_rates`."""
    event_log = store.table("rated_events", RATE_EVENTS_SCHEMA, "day")
    stream_df = get_reaction_actions(exclude_bots(events, bots)).withColumns(
        {
            "window_start": F.window("ts", RATE_WINDOW_DURATION)["start"],
            "is_late": F.expr(f"received_at > ts + INTERVAL {LATE_EVENT_THRESHOLD}"),
            "day": to_utc_date("ts"),
        }
    )

    def write_batch(batch_df: DataFrame) -> None:
        counts_df = (
            append_and_read_matching_rows(event_log, batch_df, BRANCH_WINDOW_KEYS)
            .groupBy(*BRANCH_WINDOW_KEYS, "day")
            .agg(
                F.expr("count_if(action = 'add') AS add_count"),
                F.expr("count_if(action = 'remove') AS remove_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )
        _get_reaction_rates_table(store).replace(counts_df, BRANCH_WINDOW_KEYS)

    return start(store, "reaction_rates", stream_df, write_batch, every)


def reaction_rates(store: Store) -> DataFrame:
    """Return the reaction counts for each branch and 15-minute window that has events."""
    return _get_reaction_rates_table(store).read().drop("day")


def _sessionize_by_day(events: DataFrame) -> DataFrame:
    """Group events into sessions per user and day.

    Events in a tumbling window of length `SESSION_GAP` always belong to the same session, so they are
    pre-aggregated by window to reduce the row count for highly active users.
    """
    return (
        events.groupBy(*USER_KEYS, "day", F.window("ts", SESSION_GAP))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("events"),
            F.expr("count_if(action = 'remove') AS removes"),
        )
        .selectExpr(
            *USER_KEYS,
            "day",
            "stack(2, first_ts, events, removes, last_ts, 0L, 0L) AS (ts, events, removes)",
        )
        .groupBy(*USER_KEYS, "day", F.session_window("ts", SESSION_GAP))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("removes").alias("remove_count"),
        )
    )


def start_voter_sessions(
    store: Store, events: DataFrame, bots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain user sessions, split at midnight so each event affects only one partition. See `voter_sessions`."""
    event_log = store.table("personal_events", USER_EVENTS_SCHEMA, "day")
    stream_df = (
        get_reaction_actions(exclude_bots(events, bots))
        .filter("user_id IS NOT NULL")
        .withColumn("day", to_utc_date("ts"))
    )

    def write_batch(batch_df: DataFrame) -> None:
        _get_daily_sessions_table(store).replace(
            _sessionize_by_day(
                append_and_read_matching_rows(event_log, batch_df, USER_KEYS)
            ),
            [*USER_KEYS, "day"],
        )

    return start(store, "voter_sessions", stream_df, write_batch, every)


def voter_sessions(store: Store) -> DataFrame:
    """Return one row per session: a sequence of a user's events, each within `SESSION_GAP` of the previous one.

    Stored sessions are returned as is, except for the few near midnight, which are merged across days on read.
    """
    sessions_df = _get_daily_sessions_table(store).read().drop("day")
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    is_near_midnight = to_utc_date(F.col("session_start") - gap) != to_utc_date(
        F.col("session_end") + gap
    )
    user_window = Window.partitionBy(*USER_KEYS).orderBy("session_start")
    merged_df = (
        sessions_df.filter(is_near_midnight)
        .withColumn(
            "after_pause",
            F.col("session_start") > F.lag("session_end").over(user_window) + gap,
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy(*USER_KEYS, "session")
        .agg(
            F.min("session_start"),
            F.max("session_end"),
            F.sum("event_count"),
            F.sum("remove_count"),
        )
    )
    return sessions_df.filter(~is_near_midnight).union(merged_df.drop("session"))


def start_first_vote_delay(
    store: Store,
    receipts: DataFrame,
    events: DataFrame,
    bots: DataFrame,
    every: str | None = None,
    salts: int = NUM_SALT_BUCKETS,
) -> StreamingQuery:
    """Match posted ballots with the votes cast in their first hour. Read the results with `first_vote_delays`.

    A stream-stream join would keep both sides in state and pair every receipt of a message with each of its
    votes. Instead, both streams are appended to one timeline table, and each batch recomputes only the
    affected messages and days.
    """
    delays_table = _get_first_vote_delays_table(store)
    timeline_table = store.table("message_timeline", MESSAGE_TIMELINE_SCHEMA, "day")
    stream_df = (
        get_number_actions(events, bots)
        .filter("action_order.is_add")
        .select(*MESSAGE_KEY, "action_order.ts", "action_order.event_id")
        .unionByName(
            receipts.selectExpr(*MESSAGE_KEY, "posted_at AS ts"),
            allowMissingColumns=True,
        )
        .withColumn("day", to_utc_date("ts"))
    )

    def write_batch(batch_df: DataFrame) -> None:
        materialized_batch = timeline_table.pin(batch_df)
        timeline_table.append(materialized_batch)
        incoming_df, batch_days = materialized_batch
        # The first hour can cross midnight, so include the adjacent days.
        posting_days = batch_days | {day - ONE_DAY for day in batch_days}
        timeline_df = (
            timeline_table.read(posting_days | {day + ONE_DAY for day in batch_days})
            .join(incoming_df.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_semi")
            .distinct()
        )
        postings_df = timeline_df.filter(
            F.isnull("event_id") & F.col("day").isin(posting_days)
        )
        votes_df = timeline_df.filter(F.isnotnull("event_id"))
        counts_df = count_first_hour_votes(
            postings_df.withColumnRenamed("ts", "posted_at"), votes_df, salts
        )
        delays_table.replace(
            counts_df.withColumn("day", to_utc_date("posted_at")), POSTING_KEY
        )

    return start(store, "first_vote_delay", stream_df, write_batch, every)


def first_vote_delays(store: Store) -> DataFrame:
    """Return the first-hour vote count and the time to first vote for each posted ballot."""
    return _get_first_vote_delays_table(store).read().drop("day")
