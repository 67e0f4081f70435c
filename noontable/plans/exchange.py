"""Jobs that call external services and land the responses in the source tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import CLOSING_ZONE, MESSAGE_KEY, POLL_KEY
from noontable.functions.dates import to_local_date
from noontable.operators.ballots import parse_poll_ballots
from noontable.operators.reactions import get_latest_selections
from noontable.plans.polls import attach_message_ids
from noontable.sources import chat, site
from noontable.sources.datasets import (
    has_table,
    append_to_source,
    read_for_polls,
    read_table,
)
from noontable.sources.store import Store

# Each day has its own capture id range of this size, so ids can be allocated without scanning other days.
_CAPTURE_IDS_PER_DAY = 10**12


def fetch_menus(
    landing_dir: str,
    branches: DataFrame,
    menu_types: DataFrame,
    run_time: dt.datetime,
    zone: str = CLOSING_ZONE,
    **options: object,
) -> None:
    """Scrape every branch that has no run at `run_time` yet and land its pages. See `site.fetch_pages` for options."""
    spark = branches.sparkSession
    today = to_local_date(run_time, zone)
    last_id = today.toordinal() * _CAPTURE_IDS_PER_DAY
    if has_table(spark, landing_dir, "page_captures"):
        existing_captures = read_table(spark, landing_dir, "page_captures", [today])
        last_id = max(
            last_id, existing_captures.agg(F.max("capture_id")).first()[0] or 0
        )
        branches = branches.join(
            existing_captures.filter(F.col("scraped_at") == run_time),
            "branch_id",
            "left_anti",
        )
    append_to_source(
        site.fetch_pages(branches, menu_types, run_time, zone, last_id + 1, **options),
        landing_dir,
        "page_captures",
    )


def _get_branch_channels(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", "channel").dropna()


def post_announcements(
    store: Store,
    landing_dir: str,
    branches: DataFrame,
    client_factory: chat.ClientFactory,
    run_time: dt.datetime,
    days: list[dt.date] | None = None,
) -> None:
    """Post the queued announcement for each open poll without a message, and record the message id on the poll.

    Receipts are written to `poll_messages` before the polls are updated, and a ballot with a receipt is never
    resent. If a receipt is lost, the next run finds the existing message in its channel.
    """

    def apply_receipts() -> None:
        attach_message_ids(
            store,
            read_for_polls(
                landing_dir, "poll_messages", store.polls.ensure().read(days)
            ),
            days,
        )

    if has_table(store.spark, landing_dir, "poll_messages"):
        apply_receipts()
    unposted_ballots = parse_poll_ballots(
        store.polls.read(days).filter("message_ts IS NULL AND updated_at IS NULL"), ()
    )
    outgoing_messages = (
        unposted_ballots.selectExpr(
            *POLL_KEY, "ballot.menu_index AS numbers", "string(NULL) AS thread_ts"
        )
        .join(store.announcements.read(days), POLL_KEY)
        .join(_get_branch_channels(branches), "branch_id")
    )
    receipts = chat.post_messages(
        outgoing_messages, "ballot", client_factory
    ).withColumn("posted_at", F.lit(run_time))
    append_to_source(receipts, landing_dir, "poll_messages")
    apply_receipts()


def fetch_reactions(
    landing_dir: str,
    polls: DataFrame,
    branches: DataFrame,
    client_factory: chat.ClientFactory,
    run_time: dt.datetime,
) -> None:
    """Fetch reactions once per open poll message, and append the API responses to `reaction_payloads`."""
    posted_polls = (
        polls.filter("message_ts IS NOT NULL AND updated_at IS NULL")
        .drop("menus")
        .dropDuplicates(MESSAGE_KEY)
    )
    payloads = chat.read_reactions(
        posted_polls.join(_get_branch_channels(branches), "branch_id"), client_factory
    )
    append_to_source(
        payloads.withColumn("fetched_at", F.lit(run_time)),
        landing_dir,
        "reaction_payloads",
    )


def fetch_voter_names(
    landing_dir: str,
    payloads: DataFrame,
    bots: DataFrame,
    client_factory: chat.ClientFactory,
) -> None:
    """Look up each distinct voter in `payloads` missing from `chat_users`, and append them with no home team."""
    voters = get_latest_selections(payloads, bots).filter("user_id IS NOT NULL")
    if has_table(payloads.sparkSession, landing_dir, "chat_users"):
        voters = voters.join(
            read_table(payloads.sparkSession, landing_dir, "chat_users"),
            "user_id",
            "left_anti",
        )
    unknown_users = voters.groupBy("user_id").agg(F.min("branch_id").alias("branch_id"))
    append_to_source(
        chat.read_user_names(unknown_users, client_factory), landing_dir, "chat_users"
    )


def post_results(
    store: Store,
    branches: DataFrame,
    client_factory: chat.ClientFactory,
    run_time: dt.datetime,
    days: list[dt.date] | None = None,
) -> None:
    """Post each queued result or correction that has no receipt yet as a separate reply in its ballot's thread."""
    outgoing_messages = (
        store.result_messages.read(days)
        .join(store.result_receipts.read(days), [*POLL_KEY, "revision"], "left_anti")
        .join(
            store.polls.read(days).selectExpr(*POLL_KEY, "message_ts AS thread_ts"),
            POLL_KEY,
        )
        .join(_get_branch_channels(branches), "branch_id")
        .withColumn("numbers", F.array().cast("array<bigint>"))
    )
    receipts = chat.post_messages(
        outgoing_messages, "result", client_factory, ("menu_date", "revision")
    )
    store.result_receipts.append(receipts.withColumn("posted_at", F.lit(run_time)))
