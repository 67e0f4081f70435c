"""Queries that compose ballots and maintain the poll table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from noontable.domain import CLOSING_ZONE, POLL_KEY
from noontable.functions.json import parse_json_value_sql
from noontable.operators import ballots, checks, compose, messages, polls
from noontable.plans import polls as jobs
from noontable.plans.daily import DailyPipeline
from noontable.plans.menus import import_history
from noontable.plans.morning import build_morning_report, run_morning_pipeline
from noontable.plans.results import queue_corrections
from noontable.sources.datasets import read_table, read_tables
from noontable.sources.store import Store

# Default timestamps at which the queries open and collect polls.
MORNING_AT = dt.datetime(2025, 4, 23, 8, 0, tzinfo=dt.UTC)
COLLECTED_AT = dt.datetime(2025, 4, 28, 8, 30, tzinfo=dt.UTC)

_COMPOSER_TABLES = ("menu_history", "menu_types", "calorie_lookup")
_COLLECTOR_TABLES = ("reaction_payloads", "bots", "chat_users")


def _create_store_with_polls(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    jobs.import_polls(store, read_table(spark, data_dir, "polls"))
    return store


def ballot_compose(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compose each day's ballot: a random main and side per menu type, priced, numbered and labeled."""
    return compose.compose_ballots(
        *read_tables(spark, data_dir, *_COMPOSER_TABLES), seed
    )


def ballot_to_json(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the JSON ballot that the composer would store for each branch-day, as a dry run."""
    return ballots.ballots_to_json(ballot_compose(spark, data_dir, seed))


def ballot_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ballots into one typed row per entry."""
    return ballots.explode_ballot_entries(read_table(spark, data_dir, "polls"))


def announcement_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announcement message for each stored ballot."""
    stored_polls, branches = read_tables(spark, data_dir, "polls", "branches")
    return messages.announcements(
        ballots.parse_poll_ballots(stored_polls, messages.ANNOUNCEMENT_FIELDS), branches
    )


def latest_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's latest poll and latest open poll."""
    return polls.get_latest_polls(read_table(spark, data_dir, "polls"))


def polls_ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the poll table's columns after creating it, loading it and calling `ensure` again."""
    store = Store.temporary(spark)
    initial_row_count = store.polls.ensure().read().count()
    jobs.import_polls(store, read_table(spark, data_dir, "polls"))
    table = store.polls.ensure()
    column_types_sql = ", ".join(
        f"'{field.name}', '{field.dataType.simpleString()}'"
        for field in table.stored_schema()
    )
    return checks.count_nulls(
        table.read(), "polls", tuple(table.schema.names)
    ).selectExpr(
        "column_name",
        f"map({column_types_sql})[column_name] AS data_type",
        f"{initial_row_count}L AS rows_when_new",
        "total_rows AS table_rows",
        "null_rows",
    )


def poll_append(
    spark: SparkSession,
    data_dir: str,
    clock: dt.time = jobs.COMPOSE_TIME,
    seed: int = 0,
) -> DataFrame:
    """Return the poll table after inserting a poll for every branch-day in the history."""
    store = _create_store_with_polls(spark, data_dir)
    jobs.append_polls(
        store, *read_tables(spark, data_dir, *_COMPOSER_TABLES), clock=clock, seed=seed
    )
    return ballots.with_ballot_summary(store.polls.read()).select(
        *POLL_KEY,
        "menu_date",
        "message_ts",
        "menus",
        "entry_count",
        "default_slug",
        "updated_at",
    )


def morning_run(
    spark: SparkSession,
    data_dir: str,
    clock: dt.datetime = MORNING_AT,
    zone: str = CLOSING_ZONE,
    seed: int = 0,
) -> DataFrame:
    """Run the morning pipeline on the stored history and report load status, stored rows and new ballot per branch."""
    store = _create_store_with_polls(spark, data_dir)
    import_history(store, read_table(spark, data_dir, "menu_history"))
    runs = run_morning_pipeline(store, data_dir, clock, zone, seed)
    return build_morning_report(
        store, runs, read_table(spark, data_dir, "branches"), clock, zone
    )


def poll_attach_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll table after recording the message id from each poll's receipt."""
    store = _create_store_with_polls(spark, data_dir)
    jobs.attach_message_ids(store, read_table(spark, data_dir, "poll_messages"))
    return store.polls.read()


def poll_collect_latest(
    spark: SparkSession, data_dir: str, clock: dt.datetime = COLLECTED_AT
) -> DataFrame:
    """Collect each branch's latest open poll, and report the outcome per branch."""
    store = _create_store_with_polls(spark, data_dir)
    return jobs.collect_latest(
        store, *read_tables(spark, data_dir, *_COLLECTOR_TABLES), clock
    )


def poll_collect_backlog(
    spark: SparkSession, data_dir: str, clock: dt.datetime = COLLECTED_AT
) -> DataFrame:
    """Collect every open poll and return the poll table with each poll's response count."""
    store = _create_store_with_polls(spark, data_dir)
    jobs.collect_backlog(
        store, *read_tables(spark, data_dir, *_COLLECTOR_TABLES), clock
    )
    responses_sql = parse_json_value_sql("responses", "array<string>")
    return store.polls.read().selectExpr(
        "*", f"bigint(array_size({responses_sql})) AS response_count"
    )


def order_handover(
    spark: SparkSession, data_dir: str, clock: dt.datetime = COLLECTED_AT
) -> DataFrame:
    """Close every poll whose voting has ended and return the order table, including earlier orders."""
    store = _create_store_with_polls(spark, data_dir)
    jobs.attach_message_ids(store, read_table(spark, data_dir, "poll_messages"))
    jobs.import_orders(store, store.polls.read())
    jobs.close_polls(store, data_dir, clock, already_attached=True)
    return store.orders.read().drop("is_default", "entry_count")


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox after queueing each open poll's first result and a correction per payload that changed it."""
    store = Store.temporary(spark)
    queue_corrections(
        store, *read_tables(spark, data_dir, "polls", "reaction_payloads", "bots")
    )
    return store.result_messages.read().drop("menu_date", "entry_votes")


def daily_lunch_run(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Run the pipeline end to end from the captured pages and return the order for each branch-day."""
    return DailyPipeline(Store.temporary(spark), data_dir, seed=seed).run()
