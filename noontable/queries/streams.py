"""Queries that run a streaming job until all available input is processed, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from noontable.operators.calories import DISH_GROUP_KEY
from noontable.plans.calories import import_lookup
from noontable.sources.datasets import read_table
from noontable.sources.store import Store
from noontable.streaming import feed, polls
from noontable.streaming.catalog import start_stream


def _run_stream(name: str, spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    start_stream(name, store, data_dir).awaitTermination()
    return store


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captures into an empty menu table and return the table."""
    return _run_stream("snapshot-ingest", spark, data_dir).menus.read()


def stream_new_dish_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the menu history into the calorie lookup and return it, flagging added dishes with `is_new`."""
    store = Store.temporary(spark)
    initial_lookup = read_table(spark, data_dir, "calorie_lookup")
    import_lookup(store, initial_lookup)
    start_stream("new-dish-calories", store, data_dir).awaitTermination()
    return (
        store.calories.read()
        .join(
            initial_lookup.selectExpr(*DISH_GROUP_KEY, "true AS was_stored"),
            DISH_GROUP_KEY,
            "left",
        )
        .selectExpr(
            *DISH_GROUP_KEY,
            "menu_date",
            "approx_calories",
            "was_stored IS NULL AS is_new"
        )
    )


def stream_poll_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally every open poll from the feed's active reactions as of the poll's deadline."""
    return (
        polls.get_closed_tallies_table(_run_stream("poll-close", spark, data_dir))
        .read()
        .drop("menu_date")
    )


def stream_poll_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every open poll, updated as reaction payloads arrive."""
    return (
        polls.get_poll_results_table(_run_stream("poll-results", spark, data_dir))
        .read()
        .drop("menu_date")
    )


def stream_live_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current vote on each message."""
    return feed.live_votes(_run_stream("live-votes", spark, data_dir))


def stream_reaction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, removes and late events per branch and 15-minute window."""
    return feed.reaction_rates(_run_stream("reaction-rates", spark, data_dir))


def stream_voter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's reactions into sessions."""
    return feed.voter_sessions(_run_stream("voter-sessions", spark, data_dir))


def stream_first_vote_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to first vote for each posted ballot, including ballots with no votes."""
    return feed.first_vote_delays(_run_stream("first-vote-delay", spark, data_dir))
