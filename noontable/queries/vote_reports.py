"""Audits of the stored polls, and reports on orders and voters."""

from pyspark.sql import DataFrame, SparkSession

from noontable.analytics import audits, circles, demand, handover, routine, voters
from noontable.sources.datasets import read_table, read_tables


def ballot_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored ballot entry was available on its day at its stated price."""
    return audits.audit_ballot_prices(
        *read_tables(spark, data_dir, "polls", "menu_history")
    )


def stored_results_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each collected poll's tally matches its responses."""
    return audits.audit_poll_results(read_table(spark, data_dir, "polls"))


def reaction_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reactions that differ between the chat service's payloads and the event feed."""
    return audits.reconcile_reactions(
        *read_tables(spark, data_dir, "reaction_payloads", "reaction_events")
    )


def ballot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's ballots list exactly the menus offered in that day's snapshot."""
    return handover.compute_ballot_coverage(
        *read_tables(spark, data_dir, "menu_history", "menu_types", "polls")
    )


def open_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open poll's pending step, which determines the job to run next."""
    return handover.open_poll_status(
        *read_tables(spark, data_dir, "polls", "poll_messages", "reaction_payloads")
    )


def ignored_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each open poll's reactions to explain why some do not count as votes."""
    return handover.classify_reactions(
        *read_tables(spark, data_dir, "polls", "reaction_payloads", "bots")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reaction feed's latency and delivery counts, to help tune the streaming watermark."""
    return routine.compute_feed_latency(read_table(spark, data_dir, "reaction_events"))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly orders, spend and calories by branch, by city and overall."""
    return demand.compute_spend_rollup(
        *read_tables(spark, data_dir, "polls", "branches")
    )


def top_dishes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular main dishes in each city."""
    return demand.rank_top_dishes_by_city(
        *read_tables(spark, data_dir, "polls", "branches")
    )


def ballot_position_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a menu's ballot position and default status affect its votes."""
    return demand.compute_position_bias(read_table(spark, data_dir, "polls"))


def ballot_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often random sampling picks the same main for a menu on consecutive ballot days."""
    return routine.compute_ballot_repeat_rate(read_table(spark, data_dir, "polls"))


def early_close_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether closing each open poll an hour earlier would have changed its order."""
    return routine.simulate_early_close(
        *read_tables(spark, data_dir, "polls", "reaction_events", "bots")
    )


def voter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voter's favourite menu, typical lunch, and how often their choice was ordered."""
    return voters.build_voter_profiles(read_table(spark, data_dir, "polls"))


def voter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new voters."""
    return voters.compute_cohort_retention(read_table(spark, data_dir, "polls"))


def menu_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between voters' consecutive menu choices, split by whether the earlier choice won."""
    return voters.compute_menu_transitions(read_table(spark, data_dir, "polls"))


def turnout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily turnout and seven-day active voters."""
    return voters.compute_turnout_trend(
        *read_tables(spark, data_dir, "polls", "chat_users")
    )


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct voter count per week and city, and overall."""
    return voters.estimate_distinct_voters(
        *read_tables(spark, data_dir, "polls", "branches")
    )


def voter_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster colleagues who usually vote alike and could share a separate order."""
    return circles.cluster_voters(read_table(spark, data_dir, "polls"))
