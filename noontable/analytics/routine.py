"""Operational metrics for the daily pipeline: scrape health, ballot sampling, feed latency and deadline impact."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import (
    CLOSING_TIME,
    CLOSING_ZONE,
    MENU_DAY_KEY,
    POLL_KEY,
    SCRAPE_RUN_KEY,
)
from noontable.functions.dates import make_zoned_timestamp, to_utc_date
from noontable.operators import closing
from noontable.operators.ballots import parse_poll_ballots
from noontable.operators.quantiles import quantile, with_ranks
from noontable.operators.reactions import get_number_actions
from noontable.operators.skew import first_per_key
from noontable.operators.tally import get_open_ballots
from noontable.sources.scratch import materialize

EARLY_CLOSING_TIME = dt.time(10, 30)


def compute_fetch_health(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Count requested, retried, recovered and permanently failed pages per ordering site and day.

    Failures are determined by HTTP status alone, so page bodies are not read.
    """
    pages = (
        captures.withColumn("failed", F.expr("coalesce(http_status >= 400, true)"))
        .groupBy(*SCRAPE_RUN_KEY, "page_kind", "menu_slug")
        .agg(
            F.count("*").alias("tries"),
            F.bool_or("failed").alias("failed_once"),
            F.max_by("failed", "capture_id").alias("failed_last"),
        )
    )
    return (
        pages.join(branches.select("branch_id", "base_url"), "branch_id", "left")
        .groupBy("base_url", "menu_date")
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr("count_if(tries > 1) AS retried_pages"),
            F.expr("count_if(failed_once AND NOT failed_last) AS recovered_pages"),
            F.expr("count_if(failed_last) AS failed_pages"),
        )
    )


def compute_ballot_repeat_rate(polls: DataFrame) -> DataFrame:
    """Compute how often the sampled main repeats from the previous ballot day, per branch and menu.

    Each day uses its latest poll that lists the menu with a non-null main.
    """
    entries = parse_poll_ballots(polls, ("menu_slug", "main_name")).selectExpr(
        *POLL_KEY, "menu_date", "inline(ballot)"
    )
    valid_entries = entries.filter("menu_slug IS NOT NULL AND main_name IS NOT NULL")
    prev_main = F.lag("main_name").over(
        Window.partitionBy("branch_id", "menu_slug").orderBy("menu_date")
    )
    return (
        first_per_key(valid_entries, MENU_DAY_KEY, F.desc("created_at"), "menu_index")
        .withColumn("is_repeat", F.col("main_name") == prev_main)
        .groupBy("branch_id", "menu_slug")
        .agg(
            F.expr("count(*) AS ballot_days"),
            F.expr("count(DISTINCT main_name) AS distinct_mains"),
            F.expr("count_if(is_repeat) AS repeat_days"),
            F.expr("avg(int(is_repeat)) AS repeat_share"),
        )
    )


def compute_feed_latency(events: DataFrame) -> DataFrame:
    """Compute the reaction feed's event count, redelivery count and delivery latency per UTC day.

    Latency is rounded up to whole seconds. The maximum shows how long after a deadline vote counts can still change.
    """
    delay = F.expr("ceil((unix_micros(received_at) - unix_micros(ts)) / 1e6)")
    histogram = (
        events.groupBy(
            "event_id", to_utc_date("ts").alias("event_date"), delay.alias("delay")
        )
        .count()
        .groupBy("event_date", "delay")
        .agg(F.count("*").alias("frequency"), F.sum("count").alias("deliveries"))
    )
    return (
        with_ranks(histogram, ["event_date"], "delay")
        .groupBy("event_date")
        .agg(
            F.sum("frequency").alias("event_count"),
            F.expr("sum(deliveries - frequency) AS redeliveries"),
            quantile("delay", 0.5).alias("p50_seconds"),
            quantile("delay", 0.99).alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def simulate_early_close(
    polls: DataFrame,
    events: DataFrame,
    bots: DataFrame,
    early_time: dt.time = EARLY_CLOSING_TIME,
) -> DataFrame:
    """Compare each open poll's vote count and winner at `early_time` and at the actual deadline, using the feed."""
    ballots = materialize(get_open_ballots(polls, ()))
    closing_times = {"early": early_time, "final": CLOSING_TIME}
    tallies = closing.tally_at_deadlines(
        ballots,
        get_number_actions(events, bots),
        list(closing_times.values()),
        CLOSING_ZONE,
    )
    agg_exprs = (
        F.max_by(
            column,
            F.col("deadline") == make_zoned_timestamp("menu_date", time, CLOSING_ZONE),
        ).alias(f"{scenario}_{metric}")
        for scenario, time in closing_times.items()
        for metric, column in (
            ("votes", "total_votes"),
            ("winner", "winner.menu_index"),
        )
    )
    return (
        tallies.groupBy(*POLL_KEY)
        .agg(*agg_exprs)
        .withColumn("changes_order", F.expr("early_winner != final_winner"))
    )
