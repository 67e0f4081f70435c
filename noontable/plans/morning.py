"""Morning pipeline: load today's pages, then create today's polls and queue their announcements."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import CLOSING_TIME, CLOSING_ZONE
from noontable.functions.dates import to_local_date
from noontable.operators.ballots import with_ballot_summary
from noontable.operators.snapshot import load_status
from noontable.plans import menus, polls
from noontable.sources.datasets import has_table, read_scrape_tables, read_table
from noontable.sources.store import Store


def run_morning_pipeline(
    store: Store,
    data_dir: str,
    run_time: dt.datetime,
    zone: str = CLOSING_ZONE,
    seed: int = 0,
    closing_time: dt.time = CLOSING_TIME,
) -> DataFrame:
    """Process the local date of `run_time` in `zone`, and return the validation status of its runs up to that time.

    A branch whose runs were all rejected does not block the others, and still gets a poll if an earlier load stored
    that day; use `menus.raise_on_rejected_days` to fail on rejections. Rerunning with the same `run_time` is a no-op.
    Calories come from the store's lookup, falling back to the one in `data_dir` while the store's is empty.
    """
    today = [to_local_date(run_time, zone)]
    captures, branches, menu_types = read_scrape_tables(store.spark, data_dir, today)
    runs = menus.load_snapshot(
        store,
        captures.filter(F.col("scraped_at") <= run_time),
        branches,
        menu_types,
        today,
    )
    if store.calories.data.is_empty() and has_table(
        store.spark, data_dir, "calorie_lookup"
    ):
        calorie_lookup = read_table(store.spark, data_dir, "calorie_lookup")
    else:
        calorie_lookup = store.calories.read()
    polls.append_polls(
        store,
        store.menus.read(today),
        menu_types,
        calorie_lookup,
        today,
        run_time,
        seed,
    )
    polls.queue_announcements(store, branches, today, closing_time, created_at=run_time)
    return runs


def build_morning_report(
    store: Store, runs: DataFrame, branches: DataFrame, run_time: dt.datetime, zone: str
) -> DataFrame:
    """Report each branch's load status, stored menu row and poll counts, and the ballot of its new poll."""
    today = F.lit(to_local_date(run_time, zone))
    menu_counts = (
        store.menus.read()
        .groupBy("branch_id")
        .agg(
            F.count_if(F.col("menu_date") == today).alias("today_rows"),
            F.count("*").alias("history_rows"),
        )
    )
    poll_counts = (
        store.polls.read().groupBy("branch_id").agg(F.count("*").alias("poll_count"))
    )
    new_polls = (
        store.polls.read()
        .filter(F.col("created_at") == run_time)
        .select("branch_id", "menus")
    )
    report = branches.select("branch_id").join(
        load_status(runs).drop("menu_date"), "branch_id", "full"
    )
    for df in (menu_counts, poll_counts, new_polls):
        report = report.join(df, "branch_id", "left")
    return with_ballot_summary(
        report.select(
            "branch_id",
            today.alias("menu_date"),
            F.coalesce("status", F.lit("no_run")).alias("load_status"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("today_rows", "history_rows", "poll_count")
            ),
            "menus",
        )
    )
