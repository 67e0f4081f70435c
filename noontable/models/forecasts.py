"""Forecasts from weekly habits: a weekday's own average, pulled towards a broader one where it is thin."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import MENU_DAY_KEY, POLL_KEY
from noontable.models.holdout import HOLDOUT_START, is_training_day
from noontable.operators.offers import menu_days
from noontable.operators.polls import get_collected_polls
from noontable.operators.skew import lookup_join
from noontable.sources.scratch import materialize_measured

# How many observations the broader average counts for.
TURNOUT_PRIOR_POLLS = 0.5
AVAILABILITY_PRIOR_DAYS = 1


def _train_test_split(
    rows: DataFrame, outcome: str, holdout_start: dt.date
) -> tuple[DataFrame, DataFrame, float | None]:
    """The training rows and the held-out rows, each with `weekday`, and the mean training outcome."""
    is_training = is_training_day(holdout_start)
    rows, training = materialize_measured(
        rows.withColumn("weekday", F.weekday("menu_date")),
        mean=F.avg(F.when(is_training, F.col(outcome).cast("double"))),
    )
    return rows.filter(is_training), rows.filter(~is_training), training["mean"]


def forecast_turnout(
    polls: DataFrame, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """The expected votes of each poll from `holdout_start` on, next to the branch's plain mean.

    The broader average is the branch's mean, scaled by how busy that weekday is across the chain.
    """
    orders = get_collected_polls(polls).select(*POLL_KEY, "menu_date", "total_votes")
    training, held_out, chain_mean = _train_test_split(
        orders, "total_votes", holdout_start
    )
    branch = Window.partitionBy("branch_id")
    habits = (
        training.groupBy("branch_id", "weekday")
        .agg(F.sum("total_votes").alias("votes"), F.count("*").alias("polls"))
        .withColumn(
            "branch_mean", F.sum("votes").over(branch) / F.sum("polls").over(branch)
        )
    )
    branch_means = training.groupBy("branch_id").agg(
        F.avg("total_votes").alias("branch_mean")
    )
    weekdays = habits.groupBy("weekday").agg(
        F.expr("try_divide(sum(votes), sum(polls * branch_mean)) AS factor")
    )
    held_out = lookup_join(
        held_out, habits.drop("branch_mean"), ["branch_id", "weekday"], "left"
    )
    return (
        lookup_join(held_out, branch_means, "branch_id", "left")
        # One row per day of the week.
        .join(F.broadcast(weekdays), "weekday", "left")
        .withColumn(
            "baseline_votes", F.coalesce("branch_mean", F.lit(chain_mean or 0.0))
        )
        .selectExpr(
            *POLL_KEY,
            "menu_date",
            "total_votes",
            "baseline_votes",
            f"""round((coalesce(votes, 0) + {TURNOUT_PRIOR_POLLS} * baseline_votes * coalesce(factor, 1))
                      / (coalesce(polls, 0) + {TURNOUT_PRIOR_POLLS}), 3) AS predicted_votes""",
        )
    )


def forecast_availability(
    menus: DataFrame, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """The chance that each menu-day from `holdout_start` on is offered.

    The broader average is the chain's share of offered menu-days, or one half without any history.
    """
    days = menu_days(menus.filter("is_available IS NOT NULL")).drop("base_price")
    training, held_out, chain_share = _train_test_split(
        days, "is_available", holdout_start
    )
    prior = AVAILABILITY_PRIOR_DAYS * (0.5 if chain_share is None else chain_share)
    slot = ["branch_id", "menu_slug", "weekday"]
    habits = training.groupBy(*slot).agg(
        F.count_if("is_available").alias("offered"), F.count("*").alias("days")
    )
    return lookup_join(held_out, habits, slot, "left").selectExpr(
        *MENU_DAY_KEY,
        "is_available AS was_available",
        f"(coalesce(offered, 0) + {prior!r}D) / (coalesce(days, 0) + {AVAILABILITY_PRIOR_DAYS}) AS probability",
    )
