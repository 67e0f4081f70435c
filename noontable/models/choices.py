"""Predict a user's vote from their taste for a menu type multiplied by the appeal of its main dish.

Both factors are the ratio of observed votes to the votes expected under a uniform split, shrunk towards 1
by a prior of a few votes. This is the posterior mean of a gamma-Poisson model, so each factor is fitted with
one aggregation, and an unseen user or dish defaults to 1. Expected votes are summed as decimals, which makes
the results independent of row order.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import POLL_KEY
from noontable.models.holdout import HOLDOUT_START, is_training_day
from noontable.operators.polls import (
    get_collected_ballots,
    get_collected_polls,
    explode_votes,
)
from noontable.operators.skew import lookup_join, spread
from noontable.sources.scratch import materialize, materialize_measured

TASTE_PRIOR_VOTES = 1
APPEAL_PRIOR_VOTES = 5

_BALLOT_FIELDS = ("menu_slug", "main_name")
_BRANCH_MENU_KEY = ["branch_id", "menu_slug"]
_UNIFORM_SHARE_SQL = "CAST(1 / size(ballot) AS decimal(8, 7))"


def _explode_vote_options(collected_polls: DataFrame) -> DataFrame:
    """Return one row per vote and ballot entry, with a `chosen` flag."""
    return (
        collected_polls.selectExpr(
            *POLL_KEY, "ballot", f"{_UNIFORM_SHARE_SQL} AS even_share", "inline(voters)"
        )
        .selectExpr(
            *POLL_KEY, "user_id", "choice_index", "even_share", "inline(ballot)"
        )
        .selectExpr("*", "menu_index = choice_index AS chosen")
    )


def fit_tastes(collected_polls: DataFrame) -> DataFrame:
    """Estimate each user's `taste` for each menu type that they were offered."""
    taste_sql = f"(count_if(chosen) + {TASTE_PRIOR_VOTES}) / double(sum(even_share) + {TASTE_PRIOR_VOTES})"
    return (
        _explode_vote_options(collected_polls)
        .groupBy("user_id", "menu_slug")
        .agg(F.expr(taste_sql).alias("taste"))
    )


def fit_appeal(collected_polls: DataFrame) -> DataFrame:
    """Estimate each main dish's `appeal` across all branches."""
    appeal_sql = f"(sum(votes) + {APPEAL_PRIOR_VOTES}) / double(sum(expected) + {APPEAL_PRIOR_VOTES})"
    return (
        collected_polls.selectExpr(
            f"total_votes * {_UNIFORM_SHARE_SQL} AS expected", "inline(ballot)"
        )
        .groupBy("main_name")
        .agg(F.expr(appeal_sql).alias("appeal"))
    )


def predict_choices(
    polls: DataFrame, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of every ballot entry for each vote on or after `holdout_start`."""
    collected_polls = materialize(get_collected_polls(polls, _BALLOT_FIELDS))
    train_df = collected_polls.filter(is_training_day(holdout_start))
    options = _explode_vote_options(
        collected_polls.filter(~is_training_day(holdout_start))
    )
    options = lookup_join(options, fit_appeal(train_df), "main_name", "left")
    options = lookup_join(
        options, fit_tastes(train_df), ["user_id", "menu_slug"], "left"
    )
    weight = F.expr("coalesce(taste, 1) * coalesce(appeal, 1)")
    ballot_window = (
        Window.partitionBy(*POLL_KEY, "user_id")
        .orderBy("menu_index")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    probability = weight / F.sum(weight).over(ballot_window)
    return options.select(
        *POLL_KEY, "user_id", "menu_index", "chosen", probability.alias("probability")
    )


def _rank_candidate_dishes(train_df: DataFrame, max_rank: int) -> DataFrame:
    """Return the top `max_rank` main dishes by appeal per branch and menu type, with the rank in `place`."""
    offered_dishes = (
        train_df.selectExpr("branch_id", "inline(ballot)")
        .filter("main_name != ''")
        .selectExpr("branch_id", "coalesce(menu_slug, '') AS menu_slug", "main_name")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy(*_BRANCH_MENU_KEY).orderBy(F.desc("appeal"), "main_name")
    )
    return (
        lookup_join(offered_dishes, fit_appeal(train_df), "main_name")
        .withColumn("place", rank)
        .filter(f"place <= {max_rank}")
    )


def recommend_dishes(
    polls: DataFrame, holdout_start: dt.date = HOLDOUT_START, top: int = 5
) -> DataFrame:
    """Recommend each user the `top` main dishes from their branches' ballots that they have not voted for.

    Within a branch and menu type, the dish ranking is the same for every user. A user's best new dishes are
    therefore among the first `top` plus the number they have tried, so pruning the rest does not change the result.
    """
    train_df = materialize(
        get_collected_ballots(
            polls.filter(is_training_day(holdout_start)), _BALLOT_FIELDS
        )
    )
    voted_dishes = explode_votes(train_df).select(
        "user_id", "branch_id", "entry.main_name"
    )
    rank_limits, metrics = materialize_measured(
        voted_dishes.groupBy("user_id").agg(
            (F.count_distinct("main_name") + top).alias("depth")
        ),
        deepest=F.expr("coalesce(max(depth), 0)"),
    )
    candidates = materialize(_rank_candidate_dishes(train_df, metrics["deepest"]))
    user_menus = (
        voted_dishes.select("user_id", "branch_id")
        .distinct()
        .join(rank_limits, "user_id")
        .join(
            candidates.groupBy(*_BRANCH_MENU_KEY).agg(F.max("place").alias("places")),
            "branch_id",
        )
    )
    user_menus = lookup_join(
        user_menus, fit_tastes(train_df), ["user_id", "menu_slug"], "left"
    )
    score_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "main_name")
    return (
        spread(user_menus, "user_id", "branch_id")
        .selectExpr(
            "user_id",
            *_BRANCH_MENU_KEY,
            "taste",
            "explode(sequence(1, int(least(places, depth)))) AS place",
        )
        .join(candidates, [*_BRANCH_MENU_KEY, "place"])
        .selectExpr(
            "user_id",
            "main_name",
            "coalesce(taste, 1) * appeal AS score",
            "false AS is_tried",
        )
        .union(voted_dishes.selectExpr("user_id", "main_name", "NULL", "true"))
        .groupBy("user_id", "main_name")
        .agg(F.max("score").alias("score"), F.bool_or("is_tried").alias("is_tried"))
        .filter("NOT is_tried")
        .withColumn("place", F.row_number().over(score_window))
        .filter(f"place <= {top}")
        .selectExpr("user_id", "bigint(place) AS dish_rank", "main_name", "score")
    )
