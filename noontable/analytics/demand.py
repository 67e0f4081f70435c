"""Reports on order volume, spend, dish popularity and ballot position bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.operators.cities import with_city
from noontable.operators.polls import get_collected_polls
from noontable.operators.tally import with_winner


def compute_spend_rollup(polls: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up monthly orders, portions, spend and calories at branch, city and company level."""
    orders = with_winner(
        get_collected_polls(polls, ("total_price", "approx_calories"))
    ).selectExpr(
        "trunc(menu_date, 'month') AS month_start",
        "branch_id",
        "total_votes AS portions",
        "winner.*",
    )
    grouping_sets = [
        ["month_start", "city", "branch_id"],
        ["month_start", "city"],
        ["month_start"],
    ]
    totals = (
        with_city(orders, branches)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'branch' WHEN 1 THEN 'city' ELSE 'all' END AS grain"
            ),
            F.expr("count(*) AS order_count"),
            F.expr("sum(portions) AS portions"),
            F.expr("coalesce(sum(portions * total_price), 0) AS spend"),
            F.expr("count_if(total_price IS NULL) AS unpriced_orders"),
            F.expr(
                """try_divide(sum(portions * double(approx_calories)),
                              sum(portions) FILTER (WHERE approx_calories IS NOT NULL)) AS mean_calories"""
            ),
            F.expr("count_if(portions = 0) AS no_vote_orders"),
        )
    )
    return totals.select(
        "month_start", "grain", *totals.drop("month_start", "grain").columns
    )


def rank_top_dishes_by_city(
    polls: DataFrame, branches: DataFrame, top_n: int = 10, min_appearances: int = 3
) -> DataFrame:
    """Return each city's top mains, ranked by vote share in the polls that listed them."""
    rank_window = Window.partitionBy("city").orderBy(
        F.desc("vote_share"), F.desc("votes"), "main_name"
    )
    return (
        with_city(
            get_collected_polls(polls, ("main_name",)).filter("total_votes > 0"),
            branches,
        )
        .selectExpr("city", "total_votes", "inline(ballot)")
        .filter("main_name IS NOT NULL")
        .groupBy("city", "main_name")
        .agg(
            F.count("*").alias("appearances"),
            F.sum("votes").alias("votes"),
            F.sum("total_votes").alias("possible_votes"),
        )
        .filter(f"appearances >= {min_appearances}")
        .withColumn("vote_share", F.expr("votes / possible_votes"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            "city",
            "bigint(place) AS dish_rank",
            "main_name",
            "appearances",
            "votes",
            "possible_votes",
            "vote_share",
        )
    )


def compute_position_bias(polls: DataFrame) -> DataFrame:
    """Compute votes, wins and lift over a uniform vote split per menu, ballot position and default flag."""
    return (
        with_winner(
            get_collected_polls(polls, ("menu_slug",)).filter("total_votes > 0")
        )
        .selectExpr(
            "winner.menu_index AS winning_index",
            "total_votes / size(ballot) AS even_share",
            "inline(ballot)",
        )
        .groupBy("menu_slug", "menu_index", "is_default")
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("sum(votes) AS votes"),
            F.expr("sum(even_share) AS expected_votes"),
            F.expr("sum(votes) / sum(even_share) AS lift"),
            F.expr("count_if(menu_index = winning_index) AS win_count"),
        )
    )
