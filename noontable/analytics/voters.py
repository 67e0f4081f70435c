"""Voter analytics: profiles, menu transitions, cohort retention and turnout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY
from noontable.functions.dates import week_start
from noontable.operators.cities import with_city
from noontable.operators.polls import get_collected_polls, stored_votes, explode_votes
from noontable.operators.tally import with_winner
from noontable.sources.scratch import materialize, materialize_measured

VOTE_SORT_COLUMNS = ["created_at", "branch_id"]

# 2^14 registers: a standard error of 0.8% in at most 8 KB per sketch.
HLL_PRECISION = 14


def _assign_vote_spans(collected_polls: DataFrame) -> DataFrame:
    """Return votes with a `won` flag and a `span`, the ID of a range partition of consecutive polls.

    A user votes at most once per poll. Sorting their votes within each span and then merging the
    spans therefore keeps every window partition small, even for an account that votes in every poll.
    """
    partitioned_polls = (
        with_winner(collected_polls)
        .repartitionByRange(*VOTE_SORT_COLUMNS)
        .withColumn("span", F.spark_partition_id())
    )
    return explode_votes(partitioned_polls).selectExpr(
        "*", "choice_index = winner.menu_index AS won"
    )


def _compute_longest_losing_streaks(collected_polls: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("user_id", "span").orderBy(*VOTE_SORT_COLUMNS)
    merge_spans_sql = """aggregate(
        sort_array(collect_list(struct(span, opening, longest, closing, has_win))),
        struct(0L AS running, 0L AS longest),
        (so_far, s) -> struct(if(s.has_win, s.closing, so_far.running + s.opening) AS running,
                              greatest(so_far.longest, so_far.running + s.opening, s.longest) AS longest)
        ).longest"""
    return (
        _assign_vote_spans(collected_polls)
        .withColumn("wins_so_far", F.count_if("won").over(span_window))
        .groupBy("user_id", "span", "wins_so_far")
        .agg(F.expr("count_if(NOT won) AS losses"))
        .groupBy("user_id", "span")
        .agg(
            F.expr("sum(if(wins_so_far = 0, losses, 0)) AS opening"),
            F.expr("max(losses) AS longest"),
            F.expr("max_by(losses, wins_so_far) AS closing"),
            F.expr("max(wins_so_far) > 0 AS has_win"),
        )
        .groupBy("user_id")
        .agg(F.expr(merge_spans_sql).alias("longest_losing_streak"))
    )


def build_voter_profiles(polls: DataFrame) -> DataFrame:
    """Compute each voter's favourite menu, mean price and calories, win count and longest losing streak."""
    collected_polls = materialize(
        get_collected_polls(polls, ("menu_slug", "total_price", "approx_calories"))
    )
    voter_stats = (
        explode_votes(with_winner(collected_polls))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("vote_count"),
            F.count_distinct("branch_id").alias("branch_count"),
            F.mode("entry.menu_slug", deterministic=True).alias("favourite_slug"),
            F.avg("entry.total_price").alias("mean_price"),
            F.avg("entry.approx_calories").alias("mean_calories"),
            F.expr("count_if(choice_index = winner.menu_index) AS win_count"),
        )
    )
    return voter_stats.join(_compute_longest_losing_streaks(collected_polls), "user_id")


def compute_menu_transitions(polls: DataFrame) -> DataFrame:
    """Compute the probability of each next menu choice, given a voter's previous choice and whether it won."""
    span_window = Window.partitionBy("user_id", "span").orderBy(*VOTE_SORT_COLUMNS)
    # Put the first and last votes of a user's spans in one window partition to find transitions across spans.
    boundary_window = Window.partitionBy(
        "user_id", F.expr("if(is_first OR to_slug IS NULL, -1, span)")
    ).orderBy(*VOTE_SORT_COLUMNS)
    from_state_cols = ["from_slug", "after_win"]
    return (
        _assign_vote_spans(get_collected_polls(polls, ("menu_slug",)))
        .selectExpr(
            "user_id",
            "span",
            *VOTE_SORT_COLUMNS,
            "entry.menu_slug AS from_slug",
            "won AS after_win",
        )
        .filter("from_slug IS NOT NULL")
        .withColumns(
            {
                "to_slug": F.lead("from_slug").over(span_window),
                "is_first": F.row_number().over(span_window) == 1,
            }
        )
        .withColumn(
            "to_slug", F.coalesce("to_slug", F.lead("from_slug").over(boundary_window))
        )
        .filter("to_slug IS NOT NULL")
        .groupBy(*from_state_cols, "to_slug")
        .agg(F.count("*").alias("transition_count"))
        .withColumn(
            "probability",
            F.col("transition_count")
            / F.sum("transition_count").over(Window.partitionBy(*from_state_cols)),
        )
    )


def compute_cohort_retention(polls: DataFrame) -> DataFrame:
    """Compute retention for weekly cohorts of new voters through the latest vote's week, including inactive weeks."""
    activity = (
        stored_votes(polls, ())
        .groupBy("user_id")
        .agg(F.collect_set(week_start("menu_date")).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy("cohort_week", "week")
        .count()
    )
    activity, metrics = materialize_measured(activity, last_week=F.max("week"))
    max_week_number = (F.datediff(F.lit(metrics["last_week"]), "cohort_week") / 7).cast(
        "bigint"
    )
    return (
        activity.groupBy("cohort_week")
        .agg(F.expr("map_from_entries(collect_list(struct(week, count))) AS active"))
        .withColumn("week_number", F.explode(F.sequence(F.lit(0), max_week_number)))
        .selectExpr(
            "cohort_week",
            "week_number",
            "active[cohort_week] AS cohort_size",
            "coalesce(active[date_add(cohort_week, int(7 * week_number))], 0) AS active_voters",
        )
        .withColumn("retention", F.expr("active_voters / cohort_size"))
    )


def compute_turnout_trend(polls: DataFrame, chat_users: DataFrame) -> DataFrame:
    """Compute each team's daily turnout, with distinct and mean voter counts over a rolling seven-day window."""
    next_vote_date = F.lead("menu_date").over(
        Window.partitionBy("branch_id", "user_id").orderBy("menu_date")
    )
    # A user stays active for seven days after a vote or until their next vote, which avoids double counting.
    # A poll without voters yields a row with a null user, so its day still counts as having an order.
    active_days = (
        get_collected_polls(polls)
        .selectExpr(*BRANCH_DAY_KEY, "explode_outer(voters.user_id) AS user_id")
        .distinct()
        .withColumn(
            "days_active", F.least(F.datediff(next_vote_date, "menu_date"), F.lit(7))
        )
        .join(
            chat_users.selectExpr("user_id", "branch_id AS home_branch"),
            "user_id",
            "left",
        )
        .selectExpr("*", "explode(sequence(0, days_active - 1)) AS age")
    )
    daily_counts = (
        active_days.groupBy(
            "branch_id", F.expr("date_add(menu_date, age) AS menu_date")
        )
        .agg(
            F.expr("min(age) = 0 AS has_order"),
            F.expr("count(user_id) FILTER (WHERE age = 0) AS voters"),
            F.expr("count_if(age = 0 AND home_branch = branch_id) AS team_voters"),
            F.expr("count(user_id) AS voters_7d"),
        )
        .filter("has_order")
    )
    rolling_7d_window = (
        Window.partitionBy("branch_id")
        .orderBy(F.unix_date("menu_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_counts.join(
            chat_users.groupBy("branch_id").agg(F.count("*").alias("team_size")),
            "branch_id",
            "left",
        )
        .withColumn("mean_voters_7d", F.avg("voters").over(rolling_7d_window))
        .selectExpr(
            *BRANCH_DAY_KEY,
            "voters",
            "coalesce(team_size, 0) AS team_size",
            "team_voters",
            "team_voters / team_size AS turnout",
            "voters_7d",
            "mean_voters_7d",
        )
    )


def estimate_distinct_voters(polls: DataFrame, branches: DataFrame) -> DataFrame:
    """Estimate distinct voters per city and week. Totals merge the HyperLogLog sketches to avoid double counting."""
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'city_week' WHEN 1 THEN 'city' WHEN 2 THEN 'week' ELSE 'all' END"
    return (
        with_city(get_collected_polls(polls), branches)
        .select("city", week_start("menu_date").alias("week_start"), F.inline("voters"))
        .groupBy("city", "week_start")
        .agg(
            F.count("*").alias("votes"),
            F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION).alias("sketch"),
        )
        .cube("city", "week_start")
        .agg(
            F.expr(grain_sql).alias("grain"),
            F.sum("votes").alias("vote_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_voters"),
        )
        .select("grain", "city", "week_start", "vote_count", "approx_voters")
    )
