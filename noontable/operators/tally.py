"""Count votes and determine winners.

A tallied poll is a single row in which each `ballot` entry has a `votes` field. Whether the votes come from
reactions or stored responses, the winner and the messages are computed as column expressions on that row.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import MESSAGE_KEY, POLL_KEY
from noontable.functions.evaluation import evaluate_once
from noontable.operators.ballots import parse_poll_ballots
from noontable.operators.reactions import FETCH_KEY
from noontable.operators.skew import concat_ordered_by_key, lookup_join
from noontable.sources.scratch import materialize_measured

# Ballot entry fields required to place an order.
ORDER_FIELDS = (
    "menu_slug",
    "main_name",
    "main_option_id",
    "side_name",
    "side_option_id",
    "total_price",
    "approx_calories",
    "menu_url",
)


def get_open_ballots(polls: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return the ballots of polls that have been posted but not yet collected."""
    return parse_poll_ballots(
        polls.filter("updated_at IS NULL AND message_ts IS NOT NULL"), fields
    )


def entry_sql(index: str) -> str:
    """Return SQL that looks up the `ballot` entry with the given menu index."""
    return f"get(ballot, int(array_position(ballot.menu_index, {index})) - 1)"


def choice_text_sql(entry: str) -> str:
    """Return SQL that strips the leading number from an entry's label."""
    prefix = f"{entry}.menu_index || '. '"
    return f"substr({entry}.label, if(startswith({entry}.label, {prefix}), length({prefix}) + 1, 1))"


def with_votes(polls: DataFrame, votes_sql: str) -> DataFrame:
    """Set `votes` on each ballot entry `e` from `votes_sql` and add `total_votes`, producing tallied polls."""
    fields = [
        f"e.{name}"
        for name in polls.schema["ballot"].dataType.elementType.names
        if name != "votes"
    ]
    tallied_ballot_sql = f"transform(ballot, e -> struct({', '.join(fields)}, bigint({votes_sql}) AS votes))"
    return polls.withColumn("ballot", F.expr(tallied_ballot_sql)).withColumn(
        "total_votes", F.expr("aggregate(ballot, 0L, (total, e) -> total + e.votes)")
    )


def with_winner(tallied_polls: DataFrame) -> DataFrame:
    """Add `winner` and `decided_by`. The most votes wins; ties go to the default, then the lowest index."""
    decided_by_sql = """
        CASE WHEN total_votes = 0 THEN 'no_votes'
             WHEN size(leaders) = 1 THEN 'most_votes'
             WHEN exists(leaders, e -> e.is_default) THEN 'tie_default'
             ELSE 'tie_lowest' END"""
    leaders_sql = "transform(array(array_max(ballot.votes)), most -> filter(ballot, e -> e.votes = most))[0]"
    winner_sql = "coalesce(get(filter(leaders, e -> e.is_default), 0), get(leaders, 0))"
    return (
        tallied_polls.withColumn("leaders", evaluate_once(leaders_sql))
        .withColumns(
            {"winner": F.expr(winner_sql), "decided_by": F.expr(decided_by_sql)}
        )
        .drop("leaders")
    )


def orders(tallied_polls: DataFrame) -> DataFrame:
    """Return the order for each tallied poll's winner. Ballot entries must include `ORDER_FIELDS`."""
    winner_columns = (
        f"winner.{name}" for name in ("menu_index", *ORDER_FIELDS, "votes")
    )
    return with_winner(tallied_polls).selectExpr(
        *POLL_KEY, "menu_date", *winner_columns, "total_votes", "decided_by"
    )


def aggregate_selection_patterns(
    selections: DataFrame, keys: list[str], **measures: str
) -> DataFrame:
    """Aggregate selections to one row per key, with `patterns` holding the user count per distinct set of `numbers`.

    Nine numbers allow at most 512 sets, so the row stays small regardless of team size. `measures` are
    additional SQL aggregates over the users in each set.
    """
    measures = {"people": "count(user_id)", **measures}
    return (
        selections.groupBy(*keys, "numbers")
        .agg(*(F.expr(sql).alias(name) for name, sql in measures.items()))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("numbers", *measures)).alias("patterns"))
    )


def _tally_selection_patterns(polls: DataFrame, vote_condition: str) -> DataFrame:
    """Tally polls from their `patterns`, counting choice `c` toward entry `e` when `vote_condition` holds.

    Adds `choices`, which pairs each `pattern` with `chosen`, the subset of its numbers that are on the ballot.
    """
    choices_sql = "transform(patterns, p -> struct(p AS pattern, array_intersect(p.numbers, ballot.menu_index) AS chosen))"
    return with_votes(
        polls.withColumn("choices", evaluate_once(choices_sql)),
        _voter_count_sql(vote_condition),
    )


def count_lowest(polls: DataFrame) -> DataFrame:
    """Tally polls from their `patterns`, counting each user's lowest-numbered choice on the ballot."""
    return _tally_selection_patterns(polls, "array_min(c.chosen) = e.menu_index")


def count_single_choices(polls: DataFrame) -> DataFrame:
    """Tally polls from their `patterns` under the single-choice policy, excluding users who chose multiple menus."""
    return _tally_selection_patterns(polls, "c.chosen = array(e.menu_index)")


def count_reactions(
    ballots: DataFrame, selections: DataFrame, drop_multi_voters: bool = False
) -> DataFrame:
    """Tally each ballot once per fetch of its message in `selections`, and add that fetch's `fetched_at`."""
    count_votes = count_single_choices if drop_multi_voters else count_lowest
    return count_votes(
        ballots.join(aggregate_selection_patterns(selections, FETCH_KEY), MESSAGE_KEY)
    )


def _voter_count_sql(condition: str) -> str:
    """Return SQL that counts the users in a tallied poll whose choice `c` satisfies `condition`."""
    return f"aggregate(choices, 0L, (total, c) -> total + if({condition}, c.pattern.people, 0))"


def explode_tally(tallied_polls: DataFrame) -> DataFrame:
    """Return one row per ballot entry, including those with no votes. Entries must include `menu_slug` and `label`."""
    return tallied_polls.selectExpr(
        *POLL_KEY, "total_votes", "explode_outer(ballot) AS e"
    ).selectExpr(
        *POLL_KEY,
        "e.menu_index",
        "e.menu_slug",
        "e.is_default",
        f"{choice_text_sql('e')} AS label",
        "e.votes",
        "total_votes",
    )


def tally_without_multi_voters(ballots: DataFrame, selections: DataFrame) -> DataFrame:
    """Tally under the single-choice policy. Users who chose multiple menus are listed but not counted."""
    tallied_polls, metrics = materialize_measured(
        count_reactions(ballots, selections), most_votes=F.max("total_votes")
    )
    lowest_choice_tally = with_winner(tallied_polls).withColumn(
        "lowest_winner", F.col("winner.menu_index")
    )
    entry_key = [*POLL_KEY, "menu_index"]
    dropped_votes = (
        _collect_user_choices(
            tallied_polls.select(*POLL_KEY, "message_ts", "ballot"),
            selections.filter("size(numbers) > 1"),
        )
        .filter("size(chosen) > 1")
        .selectExpr(
            *POLL_KEY,
            "explode(chosen.menu_index) AS menu_index",
            "user_id AS dropped_users",
        )
    )
    return (
        with_winner(count_single_choices(lowest_choice_tally))
        .selectExpr("*", "inline_outer(ballot)")
        .withColumn(
            "dropped_votes",
            F.expr(
                _voter_count_sql(
                    "size(c.chosen) > 1 AND array_contains(c.chosen, menu_index)"
                )
            ),
        )
        .join(
            concat_ordered_by_key(
                dropped_votes,
                entry_key,
                "dropped_users",
                "dropped_users",
                metrics["most_votes"] or 0,
            ),
            entry_key,
            "left",
        )
        .selectExpr(
            *entry_key,
            "votes",
            "dropped_votes",
            "coalesce(dropped_users, '') AS dropped_users",
            "menu_index = winner.menu_index AS is_winner",
            "menu_index = lowest_winner AS wins_by_lowest",
        )
    )


def build_portion_plan(
    ballots: DataFrame, selections: DataFrame, team_members: DataFrame
) -> DataFrame:
    """Compute portions per entry, giving voters their own choice and non-voting team members the default.

    Ballot entries must include `menu_slug` and `total_price`. Entries with no portions are omitted.
    """
    members = team_members.selectExpr("branch_id", "user_id", "true AS is_member")
    selections_with_membership = selections.join(
        members, ["branch_id", "user_id"], "left"
    )
    patterns = aggregate_selection_patterns(
        selections_with_membership, MESSAGE_KEY, members="count(is_member)"
    )
    team_sizes = members.groupBy("branch_id").agg(F.count("*").alias("team_size"))
    voting_members_sql = "aggregate(choices, 0L, (total, c) -> total + if(size(c.chosen) > 0, c.pattern.members, 0))"
    return (
        lookup_join(
            count_lowest(ballots.join(patterns, MESSAGE_KEY)),
            team_sizes,
            "branch_id",
            "left",
        )
        .selectExpr(
            *POLL_KEY,
            f"coalesce(team_size, 0) - {voting_members_sql} AS silent_members",
            "inline_outer(ballot)",
        )
        .selectExpr("*", "if(is_default, silent_members, 0) AS default_portions")
        .filter("votes + default_portions > 0")
        .selectExpr(
            *POLL_KEY,
            "menu_index",
            "menu_slug",
            "votes AS chosen_portions",
            "default_portions",
            "round((votes + default_portions) * total_price, 2) AS cost",
        )
    )


def _collect_user_choices(ballots: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per poll and user, with their chosen ballot entries in index order."""
    return (
        selections.filter("user_id IS NOT NULL")
        .join(ballots, MESSAGE_KEY)
        .withColumn(
            "chosen",
            evaluate_once("filter(ballot, e -> array_contains(numbers, e.menu_index))"),
        )
        .filter("size(chosen) > 0")
    )


def explode_reaction_choices(ballots: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per poll, user and chosen menu. Ballot entries must include `menu_slug`."""
    return (
        _collect_user_choices(ballots, selections)
        .selectExpr(
            *POLL_KEY,
            "user_id",
            "bigint(size(chosen)) AS choice_count",
            "inline(chosen)",
        )
        .select(*POLL_KEY, "user_id", "menu_index", "menu_slug", "choice_count")
    )


def get_single_choice_votes(ballots: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per poll and user, with a null `choice_index` for users who chose multiple menus."""
    return _collect_user_choices(ballots, selections).selectExpr(
        *POLL_KEY,
        "user_id",
        "if(size(chosen) = 1, chosen[0].menu_index, NULL) AS choice_index",
        "bigint(size(chosen)) AS choice_count",
    )


def with_display_name(df: DataFrame, chat_users: DataFrame) -> DataFrame:
    """Add `name`, using the real name and falling back to the handle, then the user id."""
    names = chat_users.selectExpr(
        "user_id", "coalesce(nullif(real_name, ''), nullif(name, '')) AS name"
    )
    return df.join(names, "user_id", "left").withColumn(
        "name", F.coalesce("name", "user_id")
    )


def responses(
    ballots: DataFrame,
    selections: DataFrame,
    chat_users: DataFrame,
    drop_multi_voters: bool = False,
) -> DataFrame:
    """Return one vote per poll and user, for their lowest-numbered choice. Ballot entries must include `label`."""
    votes = _collect_user_choices(ballots, with_display_name(selections, chat_users))
    return votes.filter("size(chosen) = 1" if drop_multi_voters else "true").selectExpr(
        *POLL_KEY,
        "user_id",
        "name",
        "chosen[0].menu_index AS choice_index",
        f"{choice_text_sql('chosen[0]')} AS choice",
    )


def count_with_responses(
    ballots: DataFrame,
    selections: DataFrame,
    chat_users: DataFrame,
    drop_multi_voters: bool = False,
) -> DataFrame:
    """Tally polls and serialize `responses` and `tally` as JSON arrays for storage.

    Ballot entries must include `label`, and `selections` must contain a single fetch per message.
    Users who chose multiple menus vote for the lowest-numbered one, or with `drop_multi_voters` are only counted in
    `dropped_voters`. Counts come from selection patterns, and each response is serialized on its own row.
    Only the final `responses` string, which the poll table stores as a single value, is assembled in one task.
    """
    json_options = {"ignoreNullFields": "false"}
    tally_sql = f"transform(ballot, e -> struct(e.menu_index AS index, {choice_text_sql('e')} AS label, e.votes))"
    tallied_polls, metrics = materialize_measured(
        count_reactions(ballots, selections, drop_multi_voters)
        .withColumn(
            "dropped_voters",
            F.expr(f"{_voter_count_sql('size(c.chosen) > 0')} - total_votes"),
        )
        .withColumn("tally", F.to_json(F.expr(tally_sql), json_options))
        .drop("patterns", "choices"),
        most_votes=F.max("total_votes"),
    )
    response_json = F.to_json(
        F.struct("user_id", "name", "choice_index", "choice"), json_options
    )
    ballot_labels = tallied_polls.selectExpr(
        *POLL_KEY,
        "message_ts",
        "transform(ballot, e -> struct(e.menu_index, e.label)) AS ballot",
    )
    user_responses = responses(
        ballot_labels, selections, chat_users, drop_multi_voters
    ).select(*POLL_KEY, "user_id", response_json.alias("responses"))
    poll_responses = concat_ordered_by_key(
        user_responses, POLL_KEY, "user_id", "responses", metrics["most_votes"] or 0
    )
    return tallied_polls.join(poll_responses, POLL_KEY, "left").withColumn(
        "responses", F.expr("concat_ws('', '[', responses, ']')")
    )
