"""Tally polls from the live feed, using the reaction state as of a deadline."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import MESSAGE_KEY
from noontable.functions.dates import make_zoned_timestamp
from noontable.operators import reactions, tally

# Polls from different days may share a message, so the key includes each poll's deadline.
_TALLY_KEY = [*MESSAGE_KEY, "deadline"]


def tally_at_deadlines(
    ballots: DataFrame, actions: DataFrame, closing_times: list[dt.time], zone: str
) -> DataFrame:
    """Tally every ballot once per closing time on its menu date, adding `deadline` and `winner`.

    `actions` is the output of `reactions.get_number_actions`. A user's selection is active if their
    last action on that number strictly before the deadline is an add.
    """
    deadlines = F.array(
        *(
            make_zoned_timestamp("menu_date", time, zone)
            for time in dict.fromkeys(closing_times)
        )
    )
    ballots = ballots.withColumn("deadline", F.explode(deadlines))
    active_votes = (
        actions.join(ballots.select(*_TALLY_KEY).distinct(), MESSAGE_KEY)
        .filter("action_order.ts < deadline")
        .groupBy(*_TALLY_KEY, "user_id", "number")
        .agg(F.max("action_order").alias("last"))
        .filter("last.is_add")
    )
    patterns = tally.aggregate_selection_patterns(
        reactions.collect_numbers_per_user(active_votes, _TALLY_KEY), _TALLY_KEY
    )
    polls = ballots.join(patterns, _TALLY_KEY, "left").withColumn(
        "patterns", F.expr("coalesce(patterns, array())")
    )
    return tally.with_winner(tally.count_lowest(polls))
