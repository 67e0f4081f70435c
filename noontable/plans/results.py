"""Derive orders from vote tallies, and queue result messages and their corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import MESSAGE_KEY, POLL_KEY
from noontable.operators import messages, reactions, tally
from noontable.operators.skew import first_per_key
from noontable.sources.scratch import materialize
from noontable.sources.store import Store
from noontable.sources.tables import MaterializedRows

# The ballot fields required by `build_outcomes`.
OUTCOME_FIELDS = tuple(dict.fromkeys((*tally.ORDER_FIELDS, *messages.RESULT_FIELDS)))


def build_outcomes(tallies: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pick each tallied poll's winner and return its order and result message columns, plus `extra_columns`."""
    return tally.with_winner(tallies).select(
        *POLL_KEY,
        "menu_date",
        "message_ts",
        F.size("ballot").cast("bigint").alias("entry_count"),
        F.col("ballot.votes").alias("entry_votes"),
        "total_votes",
        "decided_by",
        "winner.*",
        F.col("winner.menu_index").alias("winner_index"),
        messages.format_result_message().alias("message"),
        *extra_columns,
    )


def queue_results(store: Store, outcomes: MaterializedRows) -> None:
    """Queue a revision for each outcome whose votes differ from the previous one, ordered by `fetched_at`.

    The comparison starts from a poll's latest stored revision and ignores older payloads, so replays are idempotent.
    """
    outbox = store.result_messages.ensure()
    latest_revisions = first_per_key(
        outbox.read(outcomes.partitions), POLL_KEY, F.desc("revision")
    ).select(
        *POLL_KEY,
        F.struct("revision", "fetched_at", "entry_votes", "winner_index").alias("last"),
    )
    poll_window = Window.partitionBy(*POLL_KEY).orderBy("fetched_at")
    previous_columns = {
        f"previous_{name}": F.coalesce(F.lag(name).over(poll_window), f"last.{name}")
        for name in ("entry_votes", "winner_index")
    }
    revisions = (
        outcomes.rows.join(latest_revisions, POLL_KEY, "left")
        .filter("last IS NULL OR fetched_at >= coalesce(last.fetched_at, fetched_at)")
        .withColumns(previous_columns)
        .filter("entry_votes IS DISTINCT FROM previous_entry_votes")
        .withColumn(
            "revision",
            F.coalesce("last.revision", F.lit(0)) + F.row_number().over(poll_window),
        )
    )
    outbox.append(MaterializedRows(revisions, outcomes.partitions))


def queue_corrections(
    store: Store, polls: DataFrame, payloads: DataFrame, bots: DataFrame
) -> None:
    """Tally each valid payload of every open poll separately, and queue the first result and each change."""
    ballots = materialize(tally.get_open_ballots(polls, OUTCOME_FIELDS))
    selections = reactions.get_user_selections(
        reactions.parse_valid_payloads(
            payloads.join(ballots, MESSAGE_KEY, "left_semi")
        ),
        bots,
    )
    queue_results(
        store,
        store.result_messages.pin(
            build_outcomes(tally.count_reactions(ballots, selections), "fetched_at")
        ),
    )
