"""Parse reactions from payloads fetched from the chat service and from its live event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.domain import MESSAGE_KEY, NUMBER_EMOJI
from noontable.functions.evaluation import evaluate_once
from noontable.functions.json import (
    parse_json_array_sql,
    parse_json_value_sql,
    mask_escapes_sql,
)
from noontable.operators.skew import lookup_join, broadcast_join_if_small
from noontable.sources.scratch import materialize

FETCH_KEY = [*MESSAGE_KEY, "fetched_at"]

_REACTION_FIELDS = "name: string, users: array<string>"


def parse_emoji_number() -> Column:
    """Map `emoji_name` to its ballot number, or null if it is not a number emoji."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {number}" for number, name in enumerate(NUMBER_EMOJI, 1)
    )
    return F.expr(f"CASE emoji_name {when_clauses} END")


def exclude_bots(df: DataFrame, bots: DataFrame) -> DataFrame:
    """Drop rows from the bot accounts that seed the reactions. Rows with a null `user_id` are kept."""
    return broadcast_join_if_small(df, bots, "user_id", "left_anti")


def parse_valid_payloads(payloads: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the payloads that are complete JSON with "ok" true, returning parsed `reactions` and `extra_cols`."""
    strict_parse_sql = parse_json_value_sql(
        "payload", f"struct<ok: boolean, reactions: array<struct<{_REACTION_FIELDS}>>>"
    )
    envelope_sql, masked_envelope_sql = (
        parse_json_value_sql(payload_sql, "struct<ok: boolean, reactions: string>")
        for payload_sql in ("payload", mask_escapes_sql("payload"))
    )
    reactions_sql = f"""if(contains({masked_envelope_sql}.reactions, '"'), {parse_json_array_sql("read.reactions", _REACTION_FIELDS)}, NULL)"""
    fallback_parse_sql = f"transform(array({envelope_sql}), read -> struct(read.ok, {reactions_sql} AS reactions))[0]"
    return (
        payloads.withColumn(
            "parsed",
            evaluate_once(f"coalesce({strict_parse_sql}, {fallback_parse_sql})"),
        )
        .filter("parsed.ok")
        .select(*FETCH_KEY, "parsed.reactions", *extra_cols)
    )


def get_latest_fetch_times(fetches: DataFrame) -> DataFrame:
    """Return one row per message, with the `fetched_at` of its latest valid fetch."""
    return fetches.groupBy(*MESSAGE_KEY).agg(F.max("fetched_at").alias("fetched_at"))


def filter_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Keep all rows from each message's latest valid fetch. `fetches` is scanned twice."""
    return lookup_join(fetches, get_latest_fetch_times(fetches), FETCH_KEY, "left_semi")


def parse_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return each message's latest valid fetch, materializing first so each payload is parsed only once."""
    return filter_latest_fetches(materialize(parse_valid_payloads(payloads)))


def explode_reactions(fetches: DataFrame) -> DataFrame:
    """Explode fetches to one row per emoji and user. A fetch with no reactions yields one row with both null."""
    return fetches.selectExpr(*FETCH_KEY, "inline_outer(reactions)").selectExpr(
        *FETCH_KEY, "name AS emoji_name", "explode_outer(users) AS user_id"
    )


def get_active_reactions(fetches: DataFrame) -> DataFrame:
    """Return one row per message, emoji and user in the given fetches, including bots and non-number emoji."""
    return (
        explode_reactions(fetches)
        .filter("emoji_name IS NOT NULL AND user_id IS NOT NULL")
        .select(*MESSAGE_KEY, "emoji_name", "user_id", "fetched_at")
        .distinct()
    )


def collect_numbers_per_user(df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate (keys, `user_id`, `number`) rows to one per key and user, with sorted distinct `numbers`."""
    numbers_sql = (
        f"filter(sequence(1L, {len(NUMBER_EMOJI)}L), n -> getbit(bits, n) = 1)"
    )
    return (
        df.groupBy(*keys, "user_id")
        .agg(
            F.expr(
                "bit_or(shiftleft(1, number)) FILTER (WHERE user_id IS NOT NULL) AS bits"
            )
        )
        .selectExpr(*keys, "user_id", f"{numbers_sql} AS numbers")
    )


def get_user_selections(fetches: DataFrame, bots: DataFrame) -> DataFrame:
    """Return one row per fetch and non-bot user, with the `numbers` they reacted with.

    Every fetch also gets a placeholder row with no user or numbers, so fetches with no votes are preserved.
    """
    padded_fetches = fetches.withColumn(
        "reactions", F.expr("array_append(reactions, NULL)")
    )
    user_reactions = exclude_bots(explode_reactions(padded_fetches), bots).withColumn(
        "number", parse_emoji_number()
    )
    return collect_numbers_per_user(
        user_reactions.filter("number IS NOT NULL OR user_id IS NULL"), FETCH_KEY
    )


def get_latest_selections(payloads: DataFrame, bots: DataFrame) -> DataFrame:
    """Return the user selections from each message's latest valid fetch; see `get_user_selections`."""
    return get_user_selections(parse_latest_payloads(payloads), bots)


def get_reaction_actions(events: DataFrame) -> DataFrame:
    """Return add and remove events with an `action_order` sort key, whose maximum determines the current state."""
    return events.filter("action IN ('add', 'remove')").selectExpr(
        "*", "struct(ts, event_id, action = 'add' AS is_add) AS action_order"
    )


def get_number_actions(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Return the actions in which a non-bot user adds or removes a `number` reaction on a message."""
    return (
        get_reaction_actions(exclude_bots(events, bots))
        .select(
            *MESSAGE_KEY,
            "user_id",
            parse_emoji_number().alias("number"),
            "action_order",
        )
        .filter("message_ts IS NOT NULL AND user_id IS NOT NULL AND number IS NOT NULL")
    )
