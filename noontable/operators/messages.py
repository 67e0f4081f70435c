"""Format the messages that are posted to a team's channel or stored with a poll."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.domain import CLOSING_TIME, POLL_KEY

# Ballot fields required by each message type.
ANNOUNCEMENT_FIELDS = ("emoji", "menu_type", "label")
SUMMARY_FIELDS = ("emoji", "menu_type")
RESULT_FIELDS = ("emoji", "menu_type", "main_name", "side_name")

# Message templates. Links always have a label because the chat service shows a preview card for bare URLs.
HEADING_TEMPLATE = "🍽️ Bugünün öğle menüsü seçenekleri — %s 🍽️"
LINK_TEMPLATE = "<%s|menüye git>"
VOTING_INSTRUCTIONS = "Numarasına dokunarak oy ver; tabağını kendin de kurabilirsin."
CALORIE_NOTE = "(Kaloriler yemek adından hesaplanan yaklaşık değerlerdir.)"
DEADLINE_TEMPLATE = (
    "⏰ Oylamanın kapanış saati %s. O saate kadar oy vermeyenler için %s seçilir."
)
SUMMARY_TEMPLATE = "%s — %s votes\n%s"
NO_VOTES_TEMPLATE = "No votes — defaulting to the general menu (%s)"
DROPPED_VOTERS_TEMPLATE = "Not counted for choosing several menus: %s"
RESULT_TEMPLATE = "🍽️ Öğle Yemeği sonuçları — %s  (%s oy)\n%s\nKazanan: %s"
MIN_DOT_LEADER_LENGTH = 7

# Rotated daily, by day of year.
MOTIVATIONAL_MESSAGES = (
    "Sıcak bir tabak, yoğun bir sabahın en iyi ödülüdür.",
    "Ekrandan kalk, sofraya otur.",
    "En iyi fikirler çorba soğumadan gelir.",
    "Bir oy ver, gerisini mutfak halletsin.",
    "Mola da işin bir parçasıdır.",
    "Bugün yeni bir tat denemeye ne dersin?",
    "Sohbetin tadı sofrada çıkar.",
)


def _menu_name_sql(entry: str) -> str:
    return f"concat_ws('', {entry}.emoji, ' ', {entry}.menu_type)"


_DEFAULT_MENU_SQL = _menu_name_sql("filter(ballot, e -> e.is_default)[0]")
_ENTRIES_BY_VOTES_SQL = (
    "sort_array(transform(ballot, e -> struct(-e.votes AS rank, e AS entry))).entry"
)
_CAPTION_SQL = (
    f"concat_ws('', {_menu_name_sql('e')}, ' — ', e.main_name, ' + ', e.side_name)"
)


def _format_menu_date() -> Column:
    return F.expr("string(menu_date)")


def announcements(
    ballots: DataFrame,
    branches: DataFrame,
    closing_time: dt.time = CLOSING_TIME,
    motivations: Sequence[str] = MOTIVATIONAL_MESSAGES,
) -> DataFrame:
    """Build each ballot's announcement message and its parts. Branches missing from `branches` get no link."""
    message_parts = ballots.join(
        branches.select("branch_id", "base_url"), "branch_id", "left"
    ).select(
        *POLL_KEY,
        "menu_date",
        F.format_string(HEADING_TEMPLATE, _format_menu_date()).alias("heading"),
        F.expr(
            f"(dayofyear(menu_date) - 1) % {len(motivations)} + 1L AS motivation_number"
        ),
        F.array_join("ballot.label", "\n").alias("menu_lines"),
        F.when(
            F.isnotnull("base_url"), F.format_string(LINK_TEMPLATE, "base_url")
        ).alias("link"),
        F.expr(_DEFAULT_MENU_SQL).alias("default_menu"),
    )
    motivation = F.elt(
        F.col("motivation_number").cast("int"),
        *(F.lit(f'"{line}"') for line in motivations),
    )
    lines = [
        "heading",
        motivation,
        "menu_lines",
        F.concat_ws(" ", F.lit(VOTING_INSTRUCTIONS), "link"),
        F.lit(CALORIE_NOTE),
        F.format_string(
            DEADLINE_TEMPLATE, F.lit(f"{closing_time:%H:%M}"), "default_menu"
        ),
    ]
    return message_parts.withColumn("message", F.concat_ws("\n", *lines))


def format_summary() -> Column:
    """Format a tallied poll's date, total votes and per-menu counts, or a notice if it has no votes."""
    vote_counts = F.expr(
        f"""array_join(transform(filter({_ENTRIES_BY_VOTES_SQL}, e -> e.votes > 0),
                                 e -> {_menu_name_sql("e")} || ' ' || e.votes), ' | ')"""
    )
    return F.when(
        F.expr("total_votes > 0"),
        F.format_string(
            SUMMARY_TEMPLATE, _format_menu_date(), "total_votes", vote_counts
        ),
    ).otherwise(F.format_string(NO_VOTES_TEMPLATE, F.expr(_DEFAULT_MENU_SQL)))


def format_summary_with_dropped_voters() -> Column:
    """Extend `format_summary` with a line reporting `dropped_voters`, if there are any."""
    note = F.when(
        F.expr("dropped_voters > 0"),
        F.format_string(DROPPED_VOTERS_TEMPLATE, "dropped_voters"),
    )
    return F.concat_ws("\n", format_summary(), note)


def format_result_message() -> Column:
    """Format the result message for a tallied poll with a `winner`, aligning vote counts with dot leaders."""
    width_sql = f"array_max(transform(ballot, e -> length({_CAPTION_SQL}))) + {MIN_DOT_LEADER_LENGTH}"
    line_sql = f"concat_ws(' ', {_CAPTION_SQL}, repeat('.', width - length({_CAPTION_SQL})), e.votes)"
    lines = F.expr(
        f"transform(array({width_sql}), width -> transform({_ENTRIES_BY_VOTES_SQL}, e -> {line_sql}))[0]"
    )
    winner = F.expr(_menu_name_sql("winner"))
    return F.format_string(
        RESULT_TEMPLATE,
        _format_menu_date(),
        "total_votes",
        F.array_join(lines, "\n"),
        winner,
    )
