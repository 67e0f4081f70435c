"""Parse and serialize the ballot JSON array that a poll stores in `menus`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, POLL_KEY
from noontable.functions.evaluation import evaluate_once
from noontable.functions.json import parse_json_array_sql

_DISH_SCHEMA = "struct<name: string, option_id: string, extra_price: double>"

# Maps each ballot entry column to its path in the stored JSON and the type of that path's top-level key.
ENTRY_FIELDS = {
    "menu_slug": ("menu_slug", "string"),
    "menu_type": ("type", "string"),
    "emoji": ("emoji", "string"),
    "main_name": ("main.name", _DISH_SCHEMA),
    "main_option_id": ("main.option_id", _DISH_SCHEMA),
    "main_extra_price": ("main.extra_price", _DISH_SCHEMA),
    "side_name": ("side.name", _DISH_SCHEMA),
    "side_option_id": ("side.option_id", _DISH_SCHEMA),
    "side_extra_price": ("side.extra_price", _DISH_SCHEMA),
    "total_price": ("total_price", "double"),
    "approx_calories": ("approx_calories", "bigint"),
    "menu_url": ("menu_url", "string"),
    "label": ("label", "string"),
}


def distinct_polls(polls: DataFrame, *columns: str) -> DataFrame:
    """Select the poll key and `columns`, and drop duplicate rows.

    Call this before parsing. Duplicates compress very well, so one input split can hold any number of
    them, and hash-based deduplication is far cheaper than parsing each one.
    """
    return polls.select(*POLL_KEY, *columns).distinct()


def with_ballot(
    polls: DataFrame, fields: Iterable[str] = tuple(ENTRY_FIELDS)
) -> DataFrame:
    """Replace `menus` with `ballot`: an array of (`menu_index`, `is_default`, *fields) in index order.

    Only the requested fields are parsed. Entries without an integer index are dropped, duplicate indices keep
    their first entry, and exactly one entry is the default. Malformed JSON yields an empty ballot.
    """
    paths = {name: ENTRY_FIELDS[name][0] for name in fields}
    json_schema = {"index": "bigint", "default": "boolean"}
    json_schema.update(
        (path.split(".")[0], ENTRY_FIELDS[name][1]) for name, path in paths.items()
    )
    parsed_sql = parse_json_array_sql(
        "menus",
        ", ".join(f"`{key}`: {data_type}" for key, data_type in json_schema.items()),
    )
    columns = ["e.index AS menu_index", "e.index = default_index AS is_default"]
    columns += [f"e.{path} AS {name}" for name, path in paths.items()]
    sortable_sql = f"transform(coalesce({parsed_sql}, array()), (e, place) -> struct(e.index, place AS place, e AS entry))"
    deduplicated_sql = "filter(stored, (e, i) -> e.index IS NOT NULL AND NOT e.index <=> get(stored, i - 1).index)"
    return (
        polls.withColumn("stored", evaluate_once(f"sort_array({sortable_sql}).entry"))
        .withColumn("stored", F.expr(deduplicated_sql))
        .withColumn(
            "default_index",
            evaluate_once(
                "coalesce(get(filter(stored, e -> e.`default`), 0), get(stored, 0)).index"
            ),
        )
        .withColumn(
            "ballot",
            evaluate_once(f"transform(stored, e -> struct({', '.join(columns)}))"),
        )
        .drop("menus", "stored", "default_index")
    )


def parse_poll_ballots(
    polls: DataFrame, fields: Iterable[str] = tuple(ENTRY_FIELDS)
) -> DataFrame:
    """Return the key, date, message timestamp and `ballot` of each distinct poll with a valid, non-empty ballot."""
    return with_ballot(
        distinct_polls(polls, "menu_date", "message_ts", "menus"), fields
    ).filter("size(ballot) > 0")


def with_ballot_summary(polls: DataFrame) -> DataFrame:
    """Add the `entry_count` and `default_slug` of the ballot in `menus`; 0 and null if there is none."""
    return with_ballot(
        polls.withColumn("json", F.col("menus")), ("menu_slug",)
    ).selectExpr(
        *("json AS menus" if name == "menus" else name for name in polls.columns),
        "bigint(size(ballot)) AS entry_count",
        "get(filter(ballot, e -> e.is_default), 0).menu_slug AS default_slug",
    )


def explode_ballot_entries(polls: DataFrame) -> DataFrame:
    """Explode the stored ballots into one typed row per entry."""
    menu_fields = ["menu_slug", "menu_type", "emoji"]
    lunch_fields = [name for name in ENTRY_FIELDS if name not in menu_fields]
    return (
        parse_poll_ballots(polls)
        .selectExpr("*", "inline(ballot)")
        .selectExpr(
            *POLL_KEY,
            "menu_date",
            "message_ts",
            "menu_index",
            *menu_fields,
            "is_default",
            *lunch_fields,
        )
    )


def ballots_to_json(entries: DataFrame) -> DataFrame:
    """Serialize composed ballot entries into one JSON array per branch-day, in index order.

    Null fields are included. Only the default entry has the key "default".
    """

    def build_entry_sql(default_field_sql: str) -> str:
        return f"""to_json(struct(
            menu_index AS index, emoji, menu_type AS type, menu_slug, {default_field_sql}
            struct(main_name AS name, main_option_id AS option_id, main_extra_price AS extra_price) AS main,
            struct(side_name AS name, side_option_id AS option_id, side_extra_price AS extra_price) AS side,
            total_price, approx_calories, menu_url, label), map('ignoreNullFields', 'false'))"""

    sorted_entries_sql = "sort_array(collect_list(struct(menu_index, json))).json"
    return (
        entries.withColumn(
            "json",
            F.expr(
                f"if(is_default, {build_entry_sql('true AS `default`,')}, {build_entry_sql('')})"
            ),
        )
        .groupBy(*BRANCH_DAY_KEY)
        .agg(F.expr(f"'[' || array_join({sorted_entries_sql}, ',') || ']' AS menus"))
    )
