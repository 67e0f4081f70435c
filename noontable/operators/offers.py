"""Base views of the menu history, shared by ballot composition and most reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, MAIN_GROUP, MENU_DAY_KEY, SIDE_GROUP
from noontable.operators.skew import broadcast_join_if_small

# SQL predicate for each lunch course, applied to the output of `filter_mains_and_sides`.
COURSE_FILTERS = {"main": "is_main", "side": "NOT is_main"}


def filter_mains_and_sides(menus: DataFrame) -> DataFrame:
    """Keep the main and side rows of available menus, adding `is_main` and the option name as `dish`."""
    return menus.filter(
        f"is_available AND group_name IN ('{MAIN_GROUP}', '{SIDE_GROUP}')"
    ).selectExpr("*", "option_name AS dish", f"group_name = '{MAIN_GROUP}' AS is_main")


def get_offered_dishes(menus: DataFrame) -> DataFrame:
    """Return the available mains and sides with a non-null name, adding `surcharge` (0 if missing)."""
    named_dishes = filter_mains_and_sides(menus).filter("dish IS NOT NULL")
    return named_dishes.selectExpr("*", "coalesce(option_extra_price, 0) AS surcharge")


def build_offer_calendars(menus: DataFrame) -> DataFrame:
    """Return one row per dish and branch, with the sorted `days` on which any menu offered the dish.

    The array size is bounded by the number of distinct dates, regardless of how many rows a dish has.
    """
    days = F.sort_array(F.collect_set("menu_date")).alias("days")
    return get_offered_dishes(menus).groupBy("dish", "branch_id").agg(days)


def menu_days(menus: DataFrame) -> DataFrame:
    """Return one row per menu-day, with the minimum `base_price` and `is_available` if any row is available."""
    return menus.groupBy(*MENU_DAY_KEY).agg(
        F.min("menu_base_price").alias("base_price"),
        F.bool_or("is_available").alias("is_available"),
    )


def get_ballot_options(menus: DataFrame, menu_types: DataFrame) -> DataFrame:
    """Return the candidate options for a ballot, with each menu's display type and emoji."""
    return broadcast_join_if_small(
        filter_mains_and_sides(menus), menu_types, "menu_slug", "left"
    ).select(
        *MENU_DAY_KEY,
        "menu_type",
        "emoji",
        "menu_name",
        "menu_base_price",
        "menu_url",
        "group_name",
        "option_id",
        "option_name",
        "option_extra_price",
    )


def count_main_options(menus: DataFrame) -> DataFrame:
    """Count the scraped main-dish options per branch-day and menu name."""
    return (
        menus.filter(F.col("group_name") == MAIN_GROUP)
        .groupBy(*BRANCH_DAY_KEY, "menu_name")
        .agg(F.count("option_id").alias("option_count"))
    )
