"""Reports on the scrapes and the menu history."""

from pyspark.sql import DataFrame, SparkSession

from noontable.analytics import (
    combinations,
    menu_timeline,
    prices,
    repertoires,
    routine,
    staples,
)
from noontable.plans.menus import build_scrape_from_captures
from noontable.sources.datasets import read_scrape_tables, read_table, read_tables


def rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes per menu that reloading the captured days would make to the stored history."""
    scrape = build_scrape_from_captures(*read_scrape_tables(spark, data_dir))
    return menu_timeline.diff_rescraped_snapshot(
        read_table(spark, data_dir, "menu_history"), scrape.rows
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried and failed page fetches per ordering site and day."""
    return routine.compute_fetch_health(
        *read_tables(spark, data_dir, "page_captures", "branches")
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive working days for which a branch has no snapshot."""
    return menu_timeline.find_snapshot_gaps(
        *read_tables(spark, data_dir, "menu_history", "branches")
    )


def menu_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each menu's base price was unchanged."""
    return menu_timeline.compute_price_periods(
        read_table(spark, data_dir, "menu_history")
    )


def menu_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a listed menu was unavailable, and when it was next offered."""
    return menu_timeline.find_menu_outages(read_table(spark, data_dir, "menu_history"))


def daily_menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes added, removed or repriced on each menu since it was last offered."""
    return menu_timeline.compute_daily_changes(
        read_table(spark, data_dir, "menu_history")
    )


def dish_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how widely each dish is offered and the interval between its appearances."""
    return menu_timeline.compute_dish_rotation(
        read_table(spark, data_dir, "menu_history")
    )


def weekly_menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each menu's median price, price growth and availability by city and week."""
    return prices.compute_weekly_prices(
        *read_tables(spark, data_dir, "menu_history", "branches")
    )


def surcharge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surcharges far above the typical chain-wide surcharge for the same option."""
    return prices.find_surcharge_outliers(read_table(spark, data_dir, "menu_history"))


def menu_combination_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each menu's price and calorie ranges over all combinations of mains and sides."""
    return combinations.compute_combination_ranges(
        *read_tables(spark, data_dir, "menu_history", "calorie_lookup")
    )


def price_calorie_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lunches on the Pareto frontier of price and calories for each branch-day."""
    return combinations.price_calorie_frontier(
        *read_tables(spark, data_dir, "menu_history", "calorie_lookup")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate chain-wide lunch price quantiles per menu and week."""
    return combinations.compute_price_quantiles(
        read_table(spark, data_dir, "menu_history")
    )


def approx_frequent_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent dishes that make up a large share of all offered mains and sides."""
    return staples.find_frequent_dishes(read_table(spark, data_dir, "menu_history"))


def dish_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mains and sides that are often offered together."""
    return staples.dish_pairings(read_table(spark, data_dir, "menu_history"))


def similar_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch pairs with similar dish sets, suggesting a shared kitchen or a scrape of the wrong branch."""
    return repertoires.find_similar_branches(
        read_table(spark, data_dir, "menu_history")
    )
