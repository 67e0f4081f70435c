"""Queries that parse captured pages, load the menu snapshot and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from noontable.operators import checks, offers, pages, snapshot
from noontable.plans import menus as jobs
from noontable.plans.repair import repair_history
from noontable.sources.datasets import (
    read_captures,
    read_scrape_tables,
    read_table,
    read_tables,
)
from noontable.sources.store import Store


def menu_cards_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every product card from the captured landing pages."""
    return pages.extract_menu_cards(read_captures(spark, data_dir))


def option_groups_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract option groups from the captured product pages, excluding bread and keeping the page's numbering."""
    return pages.option_groups(read_captures(spark, data_dir))


def menu_options_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every selectable option from the captured product pages."""
    return pages.extract_menu_options(read_captures(spark, data_dir))


def target_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape run's cards for the tracked menus, with their ids and prices."""
    parsed = pages.parse_pages(read_captures(spark, data_dir))
    return snapshot.target_cards(parsed, read_table(spark, data_dir, "menu_types"))


def menu_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability status of each listed menu, based on its product page."""
    parsed = pages.parse_pages(read_captures(spark, data_dir))
    menus = snapshot.get_listed_menus(parsed, read_table(spark, data_dir, "menu_types"))
    return snapshot.with_availability(menus).select(
        *snapshot.RUN_MENU_KEY, "capture_id", "status"
    )


def capture_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scrape run for loading, and report the reason for any rejection."""
    return jobs.validate_captures(
        Store.temporary(spark), *read_scrape_tables(spark, data_dir)
    )


def menu_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every captured day into an empty menu table and return the table."""
    store = Store.temporary(spark)
    jobs.load_snapshot(store, *read_scrape_tables(spark, data_dir))
    return store.menus.read()


def snapshot_replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu table after loading every captured day on top of the stored history."""
    store = Store.temporary(spark)
    jobs.import_history(store, read_table(spark, data_dir, "menu_history"))
    jobs.load_snapshot(store, *read_scrape_tables(spark, data_dir))
    return store.menus.read()


def menu_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the menu history and return every row, marked as kept or with its quarantine reason."""
    store = Store.temporary(spark)
    jobs.import_history(store, read_table(spark, data_dir, "menu_history"))
    repair_history(store, read_table(spark, data_dir, "menu_types"))
    return (
        store.menus.read()
        .selectExpr("*", "'kept' AS disposition")
        .union(store.quarantine.read().drop("repair_id"))
    )


def check_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landing pages where the scraper session was not set to the requested branch."""
    return pages.find_wrong_branch_pages(
        *read_tables(spark, data_dir, "page_captures", "branches")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null checks on the menu history and the calorie lookup."""
    menus, lookup = read_tables(spark, data_dir, "menu_history", "calorie_lookup")
    return checks.count_nulls(
        menus, "menu_history", checks.MENU_REQUIRED_COLUMNS
    ).union(
        checks.count_nulls(lookup, "calorie_lookup", checks.CALORIES_REQUIRED_COLUMNS)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored menu slugs that are not among the tracked menus."""
    return checks.find_untracked_slugs(
        *read_tables(spark, data_dir, "menu_history", "menu_types")
    )


def option_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate option ids within a menu-day, classified as repeated loads or true conflicts."""
    return checks.find_option_id_conflicts(read_table(spark, data_dir, "menu_history"))


def day_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offered mains and sides that ballots are composed from."""
    return offers.get_ballot_options(
        *read_tables(spark, data_dir, "menu_history", "menu_types")
    )


def option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count main-dish options per branch, day and menu name."""
    return offers.count_main_options(read_table(spark, data_dir, "menu_history"))
