"""Queries on dishes, their spellings and their calories."""

from pyspark.sql import DataFrame, SparkSession

from noontable.analytics import calorie_reports, spelling
from noontable.operators import calories
from noontable.plans.calories import rebuild_calories
from noontable.sources.datasets import read_table, read_tables
from noontable.sources.store import Store


def calories_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the calorie lookup from every main and side ever offered, and return it."""
    store = Store.temporary(spark)
    rebuild_calories(store, read_table(spark, data_dir, "menu_history"))
    return store.calories.read()


def dish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every main and side ever offered, with the date it was last offered."""
    return calories.build_dish_catalog(read_table(spark, data_dir, "menu_history"))


def dish_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protein, carb and standalone scores of every dish name."""
    return calories.with_calorie_components(
        calories.get_distinct_dish_names(read_table(spark, data_dir, "menu_history"))
    )


def new_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offered dishes that are missing from the stored lookup."""
    return calories.find_new_dishes(
        *read_tables(spark, data_dir, "menu_history", "calorie_lookup")
    )


def calorie_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a rebuild would insert, delete or update in the stored lookup."""
    return calorie_reports.detect_lookup_drift(
        *read_tables(spark, data_dir, "menu_history", "calorie_lookup")
    )


def calorie_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dishes that each calorie rule matches, matches first, and actually scores."""
    return calorie_reports.compute_rule_coverage(
        read_table(spark, data_dir, "menu_history")
    )


def unmatched_dish_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in dish names that match no calorie rule, as candidates for new rules."""
    return calorie_reports.count_unmatched_words(
        read_table(spark, data_dir, "menu_history")
    )


def dish_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each dish missing from the lookup to a stored dish name."""
    return spelling.fuzzy_match_dish_names(
        *read_tables(spark, data_dir, "menu_history", "calorie_lookup")
    )


def dish_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each dish under one canonical name."""
    return spelling.cluster_dish_names(read_table(spark, data_dir, "menu_history"))
