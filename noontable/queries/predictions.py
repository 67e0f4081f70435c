"""Queries that fit a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from noontable.models import calories, choices, forecasts, segments, strengths
from noontable.sources.datasets import read_table, read_tables


def dish_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each main's popularity with voters, controlling for the dishes it competed against."""
    return strengths.fit_dish_strengths(read_table(spark, data_dir, "polls"))


def calorie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calories for every dish with a model trained on the names in the stored lookup."""
    return calories.predict_calories(
        *read_tables(spark, data_dir, "calorie_lookup", "menu_history")
    )


def vote_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each ballot entry for every held-out vote."""
    return choices.predict_choices(read_table(spark, data_dir, "polls"))


def dish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five mains per voter that their branches offer and they have not voted for."""
    return choices.recommend_dishes(read_table(spark, data_dir, "polls"))


def turnout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vote count for every held-out poll."""
    return forecasts.forecast_turnout(read_table(spark, data_dir, "polls"))


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the menu is offered for every held-out menu-day."""
    return forecasts.forecast_availability(read_table(spark, data_dir, "menu_history"))


def voter_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster regular voters into five segments by preference."""
    return segments.cluster_voters(
        *read_tables(spark, data_dir, "polls", "menu_types"), seed=seed
    )
