"""Weekly median menu prices and surcharge outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import MENU_DAY_KEY
from noontable.functions.dates import week_start
from noontable.operators.cities import with_city
from noontable.operators.offers import menu_days
from noontable.operators.quantiles import median, with_ranks
from noontable.sources.scratch import materialize


def compute_weekly_prices(menus: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each menu's median price, week-over-week price ratio and availability, by city and week."""
    group_cols = ["city", "menu_slug", "week_start"]
    histogram = (
        with_city(menu_days(menus), branches)
        .withColumn("week_start", week_start("menu_date"))
        .groupBy(*group_cols, "base_price")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("is_available").alias("available"),
        )
    )
    prev_week_window = (
        Window.partitionBy("city", "menu_slug")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        with_ranks(histogram, group_cols, "base_price")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("menu_days"),
            F.expr("sum(available) / sum(frequency) AS available_share"),
            median("base_price").alias("median_price"),
        )
        .withColumn(
            "price_ratio",
            F.try_divide("median_price", F.max("median_price").over(prev_week_window)),
        )
    )


def find_surcharge_outliers(
    menus: DataFrame, min_observations: int = 5, factor: float = 3, margin: float = 10
) -> DataFrame:
    """Return surcharges more than `margin` above `factor` times the chain-wide median for the same option name."""
    surcharges = menus.filter(
        "is_available AND option_name IS NOT NULL AND option_extra_price IS NOT NULL"
    ).select(*MENU_DAY_KEY, "option_name", "option_extra_price")
    histogram = (
        surcharges.distinct()
        .groupBy("option_name", "option_extra_price")
        .agg(F.count("*").alias("frequency"))
    )
    medians = materialize(
        with_ranks(histogram, ["option_name"], "option_extra_price")
        .groupBy("option_name")
        .agg(
            median("option_extra_price").alias("median_extra_price"),
            F.sum("frequency").alias("observation_count"),
        )
        .filter(f"observation_count >= {min_observations}")
    )
    is_outlier = (
        f"round(option_extra_price - {factor} * median_extra_price, 3) > {margin}"
    )
    outliers = surcharges.join(medians, "option_name").filter(is_outlier)
    return outliers.select(
        *surcharges.columns, "median_extra_price", "observation_count"
    ).distinct()
