"""Compose each branch-day's ballot: one random main and side per menu type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, DEFAULT_SLUG, MENU_DAY_KEY
from noontable.functions.numbers import price_text, to_two_decimals
from noontable.operators.calories import with_calories
from noontable.operators.offers import COURSE_FILTERS, get_offered_dishes
from noontable.operators.skew import broadcast_join_if_small

# Ballot entry label: number, emoji, menu type, main, side, price and calories.
LABEL_TEMPLATE = "%s. %s %s — %s + %s (%s₺ · ~%s kcal)"


def sample_dishes(menus: DataFrame, seed: int) -> DataFrame:
    """Sample one `main` and one `side` for every menu-day that has both.

    The option with the lowest seeded hash is selected. Sampling is therefore uniform over distinct
    options, unaffected by duplicate rows, and deterministic regardless of row order or task retries.
    """
    hash_sql = f"xxhash64({seed}L, {', '.join(MENU_DAY_KEY)}, group_name, option_id, dish, surcharge)"
    return (
        get_offered_dishes(menus)
        .selectExpr(
            "*", f"struct({hash_sql} AS ticket, dish, option_id, surcharge) AS option"
        )
        .groupBy(*MENU_DAY_KEY)
        .agg(
            F.expr("min(option) FILTER (WHERE is_main) AS main"),
            F.expr("min(option) FILTER (WHERE NOT is_main) AS side"),
            F.min("menu_base_price").alias("base_price"),
            F.min("menu_url").alias("menu_url"),
        )
        .filter("main IS NOT NULL AND side IS NOT NULL")
    )


def compose_ballots(
    menus: DataFrame,
    menu_types: DataFrame,
    calorie_lookup: DataFrame,
    seed: int = 0,
    default_slug: str = DEFAULT_SLUG,
) -> DataFrame:
    """Return one row per ballot entry, with its number, total price, calories, default flag and label.

    The default entry is `default_slug` if it is on the ballot, and the first entry otherwise.
    """
    entries = broadcast_join_if_small(
        sample_dishes(menus, seed), menu_types, "menu_slug"
    )
    for course in COURSE_FILTERS:
        entries = with_calories(
            entries.withColumn("dish", F.col(f"{course}.dish")), calorie_lookup
        )
        entries = entries.withColumnRenamed("kcal", f"{course}_kcal")

    # After the join with the menu types, a ballot has at most one row per type.
    ordered_window = Window.partitionBy(*BRANCH_DAY_KEY).orderBy(
        "type_order", "menu_slug"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_entries = entries.withColumn(
        "is_preferred", F.col("menu_slug") == default_slug
    ).withColumns(
        {
            "menu_index": F.row_number().over(ordered_window).cast("bigint"),
            "has_preferred": F.bool_or("is_preferred").over(full_window),
            "total_price": to_two_decimals(
                F.expr("base_price + main.surcharge + side.surcharge")
            ),
        }
    )
    price = price_text(F.col("total_price"))
    label = F.format_string(
        LABEL_TEMPLATE,
        "menu_index",
        "emoji",
        "menu_type",
        "main_name",
        "side_name",
        price,
        "approx_calories",
    )
    return numbered_entries.selectExpr(
        *MENU_DAY_KEY,
        "menu_index",
        "menu_type",
        "emoji",
        "if(has_preferred, is_preferred, menu_index = 1) AS is_default",
        "main.dish AS main_name",
        "main.option_id AS main_option_id",
        "main.surcharge AS main_extra_price",
        "side.dish AS side_name",
        "side.option_id AS side_option_id",
        "side.surcharge AS side_extra_price",
        "total_price",
        "main_kcal + side_kcal AS approx_calories",
        "menu_url",
    ).withColumn("label", label)
