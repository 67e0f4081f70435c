"""Estimate and look up calories by dish name. Rules are only evaluated on distinct names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.functions.calorie_rules import (
    COMPONENTS,
    FALLBACK_KCAL,
    RULES,
    RuleBook,
    component_kcal,
)
from noontable.functions.text import lowercase
from noontable.operators.offers import filter_mains_and_sides, get_offered_dishes
from noontable.operators.skew import broadcast_join_if_small

DISH_GROUP_KEY = ["dish", "group_name"]


def build_dish_catalog(menus: DataFrame) -> DataFrame:
    """Return every main and side ever offered, with its latest offer date. Null names are kept."""
    return (
        filter_mains_and_sides(menus)
        .groupBy(*DISH_GROUP_KEY)
        .agg(F.max("menu_date").alias("menu_date"))
    )


def get_distinct_dish_names(menus: DataFrame) -> DataFrame:
    """Return the distinct names of the offered mains and sides."""
    return get_offered_dishes(menus).select("dish").distinct()


def with_lowercase_name(dishes: DataFrame) -> DataFrame:
    """Add the lowercase name as `lowered`, using a generator to block predicate pushdown below a `distinct`."""
    return dishes.withColumn("lowered", F.explode(F.array(lowercase("dish"))))


def with_calorie_components(dishes: DataFrame, rules: RuleBook = RULES) -> DataFrame:
    """Add `protein_kcal`, `carb_kcal` and `standalone_kcal` for the name in `dish`."""
    kcal_columns = {
        f"{component}_kcal": component_kcal(rules[component], F.col("lowered"))
        for component in COMPONENTS
    }
    return with_lowercase_name(dishes).withColumns(kcal_columns).drop("lowered")


def estimate_calories(catalog: DataFrame, rules: RuleBook = RULES) -> DataFrame:
    """Build calorie lookup rows from the output of `build_dish_catalog`.

    The estimate is the first nonzero value of protein plus carb, standalone, and the fallback.
    """
    return with_calorie_components(catalog, rules).selectExpr(
        "menu_date",
        *DISH_GROUP_KEY,
        f"""coalesce(nullif(protein_kcal + carb_kcal, 0), nullif(standalone_kcal, 0), {FALLBACK_KCAL})
            AS approx_calories""",
    )


def deduplicate_calorie_lookup(lookup: DataFrame) -> DataFrame:
    """Keep the highest calorie value for each non-null dish name, so that joins cannot fan out."""
    named_dishes = lookup.filter("dish IS NOT NULL")
    return named_dishes.groupBy("dish").agg(
        F.max("approx_calories").alias("approx_calories")
    )


def with_calories(dishes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add `kcal` by looking up `dish`, defaulting to `FALLBACK_KCAL`."""
    kcal_by_dish = deduplicate_calorie_lookup(lookup).withColumnRenamed(
        "approx_calories", "kcal"
    )
    return broadcast_join_if_small(dishes, kcal_by_dish, "dish", "left").fillna(
        {"kcal": FALLBACK_KCAL}
    )


def find_new_dishes(menus: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the offered dishes missing from the lookup. Any result means the lookup needs a rebuild."""
    return (
        broadcast_join_if_small(
            get_offered_dishes(menus), lookup.select("dish"), "dish", "left_anti"
        )
        .groupBy(*DISH_GROUP_KEY)
        .agg(
            F.min("menu_date").alias("first_date"),
            F.max("menu_date").alias("last_date"),
            F.count_distinct("branch_id").alias("branch_count"),
        )
    )


def merge_calorie_estimates(lookup: DataFrame, estimates: DataFrame) -> DataFrame:
    """Upsert `estimates` into the lookup, keeping existing calorie values and the later `menu_date`."""
    updates = estimates.selectExpr(
        *DISH_GROUP_KEY, "menu_date AS offered_on", "approx_calories AS estimate"
    )
    return lookup.join(updates, DISH_GROUP_KEY, "full").selectExpr(
        "greatest(menu_date, offered_on) AS menu_date",
        *DISH_GROUP_KEY,
        "coalesce(approx_calories, estimate) AS approx_calories",
    )
