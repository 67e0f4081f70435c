"""Reports on calorie rule coverage and calorie lookup drift.

Each report takes `rules`, so that draft rules can be evaluated before the lookup is rebuilt with them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.functions.calorie_rules import COMPONENTS, RULES, RuleBook, rule_matches
from noontable.functions.text import words
from noontable.operators import calories
from noontable.operators.calories import DISH_GROUP_KEY
from noontable.operators.offers import build_offer_calendars


def detect_lookup_drift(
    menus: DataFrame, lookup: DataFrame, rules: RuleBook = RULES
) -> DataFrame:
    """Compare a rebuilt calorie lookup with the stored one, per dish and group."""
    rebuilt_lookup = calories.estimate_calories(
        calories.build_dish_catalog(menus), rules
    )
    old_df, new_df = (
        df.filter("dish IS NOT NULL").selectExpr(
            *DISH_GROUP_KEY,
            f"approx_calories AS {version}_calories",
            f"true AS in_{version}",
        )
        for version, df in (("old", lookup), ("new", rebuilt_lookup))
    )
    return old_df.join(new_df, DISH_GROUP_KEY, "full").selectExpr(
        *DISH_GROUP_KEY,
        "old_calories",
        "new_calories",
        "new_calories - old_calories AS difference",
        """CASE WHEN in_old IS NULL THEN 'added'
                WHEN in_new IS NULL THEN 'dropped'
                WHEN old_calories = new_calories THEN 'same'
                ELSE 'changed' END AS change_kind""",
    )


def compute_rule_coverage(menus: DataFrame, rules: RuleBook = RULES) -> DataFrame:
    """Count the dishes that each rule matches, matches first, and contributes calories to."""
    match_columns = {
        component: rule_matches(rules[component], F.col("lowered"))
        for component in COMPONENTS
    }
    rule_hits = (
        calories.with_lowercase_name(calories.get_distinct_dish_names(menus))
        .withColumns(match_columns)
        .selectExpr("""stack(3, 'protein', protein, true, 'carb', carb, true,
                        'standalone', standalone, NOT array_contains(protein || carb, true))
               AS (component, matches, is_counted)""")
        .selectExpr(
            "*",
            "array_position(matches, true) AS first_rule",
            "posexplode(matches) AS (offset, is_match)",
        )
        .filter("is_match")
        .selectExpr(
            "component",
            "offset + 1L AS rule_number",
            "offset + 1 = first_rule AS is_first",
            "is_counted",
        )
    )
    rule_values_sql = ", ".join(
        f"('{name}', {n}L)"
        for name in COMPONENTS
        for n in range(1, len(rules[name]) + 1)
    )
    all_rules = menus.sparkSession.sql(
        f"VALUES {rule_values_sql} AS rules(component, rule_number)"
    )
    return (
        rule_hits.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("component", "rule_number")
        .agg(
            F.expr("count(is_first) AS matched_dishes"),
            F.expr("count_if(is_first) AS first_dishes"),
            F.expr("count_if(is_first AND is_counted) AS used_dishes"),
        )
    )


def count_unmatched_words(menus: DataFrame, rules: RuleBook = RULES) -> DataFrame:
    """Count the words in dish names that match no rule, weighted by the number of branch-days offered."""
    offer_counts = (
        build_offer_calendars(menus)
        .groupBy("dish")
        .agg(F.sum(F.size("days")).alias("offers"))
    )
    return (
        calories.with_calorie_components(offer_counts, rules)
        .filter("protein_kcal + carb_kcal + standalone_kcal = 0")
        .select(F.explode(words("dish")).alias("word"), "offers")
        .groupBy("word")
        .agg(F.count("*").alias("dish_count"), F.sum("offers").alias("offer_count"))
    )
