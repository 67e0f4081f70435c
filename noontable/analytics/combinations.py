"""Reports on lunches, the combinations of one main and one side from a menu-day.

A lunch's price and calories are additive over its two dishes, so these reports work from per-course
aggregates or price levels and avoid a full cross join of mains and sides.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, MENU_DAY_KEY
from noontable.functions.dates import week_start
from noontable.functions.evaluation import evaluate_once
from noontable.functions.numbers import to_two_decimals
from noontable.operators.calories import with_calories
from noontable.operators.offers import COURSE_FILTERS, get_offered_dishes
from noontable.operators.quantiles import quantile, with_ranks
from noontable.operators.skew import lookup_join, spread, tiled_join
from noontable.sources.scratch import materialize

COURSE_KEY = [*MENU_DAY_KEY, "is_main"]
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _aggregate_menu_dishes(menus: DataFrame) -> DataFrame:
    """Return one row per menu-day, course and dish, with its minimum `surcharge` and `base_price`."""
    return (
        get_offered_dishes(menus)
        .groupBy(*COURSE_KEY, "dish")
        .agg(
            F.min("surcharge").alias("surcharge"),
            F.min("menu_base_price").alias("base_price"),
        )
    )


def _collect_course_summaries(summaries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per menu-day, with its `base_price` and small arrays of summary rows in `mains` and `sides`."""
    struct_sql = f"struct({', '.join(columns)})"
    return summaries.groupBy(*MENU_DAY_KEY).agg(
        F.min("base_price").alias("base_price"),
        F.expr(f"collect_list({struct_sql}) FILTER (WHERE is_main) AS mains"),
        F.expr(f"collect_list({struct_sql}) FILTER (WHERE NOT is_main) AS sides"),
    )


def _explode_course_pairs(menus: DataFrame) -> DataFrame:
    return (
        menus.withColumn("main", F.explode("mains"))
        .withColumn("side", F.explode("sides"))
        .drop("mains", "sides")
    )


def compute_combination_ranges(
    menus: DataFrame, calorie_lookup: DataFrame
) -> DataFrame:
    """Compute the minimum, mean and maximum price and calories over each menu-day's lunches.

    The rounding error in a lunch's price depends only on its surcharges modulo 0.01. Dishes are
    therefore grouped by that remainder, which is always zero for real prices.
    """
    aggregations = {
        "dishes": "count(*)",
        "min_surcharge": "min(surcharge)",
        "mean_above_min": "avg(surcharge) - min(surcharge)",
        "max_surcharge": "max(surcharge)",
        "min_kcal": "min(kcal)",
        "mean_kcal": "avg(kcal)",
        "max_kcal": "max(kcal)",
    }
    summaries = materialize(
        with_calories(_aggregate_menu_dishes(menus), calorie_lookup)
        .groupBy(*COURSE_KEY, F.expr("pmod(rint(surcharge * 1e8), 1e6) AS remainder"))
        .agg(
            F.min("base_price").alias("base_price"),
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items()),
        )
    )
    mains, sides = (
        summaries.filter(F.col("is_main") == (course == "main")).select(
            *MENU_DAY_KEY, F.struct(*aggregations).alias(course)
        )
        for course in ("main", "side")
    )
    base_prices = summaries.groupBy(*MENU_DAY_KEY).agg(
        F.min("base_price").alias("base_price")
    )
    return (
        tiled_join(lookup_join(mains, base_prices, MENU_DAY_KEY), sides, MENU_DAY_KEY)
        .withColumns(
            {
                "lunches": F.expr("main.dishes * side.dishes"),
                "lowest": to_two_decimals(
                    F.expr("base_price + main.min_surcharge + side.min_surcharge")
                ),
                "highest": to_two_decimals(
                    F.expr("base_price + main.max_surcharge + side.max_surcharge")
                ),
            }
        )
        .groupBy(*MENU_DAY_KEY)
        .agg(
            F.expr("sum(lunches) AS combination_count"),
            F.expr("min(lowest) AS min_price"),
            F.expr(
                "sum(lunches * (lowest + main.mean_above_min + side.mean_above_min)) / sum(lunches) AS mean_price"
            ),
            F.expr("max(highest) AS max_price"),
            F.expr("min(main.min_kcal + side.min_kcal) AS min_calories"),
            F.expr(
                "sum(lunches * (main.mean_kcal + side.mean_kcal)) / sum(lunches) AS mean_calories"
            ),
            F.expr("max(main.max_kcal + side.max_kcal) AS max_calories"),
        )
    )


def _filter_pareto_levels(levels_col: str) -> Column:
    """Filter an array with one `surcharge` per `kcal` to the levels cheaper than every lower-calorie level."""
    return evaluate_once(
        f"""aggregate(sort_array({levels_col}), CAST(array() AS array<struct<kcal: bigint, surcharge: double>>),
                      (kept, level) -> if(level.surcharge >= get(kept, 0).surcharge, kept, array(level) || kept))"""
    )


def _filter_pareto_lunches(lunches: DataFrame) -> DataFrame:
    """Keep each branch-day's lunches that are cheapest at their calorie value and cheaper than all with fewer calories."""
    kcal_window = Window.partitionBy(*BRANCH_DAY_KEY).orderBy("kcal")
    return lunches.withColumns(
        {
            "best_lighter": F.min("total_price").over(
                kcal_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "best_so_far": F.min("total_price").over(kcal_window),
        }
    ).filter("(total_price < best_lighter) IS NOT FALSE AND total_price = best_so_far")


def _compute_frontier_levels(dishes: DataFrame) -> DataFrame:
    """Return the Pareto-optimal pairs of `main` and `side` levels, each a calorie value and its minimum surcharge."""
    levels = dishes.groupBy(*COURSE_KEY, "kcal").agg(
        F.min("surcharge").alias("surcharge"),
        F.min("menu_base_price").alias("base_price"),
    )
    course_levels = _collect_course_summaries(levels, "kcal", "surcharge").filter(
        "base_price IS NOT NULL"
    )
    for course in ("mains", "sides"):
        course_levels = course_levels.withColumn(course, _filter_pareto_levels(course))
    total_columns = {
        "total_price": to_two_decimals(
            F.expr("base_price + main.surcharge + side.surcharge")
        ),
        "kcal": F.expr("main.kcal + side.kcal"),
    }
    return _filter_pareto_lunches(
        _explode_course_pairs(course_levels).withColumns(total_columns)
    )


def price_calorie_frontier(menus: DataFrame, calorie_lookup: DataFrame) -> DataFrame:
    """Return each branch-day's Pareto frontier of lunches by price and calories, including ties.

    The number of levels per course is bounded by the distinct calorie values in the lookup, regardless of
    dish count. Only non-dominated levels are paired, and dish names are joined back onto the frontier pairs.
    """
    dishes = with_calories(get_offered_dishes(menus), calorie_lookup)
    frontier = materialize(_compute_frontier_levels(dishes))
    unpivot_levels_sql = "stack(2, true, main.kcal, main.surcharge, false, side.kcal, side.surcharge) AS (is_main, kcal, lowest)"
    candidate_dishes = materialize(
        dishes.join(
            frontier.selectExpr(*MENU_DAY_KEY, unpivot_levels_sql),
            [*COURSE_KEY, "kcal"],
        )
        # A surcharge up to 0.01 above the minimum can still tie once the total is rounded.
        .filter("surcharge <= lowest + 0.01")
        .groupBy(*COURSE_KEY, "kcal", "dish")
        .agg(F.min("surcharge").alias("surcharge"))
    )
    for course, course_filter in COURSE_FILTERS.items():
        course_dishes = candidate_dishes.filter(course_filter).selectExpr(
            *MENU_DAY_KEY,
            f"kcal AS {course}_kcal",
            f"surcharge AS {course}_surcharge",
            f"dish AS {course}_name",
        )
        frontier = frontier.withColumn(f"{course}_kcal", F.col(f"{course}.kcal"))
        frontier = frontier.join(course_dishes, [*MENU_DAY_KEY, f"{course}_kcal"])
    matches_frontier_price = F.col("total_price") == to_two_decimals(
        F.expr("base_price + main_surcharge + side_surcharge")
    )
    return frontier.filter(matches_frontier_price).selectExpr(
        *MENU_DAY_KEY,
        "main_name",
        "side_name",
        "total_price",
        "kcal AS approx_calories",
    )


def _bin_surcharges(menus: DataFrame, max_levels: int) -> DataFrame:
    """Bin each course's surcharges into at most `max_levels` levels, with the number of `dishes` in each.

    Each bin is represented by its maximum surcharge. Adjacent surcharges are merged only while that reprices
    less than 1 / `max_levels` of the course's dishes, so a course with at most `max_levels` dishes stays exact.
    """
    histogram = (
        _aggregate_menu_dishes(menus)
        .groupBy(*COURSE_KEY, "surcharge")
        .agg(F.count("*").alias("frequency"), F.min("base_price").alias("base_price"))
    )
    return (
        with_ranks(spread(histogram, *MENU_DAY_KEY), COURSE_KEY, "surcharge")
        .groupBy(
            *COURSE_KEY,
            F.expr(f"(last_rank - frequency) * {max_levels} DIV value_count AS level"),
        )
        .agg(
            F.max("surcharge").alias("surcharge"),
            F.sum("frequency").alias("dishes"),
            F.min("base_price").alias("base_price"),
        )
    )


def compute_price_quantiles(menus: DataFrame, max_levels: int = 500) -> DataFrame:
    """Compute approximate lunch price quantiles per menu and week from weighted price levels.

    Every lunch is counted, and every quantile is an actual price. The rank error is less than 2 / `max_levels`
    of the lunch count, and a menu of any size produces at most `max_levels` squared level pairs.
    """
    menu_week_key = ["menu_slug", "week_start"]
    histogram = (
        _explode_course_pairs(
            _collect_course_summaries(
                _bin_surcharges(menus, max_levels), "surcharge", "dishes"
            )
        )
        .filter("base_price IS NOT NULL")
        .withColumn("week_start", week_start("menu_date"))
        .groupBy(
            *menu_week_key,
            F.expr("base_price + main.surcharge + side.surcharge AS price"),
        )
        .agg(F.expr("sum(main.dishes * side.dishes) AS frequency"))
    )
    return (
        with_ranks(histogram, menu_week_key, "price")
        .groupBy(*menu_week_key)
        .agg(
            F.sum("frequency").alias("combination_count"),
            *(
                to_two_decimals(quantile("price", probability)).alias(name)
                for name, probability in PRICE_QUANTILES.items()
            ),
        )
    )
