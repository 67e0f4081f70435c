"""Frequent dishes and frequent main/side pairs across the chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.operators.offers import COURSE_FILTERS, get_offered_dishes
from noontable.operators.skew import tiled_join
from noontable.sources.scratch import materialize, materialize_measured

# Identifies a branch's menu over 64 consecutive days, so any subset of those days fits in a bigint bitmap.
MENU_SPAN_KEY = ["branch_id", "menu_slug", "span"]


def find_frequent_dishes(menus: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the dishes that make up at least `min_share` of all offered mains and sides.

    Counts are exact, because map-side aggregation makes counting per name no more expensive than a sketch.
    """
    counts = (
        get_offered_dishes(menus).groupBy("dish").agg(F.count("*").alias("approx_rows"))
    )
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"approx_rows >= {min_share} * total_rows"
    )


def _build_availability_bitmaps(menus: DataFrame) -> DataFrame:
    """Return one row per `MENU_SPAN_KEY`, course and dish, with a `days` bitmap of the days it was offered."""
    return (
        get_offered_dishes(menus)
        .withColumn("span", F.expr("shiftright(unix_date(menu_date), 6)"))
        .groupBy(*MENU_SPAN_KEY, "is_main", "dish")
        .agg(F.expr("bit_or(shiftleft(1L, unix_date(menu_date) & 63)) AS days"))
    )


def dish_pairings(menus: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return main/side pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    A basket is a menu-day that has both courses. Baskets are never exploded into pairs: dishes below the
    minimum support are pruned, and co-occurrences are counted up to 64 baskets at a time with a bitwise AND.
    """
    bitmaps = materialize(_build_availability_bitmaps(menus))
    basket_days_sql = (
        "bit_or(if(is_main, days, 0)) & bit_or(if(is_main, 0, days)) AS basket_days"
    )
    baskets, metrics = materialize_measured(
        bitmaps.groupBy(*MENU_SPAN_KEY).agg(F.expr(basket_days_sql)),
        baskets=F.expr("coalesce(sum(bit_count(basket_days)), 0)"),
    )
    frequent_items = materialize(
        bitmaps.join(baskets, MENU_SPAN_KEY)
        .groupBy("is_main", "dish")
        .agg(F.expr("sum(bit_count(days & basket_days)) AS count"))
        .filter(f"count >= {min_baskets}")
        .withColumn("item_id", F.monotonically_increasing_id())
    )
    mains, sides = (
        bitmaps.join(frequent_items, ["is_main", "dish"])
        .filter(course_filter)
        .selectExpr(*MENU_SPAN_KEY, f"item_id AS {course}_id", f"days AS {course}_days")
        for course, course_filter in COURSE_FILTERS.items()
    )
    pairs = (
        tiled_join(mains, sides, MENU_SPAN_KEY)
        .filter("main_days & side_days != 0")
        .groupBy("main_id", "side_id")
        .agg(F.expr("sum(bit_count(main_days & side_days)) AS pair_baskets"))
        .filter(f"pair_baskets >= {min_baskets}")
    )
    for course in COURSE_FILTERS:
        names = frequent_items.selectExpr(
            f"item_id AS {course}_id",
            f"dish AS {course}_name",
            f"count AS {course}_baskets",
        )
        pairs = pairs.join(names, f"{course}_id")
    return pairs.selectExpr(
        "main_name",
        "side_name",
        "pair_baskets",
        "main_baskets",
        "side_baskets",
        "pair_baskets / main_baskets AS confidence",
        f"pair_baskets / main_baskets * {metrics['baskets']} / side_baskets AS lift",
    )
